"""Writers: text files, per-window file sets, labelled reports, tables, JSON."""
