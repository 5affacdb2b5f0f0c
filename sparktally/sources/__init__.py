"""Readers: line tables, text files, CSV with header, watched folders, topics."""
