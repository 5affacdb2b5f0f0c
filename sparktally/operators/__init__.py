"""DataFrame-to-DataFrame operators of the three job families."""
