"""Column-level functions: genre normalisation, ids, text parsing, HTML pages."""
