"""Table readers and raw-file parsers."""
