"""Table readers, raw-line parsers and file sinks."""
