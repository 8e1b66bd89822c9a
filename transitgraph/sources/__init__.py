"""Data I/O: input schemas, semicolon-delimited files, intermediate tables and incrementally updated tables."""
