"""I/O for input tables, lake tables, delimited text, the catalog and logs."""
