"""I/O for reading input tables, files and databases, and for publishing mart tables."""
