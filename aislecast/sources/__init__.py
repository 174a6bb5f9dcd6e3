"""I/O for input tables, workbooks, published tables and scratch storage."""
