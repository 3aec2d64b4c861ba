"""Data I/O: declared schemas, file formats, published tables and scratch space."""
