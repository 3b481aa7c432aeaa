"""Data I/O: explicit schemas, file formats and stored tables."""
