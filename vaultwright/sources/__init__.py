"""Data I/O: staging schemas, CSV import and Parquet tables."""
