"""I/O for Parquet tables, CSV exports, versioned tables and shared scratch space."""
