"""Storage layer: file access, Parquet tables and the shared scratch folder."""
