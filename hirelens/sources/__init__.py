"""I/O for any file system that Spark supports: CSV for ingestion and export, Parquet for internal storage."""
