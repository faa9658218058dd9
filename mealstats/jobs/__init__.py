"""Reports and maintenance jobs that take a session and a folder of Parquet tables."""
