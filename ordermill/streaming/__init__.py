"""Streaming jobs. Each monitors a directory for Parquet files, updates its tables and resumes from a checkpoint."""
