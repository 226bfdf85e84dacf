"""Batch jobs. Each takes its paths as arguments, reads and writes persisted tables, and is safe to rerun."""
