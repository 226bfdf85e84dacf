"""Convenience entry points that run each job and report against a directory of exports.

Each public function takes `(spark, extract_dir)` and returns a DataFrame. Functions that write tables use a new
directory under `spark.checkpoint.dir` and return the written data. To write tables to a custom location, call the
jobs in `ordermill.plans` and `ordermill.streaming` directly.
"""
