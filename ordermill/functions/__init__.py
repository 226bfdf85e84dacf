"""Column expressions that use only Spark built-in functions, so they compile into the surrounding stage."""
