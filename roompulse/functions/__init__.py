"""Column expressions that use only Spark built-ins, so they work on both batch and streaming DataFrames."""
