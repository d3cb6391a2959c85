"""Column-level building blocks, all built from Spark SQL functions."""
