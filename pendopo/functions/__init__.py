"""Column expressions. All are native Spark SQL, and none raises on dirty input."""
