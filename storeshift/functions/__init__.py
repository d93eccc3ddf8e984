"""Column expressions used across the jobs. All are built-in Spark SQL expressions."""
