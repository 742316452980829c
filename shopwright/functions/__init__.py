"""Column expressions shared by the jobs. All of them compile to Spark's built-in functions."""
