"""Column expressions shared by the close jobs; all are Spark built-ins."""
