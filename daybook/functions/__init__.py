"""Column expressions shared by the operators, composed from Spark built-in functions."""
