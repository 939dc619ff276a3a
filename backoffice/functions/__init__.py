"""Column expressions shared by the data products."""
