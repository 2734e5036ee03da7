"""Column expressions shared by the jobs, all made of built-in functions."""
