"""Column expressions and in-task numerical kernels."""
