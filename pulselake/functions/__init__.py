"""Column expressions, and the two numeric kernels that run inside tasks."""
