"""Vectorized NumPy and Arrow kernels that tasks run on bounded batches of rows."""
