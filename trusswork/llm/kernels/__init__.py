"""NumPy and Arrow helpers that run inside tasks, each on a block of bounded size."""
