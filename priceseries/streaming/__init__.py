"""Continuous and batch-wise maintenance of the current observations table."""
