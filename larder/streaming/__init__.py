"""Structured Streaming versions of the order, stock, rating and checkout jobs."""
