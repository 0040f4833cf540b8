"""Batch jobs. Each takes DataFrames as input, writes to a directory, and is safe to rerun after an interruption."""
