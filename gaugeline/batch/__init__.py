"""Batch jobs that write tables, given input DataFrames and output locations."""
