"""Batch reports. Each takes its input tables as DataFrames and returns its result."""
