"""Batch jobs that repair, clean and summarise the stores. Each is safe to interrupt and rerun."""
