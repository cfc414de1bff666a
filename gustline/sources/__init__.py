"""Data sources and sinks: input tables, stores, topics and remote services."""
