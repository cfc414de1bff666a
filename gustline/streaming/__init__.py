"""Structured Streaming jobs. Each resumes from its checkpoint without data loss or duplicates.

Feeds deliver days late and none of that data may be dropped, so no watermark could ever evict
state from a state store. Jobs whose state grows with history therefore keep it in date-partitioned
tables, and each batch appends only its changes.
"""
