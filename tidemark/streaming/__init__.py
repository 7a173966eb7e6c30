"""Structured Streaming jobs over landed files.

Each stream keeps its progress and aggregation state in a checkpoint folder,
emits changed keys in update mode, and stores every micro-batch's changes
idempotently (one partition per batch id, overwritten when a batch is
replayed after a failure).  The current table is the newest version of each
key across the stored batches.
"""
