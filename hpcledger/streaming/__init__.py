"""Structured Streaming jobs that keep a store up to date.

No watermarks are used: readings and their corrections can arrive months late, and none may be dropped. All state
lives in the store, and every micro-batch is an ordinary idempotent load. Spark commits a batch only after its load
succeeds, so a failed batch is replayed and writes only the rows that are still missing.
"""
