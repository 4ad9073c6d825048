"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames and a warehouse and returns the running query.
Progress is checkpointed in the warehouse after a batch's writes, and every write uses the batch's
idempotency token, so a restarted job resumes from its checkpoint without writing duplicates.
"""
