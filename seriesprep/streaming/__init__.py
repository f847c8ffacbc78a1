"""Streaming jobs that update tables incrementally.

Each job processes micro-batches with the batch operators and persists state in its own tables,
keyed by batch ID. As a result, skewed stations are split across tasks as in a batch job, no state
store grows without bound, and replaying a batch after a restart is idempotent.
"""
