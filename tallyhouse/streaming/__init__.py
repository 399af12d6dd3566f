"""Streaming jobs that incrementally update stored tables.

Each micro-batch is committed to a `Store` together with its batch id, so a job can be stopped or
killed at any point and resumed from its checkpoint with exactly-once semantics.
"""
