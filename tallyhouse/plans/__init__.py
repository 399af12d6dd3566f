"""Batch jobs that read from input locations and write to an output location.

Each job commits its tables atomically to a `Store` and returns it. Jobs are idempotent: rerunning one
on the same input, or on a log with new entries, never writes or applies a record twice.
"""
