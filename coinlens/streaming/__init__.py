"""Structured Streaming jobs: the continuous refresh and per-table maintenance streams.

Each stream reads a table folder as a file stream, applies every micro-batch with
``foreachBatch`` to tables on the shared file system, and records progress in a
checkpoint, so a stopped stream resumes where it left off. Micro-batch writes are
idempotent (versions named after the batch, partitions overwritten by key), which makes
the at-least-once replay of a batch after a failure harmless.
"""
