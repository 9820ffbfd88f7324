"""Structured Streaming jobs over a folder where delivered files arrive.

A file's arrival time is its modification time; the file source takes new
files oldest first, a bounded number per micro-batch.  Progress and state
live in a checkpoint folder, so a stopped job resumes where it left off:
no file is counted twice or skipped.  Sinks are either Spark's file sink
(exactly once through its commit log) or `foreachBatch` writers that
overwrite one folder per batch id, which makes a replayed batch harmless.
"""
