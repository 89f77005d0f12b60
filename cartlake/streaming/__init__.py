"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows may arrive days late and must still be processed, which rules out a watermark. Without one,
Spark's state store would grow unbounded on the executors. Job state is therefore stored in keyed
tables in the lake, to which each micro-batch appends only its changes. Applying a batch is
idempotent, which gives exactly-once results across restarts.
"""
