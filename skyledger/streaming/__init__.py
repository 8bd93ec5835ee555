"""Structured Streaming jobs that update warehouse tables as files arrive in a landing directory.

The archive revises values weeks later and batches arrive days late, so no watermark is safe and state must
never expire. Instead of an unbounded state store, each job keeps its state in a table partitioned by date,
and usually by city bucket too. A micro-batch rewrites only the affected partitions and shuffles only the
rows for its own cities and dates. Every update is idempotent, which turns the at-least-once delivery of
``foreachBatch`` into effectively exactly-once processing.
"""
