"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder and writes through a sink
that is idempotent per micro-batch (Spark's file sink, or ``foreachBatch``
writing to a folder named by the batch id), so a stream stopped and restarted
with the same checkpoint neither loses nor repeats rows, and the final result
does not depend on how the input was split into batches.
"""
