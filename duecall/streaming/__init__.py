"""Structured Streaming jobs that update tables incrementally.

Rows can arrive days late and must not be dropped, so no job sets a watermark. State bounded by
the size of the result is kept in Spark's state store. State that grows with the input, such as
deduplication history, is kept in date-partitioned tables, and each micro-batch reads only the
partitions it affects.

Each job has its own directory under ``output_dir`` and resumes from it when restarted. Results
are independent of restarts, row order and micro-batch boundaries.
"""
