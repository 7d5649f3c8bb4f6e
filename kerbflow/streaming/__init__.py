"""Streaming jobs.

The ``start_...`` functions accept streaming DataFrames from any source. The jobs stream a data
directory through them and return the persisted result. When rerun with the same output directory,
a job resumes from its checkpoint and processes only new input.

Documents can arrive days late and must still be included, so no job sets a watermark. Spark's state
store holds the hourly and windowed aggregates. Full history is stored in journals, from which a
micro-batch reads only the hours it covers. Results are stored in tables partitioned by day, and a
micro-batch rewrites only the partitions it changes.
"""
