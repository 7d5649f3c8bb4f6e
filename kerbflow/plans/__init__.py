"""Batch jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output also
take ``output_dir``. The logic lives in reusable DataFrame transformations alongside each job. Each
domain's ``sql`` directory holds the DuckDB reference queries used by the tests.
"""
