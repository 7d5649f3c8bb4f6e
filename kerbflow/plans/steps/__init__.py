"""Individual pipeline steps, each run on a full table, for tracing a metric to its source rows."""
