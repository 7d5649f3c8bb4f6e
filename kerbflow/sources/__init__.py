"""Schemas, readers and flattening transforms for each feed. The transforms also support streams."""
