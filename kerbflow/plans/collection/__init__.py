"""Ingestion jobs, from backfill requests to landed documents."""
