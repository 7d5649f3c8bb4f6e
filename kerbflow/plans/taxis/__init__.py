"""Spatial analysis of available taxis and data quality checks for the taxi feed."""
