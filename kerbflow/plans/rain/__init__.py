"""Rainfall by gauge."""
