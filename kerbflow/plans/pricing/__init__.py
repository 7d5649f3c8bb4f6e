"""The hourly airport surcharge, its variants and related reports."""
