"""Output directories and incrementally updated tables."""
