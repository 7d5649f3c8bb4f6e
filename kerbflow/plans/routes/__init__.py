"""Reports on solved delivery plans."""
