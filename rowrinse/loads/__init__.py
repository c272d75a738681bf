"""Incremental loads that update published tables without a full rebuild."""
