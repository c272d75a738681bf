"""Sinks for output destinations, timestamped snapshots and tables upserted by key."""
