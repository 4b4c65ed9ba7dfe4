"""Streaming jobs: replication, current state, hourly volume, live results and replay-safe sinks."""
