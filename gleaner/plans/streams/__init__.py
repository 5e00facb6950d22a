"""Streaming jobs run as backfills over stored tables."""
