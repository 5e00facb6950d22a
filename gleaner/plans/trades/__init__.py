"""Aggregations and rankings over historical market feed data."""
