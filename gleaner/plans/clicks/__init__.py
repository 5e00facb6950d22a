"""Preprocessing and profiling of a job site's click log."""
