"""Readers and writers: archives, SequenceFiles, CSV, text and Parquet tables."""
