"""Assign street art to city quarters using a spatial join with nearby addresses."""
