"""Recommender training, inference and evaluation on the click log of a job site."""
