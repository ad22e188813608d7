"""Reusable DataFrame transformations for the recommender."""
