"""Pipelines that compose the operators to transform three raw feeds into one row per person."""
