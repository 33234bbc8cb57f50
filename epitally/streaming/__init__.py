"""Structured Streaming versions of the intake, linkage and dashboard jobs."""
