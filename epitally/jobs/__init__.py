"""Batch jobs that read from input paths and publish to output paths. Each is safe to rerun after an interruption."""
