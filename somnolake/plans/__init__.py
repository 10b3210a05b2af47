"""Batch jobs that read and write the lake's tables. Each is safe to rerun after a failure."""
