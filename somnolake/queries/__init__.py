"""Predefined queries that run each job and report on a snapshot (a folder with one Parquet table per input).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
lake under the shared scratch folder, so they are isolated from the snapshot and from each other.
"""
