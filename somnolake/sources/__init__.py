"""Data sources and sinks: export files, lake tables and scratch storage."""
