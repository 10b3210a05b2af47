"""A PySpark lakehouse for the exports and live telemetry of home sleep-therapy devices."""
