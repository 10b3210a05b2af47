"""Tracking of bronze loads processed through to gold. There is one load per ingest batch, not per row or file."""

from collections.abc import Iterable

from pyspark.sql import functions as F

from somnolake.sources.lake import Lake
from somnolake.sources.literals import create_literal_df


def get_unfinished_loads(lake: Lake, loads: Iterable[str]) -> list[str]:
    """Return the given loads that have not reached gold yet, in sorted order."""
    loads = set(loads)
    if loads and lake.finished_loads.exists():
        loads -= {
            row.load
            for row in lake.finished_loads.read()
            .filter(F.col("load").isin(loads))
            .collect()
        }
    return sorted(loads)


def mark_finished(lake: Lake, loads: Iterable[str]) -> None:
    """Mark the loads as fully processed."""
    if unfinished_loads := get_unfinished_loads(lake, loads):
        lake.finished_loads.append(
            create_literal_df(lake.spark, zip(unfinished_loads), "load string")
        )


def reset_load_status(lake: Lake, load: str) -> None:
    """Clear a load's quarantined records and finished status before its rows are overwritten."""
    lake.quarantine.clear([load])
    if lake.finished_loads.exists():
        lake.finished_loads.delete_where(F.col("load") == load)
