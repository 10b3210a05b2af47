"""Compact the many small loads of past months into one load of large files per month.

All load-partitioned tables are compacted the same way, so a load id refers to the same rows in each. The plan and each
verified copy are recorded in ``lake.load_merges`` so that an interrupted compaction can resume. Until it does, readers
may see duplicate rows for a month, so the daily jobs finish any pending compaction before they start.
"""

from collections import defaultdict
from datetime import date
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from somnolake.functions.times import utc_month
from somnolake.plans.loads import mark_finished, get_unfinished_loads
from somnolake.plans.parallel import run_in_parallel
from somnolake.sources.lake import Lake
from somnolake.sources.layout import LOAD_COLUMN
from somnolake.sources.literals import create_literal_df
from somnolake.sources.tables import Table

MERGED_LOAD_PREFIX = "merged"
# Small files shrink when compacted, so the output files will be smaller than this.
SOURCE_BYTES_PER_FILE = 256 * 2**20

_COMPACTION_PLAN_SCHEMA = (
    "merged string, table_name string, loads array<string>, is_verified boolean"
)


class CompactionVerificationError(RuntimeError):
    """Raised when the rows of a compacted load do not match those of its source loads."""


def compact_loads(lake: Lake, cutoff_date: date) -> None:
    """Compact the loads of each ingest month before the month of ``cutoff_date``, unless already compacted."""
    finish_compaction(lake)
    plan_compaction(lake, cutoff_date)
    finish_compaction(lake)


def plan_compaction(lake: Lake, cutoff_date: date) -> None:
    """Record which loads to compact. Loads not yet in gold are grouped separately so incremental runs read only those."""
    last_month = F.max(utc_month("_ingested_at_utc")).alias("month")
    loads = (
        lake.bronze.read_loads()
        .groupBy(LOAD_COLUMN)
        .agg(last_month)
        .filter(F.col("month") < cutoff_date.replace(day=1))
    )
    pending_loads = set(get_unfinished_loads(lake, lake.bronze.partitions()))
    load_groups = defaultdict(list)
    for load, month in loads.collect():
        load_groups[month, load in pending_loads].append(load)

    compactions = {
        f"{MERGED_LOAD_PREFIX}-{month:%Y-%m}-{uuid4().hex[:8]}": source_loads
        for (month, _), source_loads in load_groups.items()
        if len(source_loads) > 1 or not source_loads[0].startswith(MERGED_LOAD_PREFIX)
    }
    if compactions:
        mark_finished(
            lake,
            [
                target_load
                for target_load, source_loads in compactions.items()
                if source_loads[0] not in pending_loads
            ],
        )
        tables = [
            table
            for table in (lake.bronze, lake.quarantine, lake.clean, lake.events)
            if table.exists()
        ]
        steps = [
            (target_load, table.name, source_loads, False)
            for target_load, source_loads in compactions.items()
            for table in tables
        ]
        lake.load_merges.append(
            create_literal_df(lake.spark, steps, _COMPACTION_PLAN_SCHEMA)
        )


def write_compacted_loads(lake: Lake) -> list[tuple[Table, list[str]]]:
    """Write and verify the planned compacted loads, and return the source loads that can be deleted from each table.

    A month uses only one task per output file, so months are compacted concurrently. Each is staged
    separately and swapped into its own partition.
    """
    steps = lake.load_merges.read().collect() if lake.load_merges.exists() else []
    verified_steps = {
        (step.merged, step.table_name) for step in steps if step.is_verified
    }
    tables = {table.name: table for table in lake.tables}
    planned_steps = [step for step in steps if not step.is_verified]
    append_lock = Lock()

    def run_step(target_load: str, table_name: str, source_loads: list[str]) -> None:
        _copy_and_verify(tables[table_name], source_loads, target_load)
        with append_lock:
            lake.load_merges.append(
                create_literal_df(
                    lake.spark,
                    [(target_load, table_name, source_loads, True)],
                    _COMPACTION_PLAN_SCHEMA,
                )
            )

    pending_steps = [
        (target_load, name, loads)
        for target_load, name, loads, _ in planned_steps
        if (target_load, name) not in verified_steps
    ]
    run_in_parallel(lake.spark, *(partial(run_step, *step) for step in pending_steps))
    return [(tables[step.table_name], step.loads) for step in planned_steps]


def finish_compaction(lake: Lake) -> None:
    """Complete any planned compaction, then delete the source loads and clear the plan."""
    if superseded_loads := write_compacted_loads(lake):
        for table, loads in superseded_loads:
            table.clear(loads)
        lake.load_merges.clear(lake.load_merges.partitions())


def _copy_and_verify(table: Table, source_loads: list[str], target_load: str) -> None:
    source_bytes = table.files(source_loads).agg(F.sum("file_size")).first()[0] or 0
    table.write_load(
        table.read(source_loads).coalesce(
            max(source_bytes // SOURCE_BYTES_PER_FILE, 1)
        ),
        target_load,
    )
    expected, actual = run_in_parallel(
        table.spark,
        lambda: _checksum(table.read(source_loads)),
        lambda: _checksum(table.read([target_load])),
    )
    if expected != actual:
        table.clear([target_load])
        raise CompactionVerificationError(
            f"{target_load} of {table.name} has {actual[0]} rows that differ from the {expected[0]} to be merged"
        )


def _checksum(df: DataFrame) -> Row:
    return df.selectExpr("count(*)", "sum(cast(xxhash64(*) AS decimal(28, 0)))").first()
