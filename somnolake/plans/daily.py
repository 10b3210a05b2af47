"""The daily pipeline, from landing zone files to gold marts."""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from somnolake.functions.pseudonyms import require_salt
from somnolake.plans.compaction import finish_compaction
from somnolake.plans.gate import run_quality_gate_on_loads, run_quality_gate
from somnolake.plans.incremental import merge_clean
from somnolake.plans.layers import (
    build_gold,
    load_silver_events,
    refresh_vault,
    replace_silver,
)
from somnolake.plans.loads import mark_finished, get_unfinished_loads
from somnolake.plans.parallel import run_in_parallel
from somnolake.sources.lake import Lake
from somnolake.streaming.exports import start_ingest
from somnolake.transforms.quality import MAX_REJECT_RATE

log = logging.getLogger(__name__)

STAGES = ("ingest", "gate", "vault", "silver", "gold")


class StageFailedError(RuntimeError):
    """Raised when a stage of the daily job fails and later stages are skipped. The original exception is chained."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


def run_daily(
    lake: Lake,
    landing: str | None,
    salt: str,
    clock: datetime | None = None,
    threshold: float = MAX_REJECT_RATE,
    stages: Collection[str] = STAGES,
    files_per_batch: int | None = None,
) -> None:
    """Ingest new files, run the quality gate on all of bronze, then refresh the vault, silver and gold.

    Stages are idempotent and exchange data only through stored tables, so rerun the job to recover from any
    interruption. ``stages`` lets a scheduler run them as separate tasks. Pass ``None`` for
    ``landing`` if a separate streaming job populates bronze.
    """
    require_salt(salt)
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(f"unknown stages: {', '.join(sorted(unknown_stages))}")
    clock = clock or datetime.now(UTC)
    actions = {
        "ingest": lambda: _ingest(lake, landing, clock, files_per_batch),
        "gate": lambda: _gate_pending_loads(lake, threshold),
        "vault": lambda: refresh_vault(lake, lake.clean.read(), salt, clock),
        "silver": lambda: replace_silver(lake, salt),
        "gold": lambda: build_gold(lake),
    }
    lake.create_schemas()
    finish_compaction(lake)
    for name in sorted(set(stages), key=STAGES.index):
        with _stage_context(name):
            actions[name]()
    if "gold" in stages:
        mark_finished(lake, lake.events.partitions())


def run_increment(
    lake: Lake,
    landing: str | None,
    salt: str,
    clock: datetime | None = None,
    threshold: float = MAX_REJECT_RATE,
    files_per_batch: int | None = None,
) -> list[str]:
    """Run the daily job incrementally for a large lake: process only unfinished bronze loads and return their ids.

    Produces the same nine tables as ``run_daily``, at a cost that scales with the new uploads rather than the full
    history. The quality gate checks only those uploads, so valid historical data cannot mask a bad batch. Loads are
    marked finished only at the very end, so rerun the job to recover from a failure.
    """
    require_salt(salt)
    clock = clock or datetime.now(UTC)
    lake.create_schemas()
    finish_compaction(lake)
    with _stage_context("ingest"):
        _ingest(lake, landing, clock, files_per_batch)
    loads = get_unfinished_loads(lake, lake.bronze.partitions())
    if not loads:
        return loads

    with _stage_context("gate"):
        run_quality_gate_on_loads(lake, loads, threshold)
    with _stage_context("vault"):
        refresh_vault(lake, lake.clean.read(loads), salt, clock)
    with _stage_context("silver"):
        load_silver_events(lake, loads, salt)
    with _stage_context("gold"):
        merge_clean(lake, lake.clean.read(loads), salt, log_as=loads[0])
    mark_finished(lake, loads)
    return loads


def get_row_counts(lake: Lake) -> dict[str, int]:
    """Return the row count of each table in the daily job, or 0 for a table that was never written."""
    counts = run_in_parallel(lake.spark, *(table.count for table in lake.daily_tables))
    return {
        table.name: count
        for table, count in zip(lake.daily_tables, counts, strict=True)
    }


@contextmanager
def _stage_context(name: str) -> Iterator[None]:
    log.info("stage '%s' begins", name)
    try:
        yield
    except Exception as error:
        log.error("stage '%s' failed; later stages are skipped", name)
        raise StageFailedError(name, error) from error


def _ingest(
    lake: Lake, landing: str | None, clock: datetime, files_per_batch: int | None
) -> None:
    if landing is not None:
        start_ingest(
            lake, landing, clock, files_per_batch=files_per_batch
        ).awaitTermination()


def _gate_pending_loads(lake: Lake, threshold: float) -> None:
    """Validate the current bronze loads. Those with no clean records need no further processing, so mark them finished."""
    loads = lake.bronze.partitions()
    run_quality_gate(lake, lake.bronze.read_loads(loads), threshold)
    mark_finished(lake, set(loads) - set(lake.clean.partitions()))
