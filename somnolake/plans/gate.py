"""Data quality gate between bronze and all downstream tables."""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from somnolake.operators.rules import PASSED_COLUMN
from somnolake.plans.parallel import run_in_parallel
from somnolake.plans.standing_orders import (
    is_withdrawn,
    with_released_patients,
    without_withdrawn,
)
from somnolake.sources.lake import Lake
from somnolake.sources.layout import LOAD_COLUMN, MAIN_LOAD
from somnolake.transforms import quality

log = logging.getLogger(__name__)


class QualityGateResult(NamedTuple):
    """Row counts, quarantine rate and pass/fail status of a quality gate run."""

    total_rows: int
    rejected_rows: int
    quarantine_rate: float
    gate_passed: bool


class QualityGateError(RuntimeError):
    """Raised when the bronze rejection rate exceeds the threshold."""

    def __init__(self, result: QualityGateResult, threshold: float) -> None:
        super().__init__(
            f"{result.rejected_rows} of {result.total_rows} records were rejected: "
            f"a rate of {result.quarantine_rate:.4f}, above the threshold of {threshold}"
        )
        self.verdict = result
        self.threshold = threshold


def run_quality_gate(
    lake: Lake, bronze: DataFrame, threshold: float = quality.MAX_REJECT_RATE
) -> QualityGateResult:
    """Quarantine all rejected records in ``bronze``, then overwrite the clean table or raise ``QualityGateError``.

    Rejected records are always stored, since they are needed to diagnose a failure. On failure, the existing clean
    table is left unchanged. Bronze is scanned at most twice and never shuffled.
    """
    records = with_released_patients(lake, bronze)
    result = _quarantine_and_evaluate(lake, records, threshold)
    lake.clean.replace(without_withdrawn(lake, quality.get_clean_records(records)))
    return result


def run_quality_gate_on_loads(
    lake: Lake, loads: Collection[str], threshold: float = quality.MAX_REJECT_RATE
) -> QualityGateResult:
    """Like ``run_quality_gate``, but check only the given bronze loads and overwrite only their clean partitions."""
    records = with_released_patients(lake, lake.bronze.read_loads(loads))
    result = _quarantine_and_evaluate(lake, records, threshold)
    lake.clean.replace_partitions(
        loads, without_withdrawn(lake, quality.get_clean_records(records))
    )
    return result


def _quarantine_and_evaluate(
    lake: Lake, records: DataFrame, threshold: float
) -> QualityGateResult:
    """Quarantine rejected records from loads not yet in quarantine, then check the rejection rate.

    Those loads are counted during the write. The rest are only counted, which scans a few narrow columns.
    ``MAIN_LOAD`` may have grown since the last run, so its rejected records are always overwritten. Withdrawn
    records are excluded from the counts.
    """
    quarantined_loads = set(lake.quarantine.filled_partitions()) - {MAIN_LOAD}
    is_known_load = (
        F.col(LOAD_COLUMN).isin(quarantined_loads)
        if LOAD_COLUMN in records.columns
        else F.lit(False)
    )
    count_exprs = quality.quality_count_aggregates(among=~is_withdrawn(lake))
    observation = Observation()
    known_records, new_records = (
        quality.flag_records(records.filter(condition))
        for condition in (is_known_load, ~is_known_load)
    )
    known_counts, _ = run_in_parallel(
        lake.spark,
        known_records.agg(*count_exprs).first,
        lambda: lake.quarantine.replace_partitions(
            [],
            new_records.observe(observation, *count_exprs).filter(
                ~F.col(PASSED_COLUMN)
            ),
        ),
    )

    total, rejected = (
        known_counts[name] + observation.get[name]
        for name in ("total_rows", "rejected_rows")
    )
    rate = rejected / total if total else 0.0
    result = QualityGateResult(total, rejected, rate, rate <= threshold)
    log.info("quality gate: %s", result)
    if not result.gate_passed:
        raise QualityGateError(result, threshold)
    return result
