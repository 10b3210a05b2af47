"""Queries that run the daily medallion job and its individual stages against stored tables."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.functions.times import DAY
from somnolake.plans.daily import (
    STAGES,
    StageFailedError,
    get_row_counts,
    run_daily,
    run_increment,
)
from somnolake.plans.gate import QualityGateError, run_quality_gate
from somnolake.plans.layers import build_gold, refresh_vault
from somnolake.queries.common import (
    FIRST_RUN,
    LAST_RUN,
    NOW,
    SALT,
    load_bronze,
    create_full_lake,
    load_clean_records,
    load_export_files,
    create_bronze_lake,
    create_silver_lake,
    create_lake,
    create_landing_folder,
    load_sessions,
    summarize_silver_by_patient,
    split_by_timestamp,
)
from somnolake.sources.exports import land_files
from somnolake.sources.lake import Lake
from somnolake.sources.layout import LOAD_COLUMN
from somnolake.sources.literals import create_literal_df
from somnolake.transforms.marts import session_date
from somnolake.transforms.quality import MAX_REJECT_RATE, ingest_date

STRICT_REJECT_RATE = 0.02

_GATE_REPORT_SCHEMA = (
    "run_no int, total_rows bigint, rejected_rows bigint, quarantine_rate double, gate_passed boolean, "
    "stored_quarantine_rows bigint, stored_clean_rows bigint"
)
_RECOVERY_REPORT_SCHEMA = "patient_key string, _created_at_utc timestamp, session_rows bigint, event_rows bigint, compliant_sessions bigint"
_TREND_SCHEMA = "patient_key string, session_date date, ahi double, ahi_7night_avg double, severity_label_device string"


def medallion_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on existing bronze data and all landed files, and return row counts for its nine tables."""
    lake = create_bronze_lake(spark, data_dir)
    _run_daily_allowing_gate_failure(
        lake, create_landing_folder(load_export_files(spark, data_dir)), LAST_RUN
    )
    return create_literal_df(
        spark, get_row_counts(lake).items(), "table_name string, row_count bigint"
    )


def medallion_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on two dates, restarting the second run after the vault stage, and summarise each patient."""
    lake = create_bronze_lake(spark, data_dir)
    early_files, late_files = split_by_timestamp(
        load_export_files(spark, data_dir), "landed_at_utc", FIRST_RUN
    )
    landing = create_landing_folder(early_files)
    _run_daily_allowing_gate_failure(lake, landing, FIRST_RUN)
    land_files(late_files, landing)
    _run_daily_allowing_gate_failure(
        lake, landing, LAST_RUN, stages=("ingest", "gate", "vault")
    )
    _run_daily_allowing_gate_failure(lake, landing, LAST_RUN)

    if not lake.vault.exists():
        return create_literal_df(spark, [], _RECOVERY_REPORT_SCHEMA)
    compliant_counts = (
        lake.compliance.read()
        .groupBy("patient_key")
        .agg(F.sum("compliant_night").alias("compliant_sessions"))
    )
    patients = summarize_silver_by_patient(lake).select(
        "patient_key", "_created_at_utc", "session_rows", "event_rows"
    )
    return patients.join(compliant_counts, "patient_key", "left").fillna(
        0, "compliant_sessions"
    )


def medallion_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake from bronze, process the landed files incrementally and return the trend mart."""
    lake = create_bronze_lake(spark, data_dir)
    with _suppress_gate_failure():
        run_daily(lake, None, SALT, NOW)
    with _suppress_gate_failure():
        run_increment(
            lake,
            create_landing_folder(load_export_files(spark, data_dir)),
            SALT,
            LAST_RUN,
        )
    return lake.ahi_trend.read(or_like=create_literal_df(spark, [], _TREND_SCHEMA))


def quality_gate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate twice on the same bronze data and report the result and row counts to show idempotency."""
    lake = create_lake(spark)
    bronze = load_bronze(spark, data_dir).withColumn(LOAD_COLUMN, F.lit("snapshot"))
    _run_gate_and_report(lake, 1, bronze, MAX_REJECT_RATE)
    return create_literal_df(
        spark,
        [_run_gate_and_report(lake, 2, bronze, MAX_REJECT_RATE)],
        _GATE_REPORT_SCHEMA,
    ).drop("run_no")


def quality_gate_abort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on pre-2026 records, then on all records with a strict threshold, and report each run."""
    lake = create_lake(spark)
    bronze = load_bronze(spark, data_dir).withColumn(
        LOAD_COLUMN, F.year(ingest_date()).cast("string")
    )
    early_records, _ = split_by_timestamp(
        bronze, "_ingested_at_utc", datetime(2026, 1, 1, tzinfo=UTC)
    )
    reports = [
        _run_gate_and_report(lake, 1, early_records, MAX_REJECT_RATE),
        _run_gate_and_report(lake, 2, bronze, STRICT_REJECT_RATE),
    ]
    return create_literal_df(spark, reports, _GATE_REPORT_SCHEMA).drop(
        "quarantine_rate"
    )


def vault_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the vault once with the early records and twice with all records, then return it."""
    lake = create_lake(spark)
    clean_records = load_clean_records(spark, data_dir)
    first_refresh = datetime(2026, 2, 1, tzinfo=UTC)
    early_records, _ = split_by_timestamp(
        clean_records, "_ingested_at_utc", first_refresh
    )
    for records, clock in (
        (early_records, first_refresh),
        (clean_records, NOW),
        (clean_records, NOW + DAY),
    ):
        refresh_vault(lake, records, SALT, clock)
    return lake.vault.read()


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver stage on a stored clean table and summarise its output per patient."""
    lake = create_silver_lake(spark, data_dir)
    return summarize_silver_by_patient(lake).drop("patient_id", "_created_at_utc")


def gold_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold stage on stored silver sessions and summarise the three marts per date."""
    lake = create_lake(spark)
    lake.sessions.replace(load_sessions(spark, data_dir))
    build_gold(lake)

    compliance = (
        lake.compliance.read()
        .groupBy("session_date")
        .agg(
            F.count("*").alias("compliance_rows"),
            F.sum("compliant_night").alias("compliant_rows"),
        )
    )
    trend = (
        lake.ahi_trend.read()
        .groupBy("session_date")
        .agg(
            F.count("*").alias("trend_rows"),
            F.max("ahi_7night_avg").alias("max_ahi_7night_avg"),
        )
    )
    last_sessions = lake.fleet_health.read().select(
        F.col("last_session_start_utc").alias("session_start_utc")
    )
    fleet = last_sessions.groupBy(session_date()).agg(
        F.count("*").alias("devices_last_seen")
    )
    return (
        compliance.join(trend, "session_date")
        .join(fleet, "session_date", "left")
        .fillna(0, "devices_last_seen")
    )


def _run_daily_allowing_gate_failure(
    lake: Lake, landing: str, clock: datetime, stages: Collection[str] = STAGES
) -> None:
    with _suppress_gate_failure():
        run_daily(lake, landing, SALT, clock, stages=stages)


@contextmanager
def _suppress_gate_failure() -> Iterator[None]:
    """Suppress quality gate failures, which the reports treat as a valid outcome. All other errors propagate."""
    try:
        yield
    except StageFailedError as exc:
        if not isinstance(exc.__cause__, QualityGateError):
            raise


def _run_gate_and_report(
    lake: Lake, run_no: int, bronze: DataFrame, threshold: float
) -> tuple:
    try:
        gate_result = run_quality_gate(lake, bronze, threshold)
    except QualityGateError as exc:
        gate_result = exc.verdict
    return (run_no, *gate_result, lake.quarantine.count(), lake.clean.count())
