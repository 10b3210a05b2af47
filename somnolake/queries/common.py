"""Shared settings and setup helpers for the predefined queries."""

from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.functions.event_lists import event_count
from somnolake.plans.daily import run_daily
from somnolake.plans.layers import build_silver
from somnolake.sources.exports import land_files
from somnolake.sources.lake import Lake
from somnolake.sources.layout import DEFAULT_LAYOUT, LAYOUTS
from somnolake.sources.scratch import materialize, create_scratch_folder
from somnolake.sources.snapshots import load, load_repartitioned
from somnolake.transforms import nights, quality, silver

# Salts for sample data only. A production lake gets its salt from a secret store.
SALT = "fixture-salt"
STUDY_SALT = "study-salt"
ROTATED_SALT = "rotated-salt"

# A snapshot's records end on the report date. Its landed files cover two more runs of the daily job.
REPORT_DATE = date(2026, 3, 31)
NOW = datetime(2026, 4, 1, tzinfo=UTC)
FIRST_RUN = datetime(2026, 4, 8, 5, tzinfo=UTC)
LAST_RUN = datetime(2026, 4, 17, 5, tzinfo=UTC)

# No reject rate can exceed this threshold. Used by queries that exercise stages downstream of the quality gate.
PERMISSIVE_REJECT_RATE = 1.0

LAYOUT_CONFIG_KEY = "spark.somnolake.layout"


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty scratch lake with its own catalog schemas, using the layout set in the Spark config."""
    layout = LAYOUTS[spark.conf.get(LAYOUT_CONFIG_KEY, DEFAULT_LAYOUT)]
    return Lake(
        spark,
        create_scratch_folder(spark, "lake"),
        f"scratch_{uuid4().hex[:12]}_",
        layout,
    )


def create_bronze_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with the snapshot's raw records in its bronze table."""
    lake = create_lake(spark)
    lake.bronze.append(load_repartitioned(spark, data_dir, "device_sessions"))
    return lake


def create_full_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and run the daily job to build all nine tables from the snapshot's raw records."""
    lake = create_bronze_lake(spark, data_dir)
    run_daily(lake, None, SALT, NOW, PERMISSIVE_REJECT_RATE)
    return lake


def create_silver_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake, write the snapshot's clean records to it and run the silver stage."""
    lake = create_lake(spark)
    lake.clean.replace(
        quality.get_clean_records(
            load_repartitioned(spark, data_dir, "device_sessions")
        )
    )
    build_silver(lake, SALT, NOW)
    return lake


def create_landing_folder(files: DataFrame) -> str:
    """Write the given export files to a new scratch landing folder and return its path."""
    landing = create_scratch_folder(files.sparkSession, "landing")
    land_files(files, landing)
    return landing


def load_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot's landed files that have not been ingested yet."""
    return load_repartitioned(spark, data_dir, "export_files")


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot's raw records."""
    return load(spark, data_dir, "device_sessions")


def load_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot's records that pass the quality rules."""
    return quality.get_clean_records(load_bronze(spark, data_dir))


def load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver sessions from the snapshot on the fly."""
    return silver.build_sessions(load_clean_records(spark, data_dir), SALT)


def load_sessions_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver sessions, including the event list of the upload retained by deduplication."""
    return silver.build_sessions(load_clean_records(spark, data_dir), SALT, "events")


def materialize_sessions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the given session columns for queries that scan them multiple times."""
    return materialize(load_sessions(spark, data_dir).select(*columns))


def load_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build patient nights from the snapshot's sessions."""
    return nights.patient_nights(load_sessions(spark, data_dir))


def split_by_timestamp(
    df: DataFrame, column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before ``cutoff`` and those at or after it. The timestamp column must be non-null."""
    return df.filter(F.col(column) < cutoff), df.filter(F.col(column) >= cutoff)


def filter_daily_tables(counts: DataFrame, lake: Lake) -> DataFrame:
    """Filter a report to rows whose ``table_name`` is one of the daily job's nine tables."""
    return counts.filter(
        F.col("table_name").isin([table.name for table in lake.daily_tables])
    )


def with_event_count(records: DataFrame) -> DataFrame:
    """Replace the ``events`` array with ``event_count`` to flatten records for display."""
    return records.select(
        *(
            event_count().alias("event_count") if c == "events" else c
            for c in records.columns
        )
    )


def summarize_silver_by_patient(lake: Lake) -> DataFrame:
    """Join each vault row to per-patient aggregates of the silver sessions and events tables."""
    session_stats = (
        lake.sessions.read()
        .groupBy("patient_key")
        .agg(
            F.count("*").alias("session_rows"),
            F.min("session_start_utc").alias("first_start_utc"),
            F.max("session_start_utc").alias("last_start_utc"),
        )
    )
    event_stats = (
        lake.events.read()
        .groupBy("patient_key")
        .agg(
            F.count("*").alias("event_rows"),
            F.count("event_timestamp_utc").alias("timed_event_rows"),
        )
    )
    joined = (
        lake.vault.read()
        .join(session_stats, "patient_key", "left")
        .join(event_stats, "patient_key", "left")
    )
    return joined.fillna(0, ["session_rows", "event_rows", "timed_event_rows"])
