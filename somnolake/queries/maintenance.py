"""Lake maintenance queries: backlog ingestion, compaction, rollback, quarantine replay and retention."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.functions.event_lists import event_count
from somnolake.functions.numbers import finite_or_null, sum_or_zero
from somnolake.functions.pseudonyms import patient_key
from somnolake.functions.times import utc_month
from somnolake.plans.amendments import apply_amendments
from somnolake.plans.compaction import (
    compact_loads,
    write_compacted_loads,
    plan_compaction,
)
from somnolake.plans.daily import run_daily
from somnolake.plans.handovers import merge_handovers
from somnolake.plans.identity import erase_patients
from somnolake.plans.loads import mark_finished
from somnolake.plans.repairs import (
    get_release_outcomes,
    release_repairable,
    withdraw_ingest_dates,
)
from somnolake.plans.retention import purge_expired
from somnolake.queries.common import (
    LAST_RUN,
    NOW,
    PERMISSIVE_REJECT_RATE,
    SALT,
    load_bronze,
    create_full_lake,
    load_export_files,
    create_lake,
    create_landing_folder,
    filter_daily_tables,
)
from somnolake.schema import SESSION_KEY
from somnolake.sources.exports import (
    land_files_by_date,
    parse_landing_path,
    many_small_files,
)
from somnolake.sources.lake import Lake
from somnolake.sources.layout import LOAD_COLUMN
from somnolake.sources.scratch import materialize, create_scratch_folder
from somnolake.sources.snapshots import load
from somnolake.sources.tables import Table
from somnolake.streaming.exports import ingest_dated_folders
from somnolake.transforms import quality, silver

FIRST_OPEN_FOLDER = date(2026, 4, 13)
FIRST_OPEN_MONTH = date(2026, 3, 1)
PURGE_DATES = (date(2026, 4, 1), date(2031, 12, 15))

# Each batch processes a fraction of the backlog, capped at a maximum file count.
BACKLOG_SHARE = 0.05
MAX_FILES_PER_BATCH = 100_000


def landing_backlog_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dated folders in batches, archive the closed ones and report each file's location and counts."""
    lake = create_lake(spark)
    files = load_export_files(spark, data_dir)
    folders = {
        name: create_scratch_folder(spark, name) for name in ("landing", "archive")
    }
    land_files_by_date(files, folders["landing"])
    files_per_batch = min(int(files.count() * BACKLOG_SHARE) + 1, MAX_FILES_PER_BATCH)
    for _ in range(2):
        ingest_dated_folders(
            lake,
            folders["landing"],
            files_per_batch,
            LAST_RUN,
            folders["archive"],
            FIRST_OPEN_FOLDER,
        )

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listings = (
        reader.load(folders[name]).select(
            *parse_landing_path("path"), F.lit(name).alias("location")
        )
        for name in folders
    )
    with many_small_files(spark):
        file_locations = materialize(DataFrame.union(*listings))
    per_file = lake.bronze.read().groupBy(*parse_landing_path("_source_file"))
    bronze_counts = per_file.agg(
        F.count("*").alias("row_count"), sum_or_zero(event_count()).alias("event_count")
    )
    return file_locations.join(
        bronze_counts, ["file_name", "landing_date"], "left"
    ).fillna(0)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact past months' daily loads, restarting after the compacted loads are written, and summarise each month."""
    lake = create_lake(spark)
    lake.bronze.append(
        load_bronze(spark, data_dir).withColumn(
            LOAD_COLUMN, quality.ingest_date().cast("string")
        )
    )
    mark_finished(lake, lake.bronze.partitions())
    files_before = materialize(_count_files_per_month(lake, "files_before"))
    plan_compaction(lake, FIRST_OPEN_MONTH)
    write_compacted_loads(lake)
    compact_loads(lake, FIRST_OPEN_MONTH)

    month = utc_month("_ingested_at_utc").alias("ingest_month")
    per_source = lake.bronze.read().groupBy(month, "_ingested_at_utc", "_source_file")
    source_stats = per_source.agg(
        F.count("*").alias("rows"), sum_or_zero(event_count()).alias("events")
    )
    monthly_stats = source_stats.groupBy("ingest_month").agg(
        (F.col("ingest_month") < FIRST_OPEN_MONTH).alias("compacted"),
        F.sum("rows").alias("row_count"),
        F.count_distinct("_ingested_at_utc").alias("load_count"),
        F.count_distinct("_source_file").alias("source_files"),
        F.sum("events").alias("event_count"),
    )
    return monthly_stats.join(files_before, "ingest_month").join(
        _count_files_per_month(lake, "files_after"), "ingest_month"
    )


def governed_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasures and amendments, run the daily job on the landed files and summarise its tables per patient."""
    lake = create_full_lake(spark, data_dir)
    erase_patients(lake, load(spark, data_dir, "erasure_requests"), SALT, NOW)
    apply_amendments(lake, load(spark, data_dir, "session_amendments"), NOW)
    run_daily(
        lake,
        create_landing_folder(load_export_files(spark, data_dir)),
        SALT,
        LAST_RUN,
        PERMISSIVE_REJECT_RATE,
    )

    one = F.lit(1)
    metrics = {
        "bronze_rows": (lake.bronze, one),
        "quarantine_rows": (lake.quarantine, one),
        "vault_rows": (lake.vault, one),
        "session_rows": (lake.sessions, one),
        "event_rows": (lake.events, one),
        "total_minutes": (lake.sessions, F.col("duration_minutes")),
        "compliant_sessions": (lake.compliance, F.col("compliant_night")),
        "trend_total": (lake.ahi_trend, finite_or_null("ahi_7night_avg")),
    }
    metric_dfs = (
        _select_with_patient_key(table, value.alias(name))
        for name, (table, value) in metrics.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    ).dropna(subset="patient_key")
    return combined.groupBy("patient_key").agg(
        *(sum_or_zero(name).alias(name) for name in metrics)
    )


def ingest_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back ingest dates that individually fail the quality gate and return the changed sessions."""
    lake = create_full_lake(spark, data_dir)
    failed_batches = quality.evaluate_quality_gate_by_batch(
        quality.flag_records(lake.bronze.read())
    ).filter("NOT batch_passed")
    column_aliases = {
        "record_id": "record_id",
        "_ingested_at_utc": "ingested_at_utc",
        "ahi": "ahi",
    }
    sessions_before = materialize(
        lake.sessions.read().select(*SESSION_KEY, *column_aliases)
    )
    withdraw_ingest_dates(
        lake, [row.ingest_date for row in failed_batches.collect()], SALT
    )

    diff_columns = (
        F.col(side)[name].alias(f"{side}_{alias}")
        for side in ("old", "new")
        for name, alias in column_aliases.items()
    )
    return silver.diff_sessions(
        sessions_before, lake.sessions.read(), *column_aliases
    ).select(*SESSION_KEY, "change_type", *diff_columns)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release rejects missing only ``patient_id`` by assigning the device's holder; return every reject's outcome."""
    lake = create_full_lake(spark, data_dir)
    merge_handovers(lake, load(spark, data_dir, "device_handovers"), SALT)
    release_repairable(lake, SALT, NOW)
    return get_release_outcomes(lake, SALT)


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge all nine tables as of each purge date and return row counts, with control totals for two marts."""
    lake = create_full_lake(spark, data_dir)
    reports = []
    control_columns = {
        lake.ahi_trend: finite_or_null("ahi_7night_avg"),
        lake.fleet_health: F.col("total_sessions"),
    }
    for as_of in PURGE_DATES:
        counts = filter_daily_tables(purge_expired(lake, as_of), lake)
        control_totals = (
            F.when(
                F.col("table_name") == table.name,
                float(table.read().agg(sum_or_zero(value)).first()[0]),
            )
            for table, value in control_columns.items()
        )
        reports.append(counts.withColumn("control_total", F.coalesce(*control_totals)))
    return DataFrame.union(*reports)


def _count_files_per_month(lake: Lake, name: str) -> DataFrame:
    per_month = lake.bronze.read_loads().groupBy(
        utc_month("_ingested_at_utc").alias("ingest_month")
    )
    return per_month.agg(F.count_distinct("_metadata.file_path").alias(name))


def _select_with_patient_key(table: Table, value: Column) -> DataFrame:
    df = table.read()
    return df.select(
        "patient_key" if "patient_key" in df.columns else patient_key(SALT), value
    )
