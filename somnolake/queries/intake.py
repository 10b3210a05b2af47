"""Queries that ingest, validate and write export files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.functions.event_lists import event_count
from somnolake.functions.numbers import sum_or_zero
from somnolake.functions.times import HOUR
from somnolake.plans.extracts import write_verified_export
from somnolake.plans.intake import (
    evolve_schema,
    check_schema,
    quarantine_malformed_lines,
)
from somnolake.queries.common import (
    FIRST_RUN,
    LAST_RUN,
    load_bronze,
    with_event_count,
    load_export_files,
    create_bronze_lake,
    create_lake,
    create_landing_folder,
    split_by_timestamp,
)
from somnolake.schema import LINEAGE_SCHEMA, TEXT, nullable_struct
from somnolake.sources.exports import (
    compute_export_bucket_count,
    land_files,
    read_lines,
)
from somnolake.sources.scratch import create_scratch_folder
from somnolake.sources.snapshots import get_input_bytes, load
from somnolake.streaming.exports import (
    ingest_available,
    start_ingest,
    start_quality_split,
)
from somnolake.streaming.replay import replay, split_into_batches
from somnolake.transforms.exports import (
    EXTRA_FIELDS,
    NO_VERSION,
    build_bronze_rows,
    split_lines,
    verify_checksums,
)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed files into an empty bronze table and return its records."""
    lake = create_lake(spark)
    ingest_available(lake, create_landing_folder(load_export_files(spark, data_dir)))
    return with_event_count(lake.bronze.read().drop(*LINEAGE_SCHEMA.names))


def bronze_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream three times, once with no new files, and count rows and events per run and device."""
    lake = create_lake(spark)
    early_files, late_files = split_by_timestamp(
        load_export_files(spark, data_dir), "landed_at_utc", FIRST_RUN
    )
    landing = create_landing_folder(early_files)
    start_ingest(lake, landing, FIRST_RUN).awaitTermination()
    start_ingest(lake, landing, FIRST_RUN + HOUR).awaitTermination()
    land_files(late_files, landing)
    start_ingest(lake, landing, LAST_RUN).awaitTermination()
    per_run = lake.bronze.read().groupBy("_ingested_at_utc", "device_id")
    return per_run.agg(
        F.count("*").alias("row_count"), sum_or_zero(event_count()).alias("event_count")
    )


def bronze_ingest_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one ingest stream running while files land in batches, then count the stored copies of each record."""
    lake = create_lake(spark)
    landing = create_scratch_folder(spark, "landing")
    query = start_ingest(lake, landing, every=timedelta(milliseconds=100))
    try:
        for batch in split_into_batches(
            load_export_files(spark, data_dir), "landed_at_utc", 3
        ):
            land_files(batch, landing)
            query.processAllAvailable()
    finally:
        query.stop()
    per_record = lake.bronze.read().groupBy("record_id")
    return per_record.agg(
        F.count("*").alias("copies"), sum_or_zero(event_count()).alias("event_count")
    )


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an entire landing folder in one batch and return its records with their nested events."""
    landing = create_landing_folder(load_export_files(spark, data_dir))
    return build_bronze_rows(read_lines(spark.read, landing)).drop(
        *LINEAGE_SCHEMA.names
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``firmware_version`` to the bronze schema, ingest new files and count old and new rows per version."""
    lake = create_bronze_lake(spark, data_dir)
    old_loads = set(lake.bronze.partitions())
    evolve_schema(lake, nullable_struct(firmware_version=TEXT))
    start_ingest(
        lake, create_landing_folder(load_export_files(spark, data_dir))
    ).awaitTermination()

    old_records = lake.bronze.read(old_loads).withColumn("is_new", F.lit(False))
    new_records = lake.bronze.read(
        set(lake.bronze.partitions()) - old_loads
    ).withColumn("is_new", F.lit(True))
    version_columns = ["schema_version", "firmware_version"]
    return (
        old_records.unionByName(new_records)
        .fillna(NO_VERSION, version_columns)
        .groupBy(version_columns)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_rows"),
            F.count_if("is_new").alias("new_rows"),
            F.count(EXTRA_FIELDS).alias("rows_with_extras"),
        )
    )


def stream_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the files in a stream that is restarted halfway and return the counts per file."""
    lake = create_lake(spark)
    replay(
        split_into_batches(load_export_files(spark, data_dir), "landed_at_utc", 2),
        lambda files: start_quality_split(lake, files),
    )
    return lake.file_tally.read()


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from the landed files and return them with their raw text."""
    lake = create_lake(spark)
    quarantine_malformed_lines(lake, split_lines(load_export_files(spark, data_dir)))
    return lake.malformed_lines.read().drop("patient_id")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the landed files per schema version and field."""
    return check_schema(split_lines(load_export_files(spark, data_dir)), strict=False)


def checksum_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify checksums against the manifest to identify intact, corrupt, unlisted and missing files."""
    return verify_checksums(
        load(spark, data_dir, "export_files"), load(spark, data_dir, "export_manifest")
    )


def export_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze as JSONL files bucketed by device, read them back and summarise each device."""
    folder = f"{create_scratch_folder(spark, 'export')}/records"
    num_buckets = compute_export_bucket_count(
        get_input_bytes(spark, data_dir, "device_sessions")
    )
    return (
        write_verified_export(load_bronze(spark, data_dir), folder, num_buckets)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("record_id").alias("distinct_records"),
            F.count_if(F.col("events").isNull()).alias("null_event_lists"),
            sum_or_zero(F.array_size("events")).alias("event_count"),
            sum_or_zero("duration_minutes").alias("total_minutes"),
        )
    )
