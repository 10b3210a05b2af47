"""Queries that run each bronze-to-silver step in isolation to show its effect on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from somnolake.queries.common import (
    NOW,
    SALT,
    load_bronze,
    load_clean_records,
    with_event_count,
)
from somnolake.transforms import silver


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three timestamp strings of each bronze record. Unparseable values become null."""
    return silver.with_instants(load_bronze(spark, data_dir)).select(
        "record_id", "device_id", *silver.TIME_COLUMNS
    )


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest upload for each session, valid or not, with its ingestion time and source file."""
    latest_df = silver.get_latest_upload_keys(
        load_clean_records(spark, data_dir), "_source_file"
    )
    return latest_df.select(
        "device_id",
        "session_start_utc",
        "record_id",
        "_ingested_at_utc",
        "_source_file",
    )


def filter_valid_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze records whose timestamps and measurements are valid for silver, including re-uploads."""
    valid_df = silver.with_instants(load_bronze(spark, data_dir)).filter(
        silver.is_valid_session()
    )
    return valid_df.select(
        "record_id",
        "device_id",
        "session_start_utc",
        "duration_minutes",
        "ahi",
        "avg_spo2_pct",
    )


def pseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the patient ID in each bronze record with its pseudonym."""
    return with_event_count(silver.pseudonymise(load_bronze(spark, data_dir), SALT))


def identity_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that an initial refresh would insert into the identity vault."""
    return silver.build_vault_rows(load_clean_records(spark, data_dir), SALT, NOW)
