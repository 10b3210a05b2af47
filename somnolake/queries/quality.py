"""Queries for raw data quality and record reconciliation across layers."""

from pyspark.sql import DataFrame, SparkSession

from somnolake.operators.rules import PASSED_COLUMN, with_rule_flags
from somnolake.queries.common import (
    SALT,
    load_bronze,
    load_clean_records,
    with_event_count,
)
from somnolake.sources.snapshots import load
from somnolake.transforms import quality, silver
from somnolake.transforms.telemetry import message_rules


def dq_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-rule quality flags and the overall pass/fail result for each bronze record."""
    flag_columns = [rule.flag for rule in quality.SESSION_RULES]
    flagged_df = quality.flag_records(load_bronze(spark, data_dir))
    return flagged_df.select(
        "record_id",
        "device_id",
        "session_start_utc",
        "_source_file",
        *flag_columns,
        PASSED_COLUMN
    )


def dq_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze records that pass the quality checks."""
    return with_event_count(load_clean_records(spark, data_dir))


def dq_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze records that fail the quality checks, with their rule flags."""
    return with_event_count(
        quality.get_quarantined_records(load_bronze(spark, data_dir))
    )


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the quality gate on all bronze records and return the result without writing anything."""
    return quality.evaluate_quality_gate(
        quality.flag_records(load_bronze(spark, data_dir))
    )


def dq_gate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ingest date's daily and cumulative reject rates with the quality gate threshold."""
    return quality.evaluate_quality_gate_by_batch(
        quality.flag_records(load_bronze(spark, data_dir))
    )


def dq_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per ingest date and rule for the quality dashboard."""
    return quality.compute_rule_metrics(
        load_bronze(spark, data_dir), quality.SESSION_RULES
    )


def dq_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each telemetry message against a custom rule set with three severity levels."""
    rules = message_rules()
    flagged_df = with_rule_flags(load(spark, data_dir, "device_telemetry"), rules)
    return flagged_df.select(
        "message_id", *(rule.flag for rule in rules), PASSED_COLUMN
    )


def ingest_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the ingest dates on which the bronze load was late or had unusually low volume."""
    return quality.detect_ingest_anomalies(load_bronze(spark, data_dir))


def patient_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spurious pseudonyms caused by padded or lowercase patient IDs."""
    return silver.find_patient_id_variants(load_clean_records(spark, data_dir), SALT)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that pass the quality gate but are excluded from silver, with rejection reasons."""
    return silver.dropped_sessions(load_clean_records(spark, data_dir), SALT)


def superseded_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions that were uploaded more than once."""
    return silver.find_duplicate_uploads(load_clean_records(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ingest date's records by outcome. The counts sum to the daily total."""
    return silver.reconcile_layers(load_bronze(spark, data_dir))
