"""Read snapshots: directories with one Parquet table, ``<name>.parquet``, per lake input."""

from pyspark.sql import DataFrame, SparkSession

from somnolake.schema import BRONZE_SCHEMA, EXPORT_FILE_SCHEMA, TELEMETRY_SCHEMA
from somnolake.sources.folders import get_size_bytes

# The smallest split size that Spark uses when reading files.
MIN_SPLIT_BYTES = 4 * 2**20

INPUT_SCHEMAS = {
    "device_sessions": BRONZE_SCHEMA,
    "export_files": EXPORT_FILE_SCHEMA,
    "export_manifest": "file_name string, sha256_hex string, size_bytes bigint, listed_at_utc timestamp",
    "device_telemetry": TELEMETRY_SCHEMA,
    "device_models": "device_model string, maker string, device_class string, leak_limit_lpm double",
    "device_handovers": (
        "handover_id bigint, device_id string, patient_id string, effective_at_utc timestamp, "
        "recorded_at_utc timestamp"
    ),
    "session_amendments": (
        "amendment_id bigint, device_id string, session_start_utc timestamp, amendment_type string, "
        "new_ahi double, new_duration_minutes int, requested_at_utc timestamp"
    ),
    "patient_registry": "patient_id string, full_name string, birth_date date, postal_code string, clinic_id bigint",
    "patient_consents": (
        "consent_id bigint, patient_id string, device_id string, consent_scope string, consent_version int, "
        "valid_from_utc timestamp, valid_to_utc timestamp"
    ),
    "erasure_requests": "erasure_id bigint, patient_id string, approved boolean, requested_at_utc timestamp",
    "reidentify_requests": (
        "request_id bigint, patient_key string, requested_by string, requester_group string, reason_text string, "
        "requested_at_utc timestamp"
    ),
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a snapshot using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def get_input_bytes(spark: SparkSession, data_dir: str, table_name: str) -> int:
    """Return the stored size of an input table in bytes."""
    return get_size_bytes(spark, f"{data_dir}/{table_name}.parquet")


def load_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it is too small to give each core a split."""
    df = load(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        get_input_bytes(spark, data_dir, table_name) < parallelism * MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism, df.columns[0]) if is_small else df
