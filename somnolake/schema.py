"""Schemas for device exports and live telemetry messages."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = IntegerType()
NUMBER = DoubleType()
INSTANT = TimestampType()


def nullable_struct(**fields: DataType) -> StructType:
    """Build a struct whose fields are all nullable, since raw data is stored as received and validated later."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Field names, order and types of the export format: one JSON object per session, with its events nested.
EVENT_SCHEMA = nullable_struct(
    event_id=TEXT,
    event_type=TEXT,
    event_timestamp_utc=TEXT,
    duration_seconds=NUMBER,
    spo2_min_pct=NUMBER,
)
EXPORT_SCHEMA = nullable_struct(
    record_id=TEXT,
    schema_version=TEXT,
    patient_id=TEXT,
    device_id=TEXT,
    device_model=TEXT,
    mask_type=TEXT,
    patient_timezone=TEXT,
    session_start_utc=TEXT,
    session_end_utc=TEXT,
    duration_minutes=INTEGER,
    ahi=NUMBER,
    severity_label_device=TEXT,
    avg_spo2_pct=NUMBER,
    min_spo2_pct=NUMBER,
    leak_rate_avg_lpm=NUMBER,
    leak_large_event_count=INTEGER,
    mask_off_minutes=NUMBER,
    pressure_avg_cmh2o=NUMBER,
    pressure_95th_cmh2o=NUMBER,
    humidifier_setting=INTEGER,
    events=ArrayType(EVENT_SCHEMA),
    ingestion_batch_id=TEXT,
    source_export_ts_utc=TEXT,
)

# Export fields that the sender must populate.
REQUIRED_EXPORT_FIELDS = (
    "record_id",
    "schema_version",
    "patient_id",
    "device_id",
    "session_start_utc",
    "session_end_utc",
    "ingestion_batch_id",
)

LINEAGE_SCHEMA = nullable_struct(_ingested_at_utc=INSTANT, _source_file=TEXT)
BRONZE_SCHEMA = StructType(EXPORT_SCHEMA.fields + LINEAGE_SCHEMA.fields)

EXPORT_FILE_SCHEMA = nullable_struct(
    file_name=TEXT, landed_at_utc=INSTANT, file_text=TEXT
)

TELEMETRY_SCHEMA = nullable_struct(
    message_id=LongType(),
    device_id=TEXT,
    event_id=TEXT,
    event_type=TEXT,
    event_timestamp_utc=INSTANT,
    duration_seconds=NUMBER,
    spo2_min_pct=NUMBER,
    received_at_utc=INSTANT,
)

# Event types reported by devices. Connected devices also send a heartbeat while in use.
BREATHING_EVENT_TYPES = (
    "obstructive_apnea",
    "central_apnea",
    "hypopnea",
    "rera",
    "desaturation",
)
HEARTBEAT = "heartbeat"

SESSION_KEY = ("device_id", "session_start_utc")
