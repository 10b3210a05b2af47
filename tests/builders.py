"""Test data builders. All patients, devices, readings and salts are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from somnolake.schema import EXPORT_SCHEMA
from somnolake.sources.snapshots import INPUT_SCHEMAS
from somnolake.transforms.quality import get_clean_records
from somnolake.transforms.silver import build_sessions

SALT = "made-up-salt"

_id_counter = count(1)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def upload(start: str = "2026-03-01 22:00", minutes: int = 400, **changes) -> dict:
    """Build a bronze record that passes every rule by default; ``changes`` overrides its fields."""
    end = parse_utc(start) + timedelta(minutes=minutes)
    return {
        **dict.fromkeys(EXPORT_SCHEMA.names),
        "record_id": f"R{next(_id_counter):06}",
        "schema_version": "1.2",
        "patient_id": "ANNA",
        "device_id": "D1",
        "session_start_utc": parse_utc(start).isoformat(),
        "session_end_utc": end.isoformat(),
        "duration_minutes": minutes,
        "ahi": 3.5,
        "avg_spo2_pct": 96.0,
        "leak_rate_avg_lpm": 8.0,
        "events": [],
        "ingestion_batch_id": "B1",
        "source_export_ts_utc": (end + timedelta(hours=2)).isoformat(),
        "_ingested_at_utc": parse_utc("2026-03-20 05:00"),
        "_source_file": "sync.jsonl",
        **changes,
    }


def make_event(
    event_id: str | None,
    event_time: str | None,
    kind: str | None = "hypopnea",
    spo2: float | None = None,
) -> dict:
    """Build an element of an upload's ``events`` array."""
    return {
        "event_id": event_id,
        "event_type": kind,
        "event_timestamp_utc": event_time,
        "spo2_min_pct": spo2,
    }


def make_message(
    event_time: str,
    kind: str | None = "heartbeat",
    delay: timedelta = timedelta(seconds=2),
    **changes,
) -> dict:
    """Build a telemetry message that is valid by default; ``changes`` overrides its fields."""
    message_id = 10**12 + next(_id_counter)
    return {
        "message_id": message_id,
        "device_id": "D1",
        "event_id": f"E{message_id}",
        "event_type": kind,
        "event_timestamp_utc": parse_utc(event_time),
        "received_at_utc": parse_utc(event_time) + delay,
        **changes,
    }


def line(record: dict, **extra_fields) -> str:
    """Serialize an upload as one line of a JSONL export file."""
    return json.dumps(
        {name: record[name] for name in EXPORT_SCHEMA.names} | extra_fields
    )


def write_landing_file(landing_dir: Path, *lines: str | dict) -> None:
    """Write raw lines or upload dicts to a new export file in the landing directory."""
    text = "".join(
        f"{entry if isinstance(entry, str) else line(entry)}\n" for entry in lines
    )
    (landing_dir / f"sync-{next(_id_counter):06}.jsonl").write_text(
        text, encoding="utf-8"
    )


def make_df(
    spark: SparkSession, schema: StructType | str, records: list[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples; ``schema`` is a ``StructType``, DDL string or input table name."""
    if isinstance(schema, str):
        schema = INPUT_SCHEMAS.get(schema, schema)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def bronze(spark: SparkSession, *uploads: dict) -> DataFrame:
    return make_df(spark, "device_sessions", list(uploads))


def make_silver_df(spark: SparkSession, *uploads: dict) -> DataFrame:
    return build_sessions(get_clean_records(bronze(spark, *uploads)), SALT)


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect one column as values or several as tuples, sorted by ``by`` (default: ``columns``). Timestamps are UTC."""
    rows = df.orderBy(*([by] if by else columns)).select(*columns).toArrow().to_pylist()
    return [
        tuple(row.values()) if len(columns) > 1 else next(iter(row.values()))
        for row in rows
    ]
