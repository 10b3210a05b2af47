"""Batch ingestion jobs: backfills, schema validation and schema evolution."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from somnolake.plans.loads import reset_load_status
from somnolake.plans.standing_orders import admit_load, without_erased
from somnolake.schema import BRONZE_SCHEMA, TEXT
from somnolake.sources.exports import read_lines
from somnolake.sources.lake import Lake
from somnolake.transforms.exports import (
    EXTRA_FIELDS,
    build_bronze_rows,
    find_invalid_lines,
    detect_schema_drift,
)


class SchemaDriftError(RuntimeError):
    """Raised when landed exports do not match the expected schema."""


def backfill(lake: Lake, folder: str, name: str, clock: datetime | None = None) -> None:
    """Load a whole folder into bronze in one batch. Rerunning with the same name overwrites that backfill."""
    lake.bronze.create(BRONZE_SCHEMA)
    rows = build_bronze_rows(
        read_lines(lake.spark.read, folder), clock, lake.bronze.read().schema
    )
    reset_load_status(lake, f"backfill-{name}")
    admit_load(lake, rows, f"backfill-{name}")


def quarantine_malformed_lines(lake: Lake, lines: DataFrame) -> None:
    """Store truncated, wrongly typed and incomplete lines with their raw text, without duplicates."""
    lake.malformed_lines.insert_missing(
        without_erased(lake, find_invalid_lines(lines)), ["file_name", "line_no"]
    )


def check_schema(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the schema drift report for the lines. In strict mode, any drift raises ``SchemaDriftError``."""
    drift = detect_schema_drift(lines)
    if strict and (top_drift := drift.orderBy("line_count", ascending=False).first()):
        raise SchemaDriftError(
            f"field '{top_drift.field_name}' is {top_drift.drift_kind} in {top_drift.line_count} lines of "
            f"format version {top_drift.schema_version}"
        )
    return drift


def evolve_schema(lake: Lake, fields: StructType) -> None:
    """Add new export fields as columns of the raw tables, and capture other unknown fields in future loads.

    This is a catalog-only change. The ingest stream reads the table schema at startup, so it must be restarted.
    """
    if invalid_names := [
        name for name in fields.names if not (name.isascii() and name.isidentifier())
    ]:
        raise ValueError(
            f"only letters, digits and underscores can name a column: {', '.join(invalid_names)}"
        )
    new_columns = StructType([*fields, StructField(EXTRA_FIELDS, TEXT)])
    lake.bronze.create(BRONZE_SCHEMA)
    for table in (lake.bronze, lake.clean, lake.quarantine, lake.tiered):
        table.add_columns(new_columns)
