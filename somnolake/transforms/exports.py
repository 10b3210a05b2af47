"""Parse export files into typed records and validate their raw content."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from somnolake.functions.json_text import (
    field_names,
    extract_unknown_fields,
    is_blank,
    is_complete_object,
)
from somnolake.functions.times import timestamp_or_now
from somnolake.operators.copies import latest_per_key
from somnolake.operators.projection import with_columns_evaluated_once
from somnolake.schema import (
    BRONZE_SCHEMA,
    EXPORT_SCHEMA,
    INTEGER,
    LINEAGE_SCHEMA,
    NUMBER,
    REQUIRED_EXPORT_FIELDS,
    TEXT,
)

EXTRA_FIELDS = "_extra_fields"
NO_VERSION = "(none)"
UNPARSEABLE = "unparseable"
LARGE_FILE_BYTES = 2**20


def split_lines(files: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per non-blank ``line``; ``line_no`` counts blank lines too.

    Lines from large files are repartitioned so that parsing is not bottlenecked on a single task.
    """

    def explode_lines(df: DataFrame) -> DataFrame:
        lines = df.select(
            "*", F.posexplode(F.split("file_text", "\r?\n")).alias("line_no", "line")
        )
        return (
            lines.filter(~is_blank(F.col("line")))
            .withColumn("line_no", F.col("line_no") + 1)
            .drop("file_text")
        )

    is_large = F.octet_length("file_text") > LARGE_FILE_BYTES
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    large_file_lines = explode_lines(files.filter(is_large)).repartition(
        num_partitions, "file_name", "line_no"
    )
    return explode_lines(files.filter(~is_large)).unionByName(large_file_lines)


def parse_fields(lines: DataFrame, schema: StructType = EXPORT_SCHEMA) -> DataFrame:
    """Parse each ``line`` into typed columns and add ``is_object``.

    A missing or mistyped field becomes null without affecting the other fields. If a line is not a single
    complete JSON object, all its fields are null.
    """
    checked_lines = _with_object_check(lines)
    record = F.from_json(F.when(F.col("is_object"), F.col("line")), schema)
    return with_columns_evaluated_once(checked_lines, {"record": record}).selectExpr(
        *checked_lines.columns, *map(_read_field_sql, schema)
    )


def build_bronze_rows(
    lines: DataFrame,
    ingested_at: datetime | None = None,
    table_schema: StructType = BRONZE_SCHEMA,
) -> DataFrame:
    """Convert lines with their ``_source_file`` into bronze rows matching ``table_schema``.

    Columns added through schema evolution are parsed like any other field. Unknown fields are kept in
    ``_extra_fields`` if the table has that column.
    """
    record_schema = StructType(
        [
            field
            for field in table_schema
            if field.name not in (*LINEAGE_SCHEMA.names, EXTRA_FIELDS)
        ]
    )
    extra_fields = F.when(
        F.col("is_object"), extract_unknown_fields(F.col("line"), record_schema.names)
    )
    rows = parse_fields(lines, record_schema).withColumns(
        {"_ingested_at_utc": timestamp_or_now(ingested_at), EXTRA_FIELDS: extra_fields}
    )
    return rows.selectExpr(*table_schema.names)


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines, with ``fault`` set to ``unparseable``, ``mistyped`` or ``missing_required``."""
    is_missing_required = ~F.expr(
        " AND ".join(map(_is_populated_sql, REQUIRED_EXPORT_FIELDS))
    )
    fault = (
        F.when(~F.col("is_object"), UNPARSEABLE)
        .when(F.array_size(_mistyped_field_names()) > 0, "mistyped")
        .when(is_missing_required, "missing_required")
    )
    classified_lines = with_columns_evaluated_once(
        _with_raw_fields(lines), {"fault": fault}
    )
    return build_quarantine_rows(classified_lines.filter(F.col("fault").isNotNull()))


def build_quarantine_rows(lines: DataFrame) -> DataFrame:
    """Build quarantine rows from lines with a ``fault``, extracting any readable patient id to support erasure."""
    patient_id = F.nullif(
        F.regexp_extract("line", r'"patient_id"\s*:\s*"([^"]*)"', 1), F.lit("")
    )
    raw_line = F.col("line").alias("raw_line")
    return lines.select(
        "file_name", "line_no", "fault", raw_line, patient_id.alias("patient_id")
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count unknown, missing and mistyped top-level fields per schema version, and report when each first landed."""
    expected_fields = F.lit(EXPORT_SCHEMA.names)
    drifted_fields = {
        "unknown": F.array_except("names", expected_fields),
        "missing": F.array_except(expected_fields, "names"),
        "mistyped": _mistyped_field_names(),
    }
    names_by_kind = F.map_from_arrays(
        F.lit(list(drifted_fields)), F.array(*drifted_fields.values())
    )
    version = F.col("values.schema_version")
    version_string = F.when(
        F.schema_of_variant(version) == "STRING", version.cast("string")
    )
    return (
        _with_raw_fields(lines)
        .filter("is_object")
        .select(
            "file_name",
            "landed_at_utc",
            version_string.otherwise(NO_VERSION).alias("schema_version"),
            F.explode(names_by_kind).alias("drift_kind", "field_names"),
        )
        .withColumn("field_name", F.explode("field_names"))
        .groupBy("schema_version", "field_name", "drift_kind")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("landed_at_utc").alias("first_landed_utc"),
        )
    )


def verify_checksums(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Reconcile landed files with the sender's latest manifest entries, returning a ``status`` per file in either."""
    content = F.col("file_text").cast("binary")
    landed_files = files.select(
        "file_name",
        F.sha2(content, 256).alias("actual_sha256"),
        F.octet_length(content).cast("long").alias("actual_bytes"),
    )
    entries = manifest.withColumn("sha256_hex", F.lower("sha256_hex"))
    latest_entries = latest_per_key(
        entries, ["file_name"], ["listed_at_utc", "sha256_hex", "size_bytes"]
    )
    status = (
        F.when(F.col("actual_bytes").isNull(), "missing_file")
        .when(F.col("listed_at_utc").isNull(), "unlisted")
        .when(F.col("size_bytes") != F.col("actual_bytes"), "size_mismatch")
        .when(F.col("sha256_hex").isNull(), "no_checksum")
        .when(F.col("sha256_hex") != F.col("actual_sha256"), "checksum_mismatch")
        .otherwise("ok")
    )
    return landed_files.join(latest_entries, "file_name", "full").select(
        "file_name", status.alias("status"), "actual_sha256", "actual_bytes"
    )


def _with_object_check(lines: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        lines, {"is_object": is_complete_object(F.col("line"))}
    )


def _read_field_sql(field: StructField) -> str:
    """Build SQL to select a field of ``record``, guarding against Spark parsing strings like "Infinity" as numbers."""
    value_sql = f"record.{field.name}"
    if field.dataType == NUMBER:
        is_quoted_sql = rf"""line RLIKE r'"{field.name}"\s*:\s*"'"""
        value_sql = f"if(abs({value_sql}) <=> double('infinity') AND {is_quoted_sql}, NULL, {value_sql})"
    return f"{value_sql} AS {field.name}"


def _with_raw_fields(lines: DataFrame) -> DataFrame:
    """Add ``is_object`` and, for JSON objects, the field ``names`` and the export fields' ``values`` as variants."""
    json_string = F.when(F.col("is_object"), F.col("line"))
    variant_schema = ", ".join(f"{name} variant" for name in EXPORT_SCHEMA.names)
    parsed_columns = {
        "names": field_names(json_string),
        "values": F.from_json(json_string, variant_schema),
    }
    return with_columns_evaluated_once(_with_object_check(lines), parsed_columns)


def _is_populated_sql(name: str) -> str:
    return f"(array_contains(names, '{name}') AND NOT is_variant_null(values.{name}))"


def _matches_type_sql(field: StructField) -> str:
    value_sql = f"values.{field.name}"
    json_type_sql = f"schema_of_variant({value_sql})"
    if field.dataType == TEXT:
        return f"{json_type_sql} = 'STRING'"
    if field.dataType == INTEGER:
        return (
            f"{json_type_sql} = 'BIGINT' AND try_cast({value_sql} AS int) IS NOT NULL"
        )
    if field.dataType == NUMBER:
        return f"{json_type_sql} RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    # Array elements are not validated. Reparse as a fallback, since a variant cannot hold objects with duplicate keys.
    fallback_sql = f"from_json(line, '{field.name} array<string>').{field.name}"
    return f"if({value_sql} IS NULL, {fallback_sql} IS NOT NULL, try_cast({value_sql} AS array<variant>) IS NOT NULL)"


def _mistyped_field_names() -> Column:
    name_exprs = (
        f"if({_is_populated_sql(field.name)} AND ({_matches_type_sql(field)}) IS NOT TRUE, '{field.name}', NULL)"
        for field in EXPORT_SCHEMA
    )
    return F.expr(f"array_compact(array({', '.join(name_exprs)}))")
