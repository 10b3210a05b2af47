"""Deduplicate clean uploads into one typed, pseudonymised row per session, and audit dropped records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.event_lists import event_count
from somnolake.functions.numbers import sum_or_zero
from somnolake.functions.pseudonyms import patient_key, salted_hash
from somnolake.functions.times import parse_timestamp, timestamp_or_now
from somnolake.operators.copies import latest_per_key
from somnolake.operators.rules import PASSED_COLUMN
from somnolake.operators.skew import LookupTable
from somnolake.schema import BRONZE_SCHEMA, SESSION_KEY
from somnolake.sources.scratch import materialize
from somnolake.transforms.quality import (
    SPO2_RANGE_PCT,
    null_or_between_sql,
    get_clean_records,
    flag_records,
    ingest_date,
)

TIME_COLUMNS = ("session_start_utc", "session_end_utc", "source_export_ts_utc")

# Derived from the declared schema, so columns added to bronze later are not exposed to analysts by accident.
SESSION_COLUMNS = (
    *(name for name in BRONZE_SCHEMA.names if name not in ("patient_id", "events")),
    "patient_key",
)

# Deduplication keeps the upload that sorts highest by UPLOAD_ORDER, then by event array. The first four columns
# determine recency. The rest are deterministic tie-breakers, so all jobs select the same upload.
RECENCY_COLUMNS = (
    "_ingested_at_utc",
    "source_export_ts_utc",
    "record_id",
    "_source_file",
)
UPLOAD_ORDER = (
    *RECENCY_COLUMNS,
    *(name for name in SESSION_COLUMNS if name not in (*SESSION_KEY, *RECENCY_COLUMNS)),
)

_PLAUSIBLE_SPO2 = null_or_between_sql("avg_spo2_pct", SPO2_RANGE_PCT)


def with_instants(records: DataFrame) -> DataFrame:
    """Parse the ``TIME_COLUMNS`` strings as timestamps; unparseable values become null."""
    return records.withColumns({name: parse_timestamp(name) for name in TIME_COLUMNS})


def pseudonymise(records: DataFrame, salt: str) -> DataFrame:
    """Replace ``patient_id`` with ``patient_key``."""
    return records.select("*", patient_key(salt)).drop("patient_id")


def build_vault_rows(
    records: DataFrame, salt: str, created_at: datetime | None = None
) -> DataFrame:
    """Build vault rows mapping each distinct ``patient_id`` to its pseudonym."""
    patients = records.select("patient_id").dropna().distinct()
    return patients.select(
        "patient_id",
        patient_key(salt),
        timestamp_or_now(created_at).alias("_created_at_utc"),
    )


def build_typed_uploads(clean: DataFrame, salt: str, *extra_columns: str) -> DataFrame:
    """Return all uploads, typed and pseudonymised, with the session columns and ``extra_columns``."""
    return pseudonymise(with_instants(clean), salt).selectExpr(
        *SESSION_COLUMNS, *extra_columns
    )


def get_latest_uploads(clean: DataFrame, salt: str, *extra_columns: str) -> DataFrame:
    """Return the latest upload per device and parsed start timestamp, whether or not it is valid.

    The result has the session columns and ``extra_columns``, which also act as final tie-breakers.
    """
    return latest_per_key(
        build_typed_uploads(clean, salt, *extra_columns),
        SESSION_KEY,
        (*UPLOAD_ORDER, *extra_columns),
    )


def get_latest_upload_keys(clean: DataFrame, last_column: str) -> DataFrame:
    """Return the latest upload per session, reading only the key and ``UPLOAD_ORDER`` through ``last_column``."""
    order_columns = UPLOAD_ORDER[: UPLOAD_ORDER.index(last_column) + 1]
    return latest_per_key(
        with_instants(clean).selectExpr(*SESSION_KEY, *order_columns),
        SESSION_KEY,
        order_columns,
    )


def is_valid_session() -> Column:
    """Return whether a typed upload has the measurements required by the marts; never null."""
    has_measurements_sql = (
        "session_end_utc > session_start_utc AND duration_minutes > 0 AND ahi >= 0"
    )
    return F.expr(f"coalesce({has_measurements_sql}, false) AND {_PLAUSIBLE_SPO2}")


def build_sessions(clean: DataFrame, salt: str, *extra_columns: str) -> DataFrame:
    """Build the silver session table, the source of all marts, from the valid rows of ``get_latest_uploads``.

    Validation runs after deduplication, so a re-upload that retracts a night's score does not
    restore the older score.
    """
    return get_latest_uploads(clean, salt, *extra_columns).filter(is_valid_session())


def build_sessions_with_event_summary(
    uploads: DataFrame, salt: str, summary_column: str, made_from: str = "events"
) -> DataFrame:
    """Build silver sessions with the latest upload's event summary, avoiding a shuffle of the event arrays.

    The arrays are only needed to break ties between equally recent uploads whose summaries may differ. A first pass
    finds these rare conflicts by hashing ``made_from``, and only their arrays are shuffled.
    """
    tie_key = F.xxhash64(
        *(
            parse_timestamp(name) if name in TIME_COLUMNS else name
            for name in (*SESSION_KEY, *RECENCY_COLUMNS)
        )
    )
    content_hash = F.xxhash64(F.to_json(F.struct(made_from)))
    tie_groups = uploads.groupBy(tie_key.alias("_tie")).agg(
        (F.min(content_hash) != F.max(content_hash)).alias("_contested")
    )
    conflicts = materialize(tie_groups.filter("_contested"))
    if conflicts.isEmpty():
        return build_sessions(uploads, salt, summary_column)
    flagged = LookupTable(conflicts, "_tie").join(uploads.withColumn("_tie", tie_key))
    with_tie_breaker = flagged.withColumn(
        "_deciding", F.when(F.col("_contested"), F.col("events"))
    )
    return build_sessions(with_tie_breaker, salt, "_deciding", summary_column).drop(
        "_deciding"
    )


def diff_sessions(
    before: DataFrame, after: DataFrame, *compare_columns: str
) -> DataFrame:
    """Return sessions that differ between two snapshots, with a ``change_type`` and the ``old`` and ``new`` values."""
    old, new = F.col("old"), F.col("new")
    old_rows = before.select(*SESSION_KEY, F.struct(*compare_columns).alias("old"))
    new_rows = after.select(*SESSION_KEY, F.struct(*compare_columns).alias("new"))
    return (
        old_rows.unionByName(new_rows, allowMissingColumns=True)
        .groupBy(*SESSION_KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "change_type",
            F.when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update"),
        )
    )


def dropped_sessions(clean: DataFrame, salt: str) -> DataFrame:
    """Return clean sessions that fail silver validation, with reasons and whether a valid upload was superseded."""
    return (
        pseudonymise(with_instants(clean), salt)
        .groupBy(*SESSION_KEY)
        .agg(
            F.max(F.struct(*UPLOAD_ORDER)).alias("winner"),
            F.bool_or(is_valid_session()).alias("valid_copy_lost"),
        )
        .select(*SESSION_KEY, "winner.*", "valid_copy_lost")
        .filter(~is_valid_session())
        .select(
            *SESSION_KEY,
            "record_id",
            "patient_key",
            F.col("duration_minutes").isNull().alias("missing_duration"),
            F.col("ahi").isNull().alias("missing_ahi"),
            (~F.expr(_PLAUSIBLE_SPO2)).alias("spo2_out_of_range"),
            "valid_copy_lost",
        )
    )


def find_duplicate_uploads(clean: DataFrame) -> DataFrame:
    """Return sessions uploaded more than once, with counts, the latest record ID and whether the values differ."""
    compared_values = F.struct("patient_id", "duration_minutes", "ahi")
    return (
        with_instants(clean)
        .groupBy(*SESSION_KEY)
        .agg(
            F.count("*").alias("upload_count"),
            F.count_distinct("record_id").alias("record_count"),
            F.min("_ingested_at_utc").alias("first_ingested_utc"),
            F.max("_ingested_at_utc").alias("last_ingested_utc"),
            F.max(F.struct(*RECENCY_COLUMNS))["record_id"].alias("winning_record_id"),
            (F.min(compared_values) != F.max(compared_values)).alias("values_changed"),
        )
        .filter("upload_count > 1")
    )


def find_patient_id_variants(clean: DataFrame, salt: str) -> DataFrame:
    """Map the pseudonym of each padded or lowercase patient ID to the pseudonym of its normalized ID.

    IDs are hashed without normalization, so these uploads are missing from the patient's adherence and trend metrics.
    """
    upload_counts = clean.groupBy("patient_id").agg(F.count("*").alias("upload_count"))
    variants = upload_counts.withColumn(
        "proper_id", F.upper(F.trim("patient_id"))
    ).filter("patient_id != proper_id")
    return variants.join(
        upload_counts.toDF("proper_id", "proper_upload_count"), "proper_id", "left"
    ).select(
        patient_key(salt),
        salted_hash("proper_id", salt).alias("proper_patient_key"),
        "upload_count",
        F.coalesce("proper_upload_count", F.lit(0)).alias("proper_upload_count"),
    )


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Count the records quarantined, superseded, filtered out or kept in silver per ingest day."""
    passed = F.col(PASSED_COLUMN)
    bronze_counts = (
        flag_records(
            bronze.withColumn("event_rows", F.greatest(event_count(), F.lit(1)))
        )
        .groupBy(ingest_date())
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(~passed).alias("quarantined_rows"),
            sum_or_zero(F.when(passed, F.col("event_rows"))).alias("event_rows"),
        )
    )
    silver_counts = (
        get_latest_upload_keys(get_clean_records(bronze), "avg_spo2_pct")
        .groupBy(ingest_date())
        .agg(
            F.count_if(~is_valid_session()).alias("filtered_rows"),
            F.count_if(is_valid_session()).alias("silver_rows"),
        )
    )
    return (
        bronze_counts.join(silver_counts, "ingest_date", "left")
        .fillna(0, ["filtered_rows", "silver_rows"])
        .select(
            "ingest_date",
            "bronze_rows",
            "quarantined_rows",
            F.expr(
                "bronze_rows - quarantined_rows - filtered_rows - silver_rows AS superseded_rows"
            ),
            "filtered_rows",
            "silver_rows",
            "event_rows",
        )
    )
