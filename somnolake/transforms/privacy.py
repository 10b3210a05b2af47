"""Patient privacy transforms: de-identification, consent filtering and erasure."""

from collections.abc import Mapping
from datetime import date
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.pseudonyms import patient_key, salted_hash
from somnolake.functions.times import utc_date
from somnolake.operators.intervals import find_covered_points
from somnolake.operators.ordered import (
    min_agg,
    with_running_aggregates,
    time_slices,
    sum_agg,
)
from somnolake.operators.skew import LookupTable, materialize_hot_keys, split_by_keys

MIN_SAFE_GROUP_SIZE = 5
AGE_CAP = 90
UNKNOWN = "unknown"
STUDY_MEASURES = ("duration_minutes", "ahi", "avg_spo2_pct", "leak_rate_avg_lpm")


class PrivacyClass(Enum):
    """A column's sensitivity category, which determines how ``deidentify`` masks it."""

    SHAREABLE = "kept"
    SERIAL = "hashed"
    PLACE = "cut to the time zone's area"
    TIME = "cut to the year"
    WITHHELD = "dropped"


class ColumnClassification(NamedTuple):
    """A column's privacy class, with an output alias if masking changes its meaning."""

    privacy_class: PrivacyClass
    shown_as: str | None = None


_RAW_IDENTIFIER_COLUMNS = (
    "patient_id",
    "record_id",
    "ingestion_batch_id",
    "_source_file",
)
_TIMESTAMP_COLUMNS = ("session_end_utc", "source_export_ts_utc", "_ingested_at_utc")
_UNNEEDED_COLUMNS = (
    "schema_version",
    "device_model",
    "severity_label_device",
    "leak_large_event_count",
    "mask_off_minutes",
    "pressure_95th_cmh2o",
    "humidifier_setting",
)
_THERAPY_COLUMNS = (
    "mask_type",
    "duration_minutes",
    "ahi",
    "avg_spo2_pct",
    "min_spo2_pct",
    "leak_rate_avg_lpm",
    "pressure_avg_cmh2o",
)
SESSION_CLASSIFICATION = {
    "patient_key": ColumnClassification(PrivacyClass.SHAREABLE),
    "device_id": ColumnClassification(PrivacyClass.SERIAL, "device_key"),
    "patient_timezone": ColumnClassification(PrivacyClass.PLACE, "zone_area"),
    "session_start_utc": ColumnClassification(PrivacyClass.TIME, "session_year"),
    **dict.fromkeys(_THERAPY_COLUMNS, ColumnClassification(PrivacyClass.SHAREABLE)),
    **dict.fromkeys(
        _RAW_IDENTIFIER_COLUMNS + _TIMESTAMP_COLUMNS + _UNNEEDED_COLUMNS,
        ColumnClassification(PrivacyClass.WITHHELD),
    ),
}


def deidentify(
    df: DataFrame,
    salt: str,
    classification: Mapping[str, ColumnClassification] = SESSION_CLASSIFICATION,
) -> DataFrame:
    """Keep, hash, generalize or drop each column by privacy class. Raise ``ValueError`` on unclassified columns.

    This limits exposure to the minimum necessary data but does not guarantee legal de-identification.
    """
    if unclassified := [name for name in df.columns if name not in classification]:
        raise ValueError(f"columns without a privacy class: {', '.join(unclassified)}")
    masking_functions = {
        PrivacyClass.SHAREABLE: F.col,
        PrivacyClass.SERIAL: lambda name: salted_hash(name, salt),
        PrivacyClass.PLACE: lambda name: F.when(
            F.col(name).contains("/"), F.substring_index(name, "/", 1)
        ),
        PrivacyClass.TIME: lambda name: F.year(utc_date(name)),
    }
    output_columns = [
        masking_functions[privacy_class](name).alias(output_name or name)
        for name, (privacy_class, output_name) in classification.items()
        if name in df.columns and privacy_class is not PrivacyClass.WITHHELD
    ]
    return df.select(output_columns)


def filter_consented_sessions(
    sessions: DataFrame, consents: DataFrame, scope: str, salt: str
) -> DataFrame:
    """Return sessions that started under an active consent for ``scope``, with the latest matching ``consent_id``.

    A consent applies to one of the patient's devices, or to all of them if its ``device_id`` is null.
    """
    scoped_consents = consents.filter(F.lower(F.trim("consent_scope")) == scope).select(
        "*", patient_key(salt)
    )
    consent_rank = F.struct("consent_version", "consent_id")
    consented = find_covered_points(
        sessions,
        scoped_consents,
        "patient_key",
        "device_id",
        "session_start_utc",
        rank=consent_rank,
    )
    return consented.select(*sessions.columns, "best.consent_id")


def get_patients_to_erase(requests: DataFrame, salt: str) -> DataFrame:
    """Return the ``patient_id`` and ``patient_key`` of each patient with an approved erasure request."""
    patient_ids = (
        requests.filter(F.col("approved")).select("patient_id").dropna().distinct()
    )
    return patient_ids.select("patient_id", patient_key(salt))


def age_band(birth_date: Column, as_of_date: date) -> Column:
    """Bucket age into ten-year bands such as ``50-59``. Ages from ``AGE_CAP`` up are rare, so they share one band."""
    is_before_birthday = (
        F.month(birth_date) * 100 + F.dayofmonth(birth_date)
        > as_of_date.month * 100 + as_of_date.day
    )
    age = as_of_date.year - F.year(birth_date) - is_before_birthday.cast("int")
    decade = age - age % 10
    band = F.when(age >= AGE_CAP, f"{AGE_CAP}+").when(
        age >= 0, F.format_string("%d-%d", decade, decade + 9)
    )
    return band.otherwise(UNKNOWN)


def with_demographics(
    df: DataFrame, registry: DataFrame, salt: str, as_of_date: date
) -> DataFrame:
    """Add generalized ``age_band`` and ``postal_area`` columns from the registry, defaulting to ``unknown``."""
    postal_area = F.when(
        F.col("postal_code").rlike(r"\A[0-9]{5}"), F.substring("postal_code", 1, 3)
    )
    demographics = registry.select(
        patient_key(salt),
        age_band(F.col("birth_date"), as_of_date).alias("age_band"),
        postal_area.alias("postal_area"),
    )
    return (
        LookupTable(demographics, "patient_key")
        .join(df)
        .fillna(UNKNOWN, ["age_band", "postal_area"])
    )


def assess_reidentification_risk(
    sessions: DataFrame, registry: DataFrame, salt: str, as_of_date: date
) -> DataFrame:
    """Check k-anonymity per age band and postal area, flagging groups under ``MIN_SAFE_GROUP_SIZE`` patients."""
    return (
        with_demographics(
            sessions.groupBy("patient_key").count(), registry, salt, as_of_date
        )
        .groupBy("age_band", "postal_area")
        .agg(F.count("*").alias("patient_count"), F.sum("count").alias("session_count"))
        .withColumn("at_risk", F.col("patient_count") < MIN_SAFE_GROUP_SIZE)
    )


def build_study_dataset(
    sessions: DataFrame,
    registry: DataFrame,
    salt: str,
    study_salt: str,
    as_of_date: date,
) -> DataFrame:
    """Return sessions with study-specific pseudonyms and dates replaced by days since the patient's first session."""
    session_date = utc_date("session_start_utc")
    partition_columns = ["patient_key"]
    order_columns = ["session_start_utc", "device_id"]
    aggregates = {"session_no": sum_agg(F.lit(1)), "first_day": min_agg(session_date)}
    enriched = with_demographics(sessions, registry, salt, as_of_date)
    regular_rows, hot_rows = split_by_keys(
        enriched, materialize_hot_keys(sessions, partition_columns), partition_columns
    )
    numbered_hot_rows = with_running_aggregates(
        hot_rows,
        partition_columns,
        order_columns,
        aggregates,
        time_slices(hot_rows, "session_start_utc"),
    )
    numbered = with_running_aggregates(
        regular_rows, partition_columns, order_columns, aggregates, slices=None
    ).unionByName(numbered_hot_rows)
    return numbered.select(
        salted_hash("patient_key", study_salt).alias("study_key"),
        "session_no",
        F.datediff(session_date, "first_day").alias("study_day"),
        "age_band",
        *STUDY_MEASURES,
    )
