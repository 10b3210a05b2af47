"""Aggregate device sessions into patient therapy nights."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.functions.clinical import compliance_flag
from somnolake.functions.numbers import finite_or_null, weighted_mean
from somnolake.functions.times import (
    HOUR,
    to_micros,
    utc_date,
    utc_offset_seconds,
    to_local_timestamp,
    zone_or_utc,
)
from somnolake.operators.intervals import compute_overlaps
from somnolake.operators.ordered import merge_intervals, sum_agg
from somnolake.schema import SESSION_KEY

NIGHT_START_OFFSET = 12 * HOUR
MAX_DISCONNECT = timedelta(minutes=30)


def with_therapy_night(sessions: DataFrame) -> DataFrame:
    """Add ``zone_used`` and ``therapy_night``, the local noon-to-noon night in which a session started."""
    local_micros = F.unix_micros(
        F.from_utc_timestamp("session_start_utc", F.col("zone_used"))
    )
    night = utc_date(F.timestamp_micros(local_micros - to_micros(NIGHT_START_OFFSET)))
    sessions_with_timezone = sessions.withColumn(
        "zone_used", zone_or_utc("patient_timezone")
    )
    return sessions_with_timezone.withColumn("therapy_night", night)


def get_local_times(sessions: DataFrame) -> DataFrame:
    """Return each session's UTC and patient-local timestamps."""
    timezone = F.col("zone_used")
    offset_at_start = utc_offset_seconds("session_start_utc", timezone)
    return with_therapy_night(sessions).select(
        *SESSION_KEY,
        "patient_key",
        "zone_used",
        to_local_timestamp("session_start_utc", timezone).alias("start_local"),
        to_local_timestamp("session_end_utc", timezone).alias("end_local"),
        (offset_at_start / 60).cast("int").alias("utc_offset_minutes"),
        (utc_offset_seconds("session_end_utc", timezone) != offset_at_start).alias(
            "crosses_clock_change"
        ),
        "therapy_night",
    )


def patient_nights(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions per patient and therapy night, so that short sessions can add up to a compliant night."""
    ahi = finite_or_null("ahi")
    minutes = F.col("duration_minutes")
    return (
        with_therapy_night(sessions)
        .groupBy("patient_key", "therapy_night")
        .agg(
            F.count("*").alias("session_count"),
            F.count_distinct("device_id").alias("device_count"),
            F.sum(minutes).alias("total_minutes"),
            weighted_mean(ahi, minutes).alias("ahi"),
            F.max(ahi).alias("max_ahi"),
            compliance_flag(F.sum(minutes)).alias("compliant_night"),
        )
    )


def stitch_sessions(
    sessions: DataFrame, max_gap: timedelta = MAX_DISCONNECT
) -> DataFrame:
    """Merge sessions of the same patient and device that are at most ``max_gap`` apart."""
    ahi = finite_or_null("ahi")
    minutes = F.col("duration_minutes")
    aggregations = {
        "fragment_count": sum_agg(F.lit(1)),
        "used_minutes": sum_agg(minutes),
        "ahi_minutes": sum_agg(ahi * minutes),
        "scored_minutes": sum_agg(F.when(ahi.isNotNull(), minutes)),
    }
    partition_keys = ["patient_key", "device_id"]
    return merge_intervals(
        sessions,
        partition_keys,
        "session_start_utc",
        "session_end_utc",
        max_gap,
        aggregations,
    ).select(
        *partition_keys,
        F.col("session_start_utc").alias("stretch_start_utc"),
        F.col("session_end_utc").alias("stretch_end_utc"),
        "fragment_count",
        "used_minutes",
        F.try_divide("ahi_minutes", "scored_minutes").alias("ahi"),
    )


def overlapping_sessions(sessions: DataFrame) -> DataFrame:
    """Find sessions that overlap the same patient's sessions on another device, and report the double-counted time."""
    overlaps = compute_overlaps(
        sessions, "patient_key", "device_id", "session_start_utc", "session_end_utc"
    )
    overlap_seconds = (F.col("shared_micros") / 1e6).alias("shared_seconds")
    return overlaps.filter("overlap_count > 0").select(
        *SESSION_KEY, "patient_key", "overlap_count", overlap_seconds
    )
