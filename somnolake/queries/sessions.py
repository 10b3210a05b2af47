"""Queries for silver sessions and their breathing events."""

from pyspark.sql import DataFrame, SparkSession

from somnolake.queries.common import (
    SALT,
    load_clean_records,
    load_sessions_with_events,
    load_sessions,
    materialize_sessions,
)
from somnolake.schema import SESSION_KEY
from somnolake.transforms import events, nights


def silver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, validated and pseudonymized row per session."""
    return load_sessions(spark, data_dir)


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each session to the patient's local time and assign its therapy night."""
    return nights.get_local_times(load_sessions(spark, data_dir))


def stitch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sessions separated by short disconnects into continuous usage periods."""
    return nights.stitch_sessions(load_sessions(spark, data_dir))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions that overlap a session for the same patient on another device."""
    sessions = materialize_sessions(
        spark, data_dir, *SESSION_KEY, "session_end_utc", "patient_key"
    )
    return nights.overlapping_sessions(sessions)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every clean upload into one pseudonymized row per event."""
    return events.build_events(load_clean_records(spark, data_dir), SALT)


def events_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events of the silver sessions."""
    return events.conform_events(load_sessions_with_events(spark, data_dir))


def nest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each silver session's conformed events into an array sorted by timestamp."""
    return events.collect_events(
        events.distinct_events(
            load_sessions_with_events(spark, data_dir), "patient_key"
        )
    )


def event_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster consecutive events that are at most five minutes apart within each session."""
    return events.event_clusters(load_clean_records(spark, data_dir), SALT)


def event_type_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute events per hour by patient, month and event type, to distinguish obstructive from central apnea."""
    return events.event_type_indices(load_clean_records(spark, data_dir), SALT)


def ahi_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's device-reported AHI alongside the AHI recomputed from its events."""
    return events.recompute_ahi(load_clean_records(spark, data_dir), SALT)
