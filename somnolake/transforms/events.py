"""Transforms for the breathing events nested in session records.

A session's events all come from one record, so group size is bounded by the size of a single input row.
Functions that take ``clean_records`` summarise each event array before deduplicating uploads, which keeps the
arrays out of that shuffle.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions import event_lists
from somnolake.functions.numbers import finite_or_null
from somnolake.functions.pseudonyms import patient_key
from somnolake.functions.times import parse_timestamp, utc_month
from somnolake.operators.projection import with_columns_evaluated_once
from somnolake.schema import EVENT_SCHEMA, SESSION_KEY
from somnolake.transforms.silver import build_sessions_with_event_summary, with_instants

CLUSTER_GAP = timedelta(minutes=5)
EVENT_ORDER = (
    "event_timestamp_utc",
    "event_id",
    "event_type",
    "duration_seconds",
    "spo2_min_pct",
)
INDEX_BY_EVENT_TYPE = {
    "obstructive_apnea": "obstructive_index",
    "central_apnea": "central_index",
    "hypopnea": "hypopnea_index",
    "rera": "rera_index",
    "desaturation": "desaturation_index",
}


def explode_events(records: DataFrame) -> DataFrame:
    """Explode ``events`` and parse their timestamps. A null or empty array yields one row with null event fields."""
    event_rows = records.select("*", F.inline_outer("events")).drop("events")
    return event_rows.withColumn(
        "event_timestamp_utc", parse_timestamp("event_timestamp_utc")
    )


def collect_events(event_rows: DataFrame) -> DataFrame:
    """Collect each session's events into a time-ordered array and count them; the inverse of ``explode_events``."""
    session_columns = [
        name for name in event_rows.columns if name not in EVENT_SCHEMA.names
    ]
    nulls_last_keys = [
        sort_key
        for name in EVENT_ORDER
        for sort_key in (F.col(name).isNull(), F.col(name))
    ]
    sorted_events = F.sort_array(
        F.collect_list(F.when(_is_event(), F.struct(*nulls_last_keys)))
    )
    events = F.transform(
        sorted_events,
        lambda event: F.struct(
            *(event[name].alias(name) for name in EVENT_SCHEMA.names)
        ),
    )
    sessions = event_rows.groupBy(*session_columns).agg(events.alias("events"))
    return sessions.withColumn("event_count", F.array_size("events"))


def build_events(
    clean_records: DataFrame, salt: str, *passthrough_columns: str
) -> DataFrame:
    """Build the silver event table from all clean uploads, including re-uploads, keeping ``passthrough_columns``."""
    return explode_events(
        with_instants(clean_records).select(
            "record_id", patient_key(salt), *SESSION_KEY, "events", *passthrough_columns
        )
    )


def distinct_events(sessions: DataFrame, *session_columns: str) -> DataFrame:
    """Return each session's deduplicated events with its key and ``session_columns``; see ``explode_events``."""
    return explode_events(
        sessions.select(
            *SESSION_KEY,
            *session_columns,
            event_lists.deduplicate_events().alias("events"),
        )
    )


def conform_events(sessions: DataFrame) -> DataFrame:
    """Return deduplicated, non-null events, flagging whether each falls within its session's time range."""
    events = distinct_events(sessions, "patient_key", "session_end_utc").filter(
        _is_event()
    )
    in_session = F.expr(
        "coalesce(event_timestamp_utc BETWEEN session_start_utc AND session_end_utc, false)"
    )
    return events.withColumn("in_session", in_session).drop("session_end_utc")


def event_clusters(
    clean_records: DataFrame, salt: str, gap: timedelta = CLUSTER_GAP
) -> DataFrame:
    """Cluster each silver session's in-session events, grouping consecutive events at most ``gap`` apart."""
    temp_columns = {
        "_distinct": event_lists.deduplicate_events(),
        "_start": parse_timestamp("session_start_utc"),
        "_end": parse_timestamp("session_end_utc"),
    }
    clusters = event_lists.find_event_clusters("_distinct", "_start", "_end", gap)
    sessions = build_sessions_with_event_summary(
        with_columns_evaluated_once(clean_records, temp_columns).withColumn(
            "clusters", clusters
        ),
        salt,
        "clusters",
    )
    return sessions.select(*SESSION_KEY, F.inline("clusters"))


def get_events_on_dates(
    clean_records: DataFrame, salt: str, dates: Collection[date]
) -> DataFrame:
    """Return ``device_id``, ``event_id`` and ``event_date`` for silver session events on the given UTC dates."""
    uploads = clean_records.withColumn("dated", event_lists.event_ids_on_dates(dates))
    return build_sessions_with_event_summary(uploads, salt, "dated").select(
        "device_id", F.inline("dated")
    )


def event_type_indices(clean_records: DataFrame, salt: str) -> DataFrame:
    """Compute events per hour by type for each patient and month, excluding sessions with a null event array."""
    uploads = clean_records.withColumn("_distinct", event_lists.deduplicate_events())
    uploads = uploads.withColumn(
        "counts",
        event_lists.count_events_by_type("_distinct", list(INDEX_BY_EVENT_TYPE)),
    )
    counts = {
        index_name: F.col("counts")[position]
        for position, index_name in enumerate(INDEX_BY_EVENT_TYPE.values())
    }
    total_count = F.col("counts")[len(counts)]
    counts["other_index"] = total_count - sum(counts.values())
    hours = F.sum("duration_minutes") / 60
    return (
        build_sessions_with_event_summary(uploads, salt, "counts")
        .filter(total_count.isNotNull())
        .groupBy("patient_key", utc_month("session_start_utc").alias("session_month"))
        .agg(
            hours.alias("therapy_hours"),
            *(
                (F.sum(count) / hours).alias(index_name)
                for index_name, count in counts.items()
            ),
        )
    )


def recompute_ahi(clean_records: DataFrame, salt: str) -> DataFrame:
    """Recompute each session's AHI as listed events per hour, to two decimals, and compare it with the device's AHI."""
    uploads = clean_records.withColumn("event_count", event_lists.event_count())
    sessions = build_sessions_with_event_summary(
        uploads, salt, "event_count", made_from="event_count"
    )
    hundredths_half_up = F.expr(
        "(event_count * 12000L + duration_minutes) div (2 * duration_minutes)"
    )
    computed_ahi = hundredths_half_up / 100
    return sessions.select(
        *SESSION_KEY,
        "ahi",
        "event_count",
        computed_ahi.alias("computed_ahi"),
        (finite_or_null("ahi") - computed_ahi).alias("ahi_gap"),
    )


def _is_event() -> Column:
    """Return a predicate that excludes the all-null rows produced by a null element or an empty array."""
    return F.expr(" OR ".join(f"{name} IS NOT NULL" for name in EVENT_SCHEMA.names))
