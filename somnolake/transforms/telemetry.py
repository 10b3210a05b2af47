"""Validation, deduplication and health metrics for live device telemetry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.times import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    utc_date,
    utc_hour,
)
from somnolake.operators.rules import Rule
from somnolake.operators.skew import LookupTable
from somnolake.schema import BREATHING_EVENT_TYPES, EVENT_SCHEMA, HEARTBEAT
from somnolake.sources.scratch import materialize
from somnolake.transforms.events import get_events_on_dates

LIVE_EVENT_COLUMNS = ("device_id", *EVENT_SCHEMA.names)

# How far event time may lag or lead the time the message was received.
MAX_DELAY = 7 * DAY
MAX_LEAD = HOUR
# Messages delayed longer than this are assumed to have been buffered by an offline device.
ONLINE_DELAY = HOUR


def _delay() -> Column:
    return micros_between("event_timestamp_utc", "received_at_utc")


def event_date() -> Column:
    """Return the event's UTC date according to the device clock."""
    return utc_date("event_timestamp_utc").alias("event_date")


def is_heartbeat() -> Column:
    """Return whether the message is a heartbeat; false if ``event_type`` is null."""
    return F.col("event_type").eqNullSafe(HEARTBEAT)


def message_rules() -> list[Rule]:
    """Return error, warn and info rules for profiling the feed. Ingestion uses ``reject_reason`` instead."""
    return [
        Rule("has_device", "device_id IS NOT NULL"),
        Rule("known_type", F.col("event_type").isin(*BREATHING_EVENT_TYPES, HEARTBEAT)),
        Rule("not_future", _delay() >= -to_micros(MAX_LEAD)),
        Rule(
            "duration_in_range",
            "duration_seconds IS NULL OR duration_seconds BETWEEN 10 AND 60",
            "warn",
        ),
        Rule("prompt", _delay() <= to_micros(ONLINE_DELAY), "info"),
    ]


def reject_reason() -> Column:
    """Return the reason a message is rejected, or null if it is valid."""
    return (
        F.when(F.col("device_id").isNull(), "missing_device_id")
        .when(F.col("event_id").isNull(), "missing_event_id")
        .when(_delay().isNull(), "missing_time")
        .when(_delay() > to_micros(MAX_DELAY), "too_old")
        .when(_delay() < -to_micros(MAX_LEAD), "in_the_future")
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their ``reject_reason``."""
    return messages.withColumn("reject_reason", reject_reason()).dropna(
        subset="reject_reason"
    )


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Return messages that have no ``reject_reason``."""
    return messages.filter(reject_reason().isNull())


def live_events(messages: DataFrame) -> DataFrame:
    """Extract events from valid messages, deduplicating retries and redeliveries."""
    return filter_valid_messages(messages).select(*LIVE_EVENT_COLUMNS).distinct()


def feed_health(messages: DataFrame) -> DataFrame:
    """Compute total, rejected and late message counts and the maximum valid delay per hour received."""
    valid_delay = F.when(reject_reason().isNull(), _delay())
    return messages.groupBy(utc_hour("received_at_utc").alias("hour_start_utc")).agg(
        F.count("*").alias("message_count"),
        F.count(reject_reason()).alias("rejected_count"),
        F.count_if(valid_delay > to_micros(ONLINE_DELAY)).alias("held_back_count"),
        (F.max(valid_delay) / 1e6).alias("max_delay_seconds"),
    )


def merge_feed_health(batch_metrics: DataFrame) -> DataFrame:
    """Merge per-batch ``feed_health`` metrics into one row per hour."""
    counts = (
        F.sum(name).alias(name)
        for name in ("message_count", "rejected_count", "held_back_count")
    )
    return batch_metrics.groupBy("hour_start_utc").agg(
        *counts, F.max("max_delay_seconds").alias("max_delay_seconds")
    )


def correct_clock_drift(messages: DataFrame) -> DataFrame:
    """Return each event's device timestamp and its drift-corrected timestamp.

    A device's minimum heartbeat delay each day is used as its clock offset, assuming negligible network latency.
    The last known offset is forward-filled for days with no heartbeat within ``ONLINE_DELAY``.
    """
    min_heartbeat_delay = F.min(
        F.when(is_heartbeat() & (_delay() <= to_micros(ONLINE_DELAY)), _delay())
    )
    daily_delays = (
        filter_valid_messages(messages)
        .groupBy("device_id", event_date())
        .agg(min_heartbeat_delay.alias("reading"))
    )
    device_window = Window.partitionBy("device_id").orderBy("event_date")
    offset = F.last("reading", ignorenulls=True).over(device_window)
    offsets = LookupTable(
        materialize(daily_delays.withColumn("offset_micros", offset)),
        "device_id",
        "event_date",
    )

    corrected_micros = F.unix_micros("event_timestamp_utc") + F.coalesce(
        "offset_micros", F.lit(0)
    )
    return offsets.join(live_events(messages).select("*", event_date())).select(
        "device_id",
        "event_id",
        F.col("event_timestamp_utc").alias("device_time_utc"),
        "offset_micros",
        F.timestamp_micros(corrected_micros).alias("corrected_time_utc"),
    )


def reconcile_channels(live: DataFrame, clean: DataFrame, salt: str) -> DataFrame:
    """Count events found in the live feed, silver session exports or both, per device and day with live telemetry.

    Either source may contain duplicate events.
    """
    from_live = live.select(
        "device_id", event_date(), "event_id", (~is_heartbeat()).alias("live")
    )
    # Exports have years more history than the live feed. The distinct dates are few enough to collect to the driver.
    live_dates = from_live.agg(F.collect_set("event_date")).first()[0]
    from_exports = get_events_on_dates(clean, salt, live_dates).withColumn(
        "exported", F.lit(True)
    )
    return (
        from_live.withColumn("linked", F.lit(True))
        .unionByName(from_exports, allowMissingColumns=True)
        .groupBy("device_id", "event_date", "event_id")
        .agg(
            *(
                (F.count_if(flag) > 0).alias(flag)
                for flag in ("linked", "live", "exported")
            )
        )
        .groupBy("device_id", "event_date")
        .agg(
            F.bool_or("linked").alias("linked"),
            F.expr("count_if(live AND exported) AS in_both"),
            F.expr("count_if(live AND NOT exported) AS live_only"),
            F.expr("count_if(exported AND NOT live) AS export_only"),
        )
        .filter("linked")
        .drop("linked")
    )
