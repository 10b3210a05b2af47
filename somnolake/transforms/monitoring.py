"""Device and patient monitoring from live events. Every aggregate can be recomputed one day at a time."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.numbers import finite_or_null, is_finite
from somnolake.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    time_bucket,
    utc_hour,
)
from somnolake.operators.intervals import as_of
from somnolake.operators.ordered import merge_intervals, min_agg, sum_agg
from somnolake.transforms.telemetry import event_date, is_heartbeat

# Sentinel patient key for events from a device that had no holder at the time.
UNASSIGNED = "unassigned"

SPO2_DROP_THRESHOLD_PCT = 90
EPISODE_GAP = timedelta(minutes=10)
MIN_DROPS_FOR_ALERT = 3

# A heartbeat gap in this range counts as a disconnect; longer gaps are treated as daytime inactivity.
DISCONNECT_GAP_THRESHOLD = timedelta(minutes=45)
MAX_DISCONNECT_GAP = 4 * HOUR
SILENCE_THRESHOLD = 72 * HOUR


def hourly_counts(events: DataFrame) -> DataFrame:
    """Aggregate breathing event counts and minimum SpO2 per device and UTC hour."""
    event_type = F.col("event_type")
    return (
        events.filter(~is_heartbeat())
        .groupBy("device_id", utc_hour("event_timestamp_utc").alias("hour_start_utc"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(event_type.isin("obstructive_apnea", "central_apnea")).alias(
                "apnea_count"
            ),
            F.count_if(event_type == "desaturation").alias("desaturation_count"),
            F.min(finite_or_null("spo2_min_pct")).alias("lowest_spo2_pct"),
        )
    )


def episode_parts(events: DataFrame) -> DataFrame:
    """Sessionise SpO2 drops into partial episodes of any length, split at UTC midnight."""
    is_spo2_drop = (F.col("event_type") == "desaturation") & (
        F.col("spo2_min_pct") < SPO2_DROP_THRESHOLD_PCT
    )
    spo2_drops = events.filter(is_spo2_drop & is_finite("spo2_min_pct")).select(
        "device_id",
        event_date(),
        F.col("event_timestamp_utc").alias("episode_start_utc"),
        F.col("event_timestamp_utc").alias("episode_end_utc"),
        F.lit(1).alias("drop_count"),
        F.col("spo2_min_pct").alias("lowest_spo2_pct"),
    )
    return _merge_episodes(spo2_drops, ["device_id", "event_date"]).drop("event_date")


def desaturation_alerts(partial_episodes: DataFrame) -> DataFrame:
    """Merge partial episodes across midnight and keep those with enough SpO2 drops to trigger an alert."""
    return _merge_episodes(partial_episodes, ["device_id"]).filter(
        F.col("drop_count") >= MIN_DROPS_FOR_ALERT
    )


def _merge_episodes(partial_episodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    aggregations = {
        "drop_count": sum_agg(F.col("drop_count")),
        "lowest_spo2_pct": min_agg(F.col("lowest_spo2_pct")),
    }
    return merge_intervals(
        partial_episodes,
        keys,
        "episode_start_utc",
        "episode_end_utc",
        EPISODE_GAP,
        aggregations,
    )


def device_days(events: DataFrame) -> DataFrame:
    """Compute the daily per-device aggregates needed to derive device status."""
    event_time = F.col("event_timestamp_utc")
    heartbeat_time = F.when(is_heartbeat(), event_time)
    # The max of this struct is the latest reading; negating SpO2 breaks ties in favour of the lowest value.
    reading = F.struct(
        event_time.alias("at"), (-F.col("spo2_min_pct")).alias("negated_pct")
    )
    # A bucket is too short to contain a disconnect, so only its first and last heartbeats are needed.
    buckets = events.groupBy(
        "device_id",
        event_date(),
        time_bucket(event_time, DISCONNECT_GAP_THRESHOLD).alias("slice"),
    ).agg(
        F.max(event_time).alias("last_event_utc"),
        F.count("*").alias("event_count"),
        F.max(F.when(is_finite("spo2_min_pct"), reading)).alias("last_reading"),
        F.min(heartbeat_time).alias("first_heartbeat_utc"),
        F.max(heartbeat_time).alias("last_heartbeat_utc"),
        F.lit(0).alias("disconnect_count"),
    )
    return _merge_periods(buckets, ["device_id", "event_date"])


def compute_status_deltas(
    old_device_days: DataFrame, new_device_days: DataFrame, batch_id: str
) -> DataFrame:
    """Compute status deltas that retract the old aggregates for a range of consecutive days and add the new ones."""
    signed_days = old_device_days.withColumn("sign", F.lit(-1)).unionByName(
        new_device_days.withColumn("sign", F.lit(1))
    )
    return _merge_periods(signed_days, ["device_id", "sign"]).select(
        "device_id",
        "last_event_utc",
        F.expr("sign * event_count AS event_count"),
        F.expr("-last_reading.negated_pct AS last_spo2_pct"),
        F.expr("sign * disconnect_count AS disconnect_count"),
        F.expr("last_reading.at AS _last_spo2_utc"),
        F.lit(batch_id).alias("_batch"),
    )


def apply_status_deltas(status: DataFrame, deltas: DataFrame) -> DataFrame:
    """Merge deltas into one status row per device, with its last event time, latest SpO2 and disconnect count.

    The merge is idempotent: rows that already include this batch are left unchanged.
    """
    combined = status.withColumn("is_change", F.lit(False)).unionByName(
        deltas.withColumn("is_change", F.lit(True))
    )
    is_replay_sql = "max(_batch) FILTER (WHERE is_change) = max(_batch) FILTER (WHERE NOT is_change)"

    def sum_excluding_replays(name: str) -> Column:
        return F.expr(
            f"if({is_replay_sql}, sum({name}) FILTER (WHERE NOT is_change), sum({name})) AS {name}"
        )

    return combined.groupBy("device_id").agg(
        F.max("last_event_utc").alias("last_event_utc"),
        sum_excluding_replays("event_count"),
        F.expr(
            "max_by(last_spo2_pct, struct(_last_spo2_utc, -last_spo2_pct)) AS last_spo2_pct"
        ),
        sum_excluding_replays("disconnect_count"),
        F.max("_last_spo2_utc").alias("_last_spo2_utc"),
        F.max_by("_batch", "is_change").alias("_batch"),
    )


def with_silence_status(status: DataFrame, now: datetime) -> DataFrame:
    """Prepare status rows for display. ``is_silent`` is computed at read time because silent devices send no updates."""
    is_silent = micros_between("last_event_utc", F.lit(now)) > to_micros(
        SILENCE_THRESHOLD
    )
    return status.withColumn("is_silent", is_silent).drop("_last_spo2_utc", "_batch")


def _merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge aggregates of non-overlapping periods, also counting disconnects between periods."""
    window = Window.partitionBy(*keys).orderBy("first_heartbeat_utc")
    gap_micros = micros_between(
        F.lag("last_heartbeat_utc").over(window), "first_heartbeat_utc"
    )
    is_disconnect = (F.col("pause") > to_micros(DISCONNECT_GAP_THRESHOLD)) & (
        F.col("pause") <= to_micros(MAX_DISCONNECT_GAP)
    )
    return (
        periods.withColumn("pause", gap_micros)
        .groupBy(*keys)
        .agg(
            F.max("last_event_utc").alias("last_event_utc"),
            F.sum("event_count").alias("event_count"),
            F.max("last_reading").alias("last_reading"),
            F.min("first_heartbeat_utc").alias("first_heartbeat_utc"),
            F.max("last_heartbeat_utc").alias("last_heartbeat_utc"),
            (F.sum("disconnect_count") + F.count_if(is_disconnect)).alias(
                "disconnect_count"
            ),
        )
    )


def attribute_to_holders(events: DataFrame, holders: DataFrame) -> DataFrame:
    """Add the ``patient_key`` of the device's holder as of each breathing event, defaulting to ``unassigned``."""
    joined = as_of(
        events.filter(~is_heartbeat()), holders, ["device_id"], "event_timestamp_utc"
    )
    holder_key = F.coalesce("in_force.patient_key", F.lit(UNASSIGNED))
    return joined.select(*events.columns, holder_key.alias("patient_key"))


def patient_device_days(attributed_events: DataFrame) -> DataFrame:
    """Aggregate event counts and minimum SpO2 per patient, device and UTC date."""
    return attributed_events.groupBy("patient_key", "device_id", event_date()).agg(
        F.count("*").alias("event_count"),
        F.min(finite_or_null("spo2_min_pct")).alias("lowest_spo2_pct"),
    )


def patient_days(patient_device_stats: DataFrame) -> DataFrame:
    """Aggregate ``patient_device_days`` across devices into one row per patient and date."""
    return patient_device_stats.groupBy("patient_key", "event_date").agg(
        F.sum("event_count").alias("event_count"),
        F.count("*").alias("device_count"),
        F.min("lowest_spo2_pct").alias("lowest_spo2_pct"),
    )
