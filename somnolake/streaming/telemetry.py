"""The live telemetry stream and the tables it maintains.

Each micro-batch first stores its new events. Every view is then recomputed from the stored events, for the
affected devices and days only. Late events are therefore assigned to the correct hour or episode, retries are
idempotent, and the amount of data reaggregated scales with the batch, not with the fleet or its history.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from somnolake.functions.times import utc_date
from somnolake.operators.keys import filter_by_keys
from somnolake.operators.skew import LookupTable
from somnolake.plans.parallel import run_in_parallel
from somnolake.sources.lake import Lake
from somnolake.sources.scratch import materialize, temporary_folder
from somnolake.sources.tables import Table
from somnolake.streaming.runner import start_stream
from somnolake.transforms import monitoring
from somnolake.transforms.telemetry import (
    LIVE_EVENT_COLUMNS,
    merge_feed_health,
    event_date,
    feed_health,
    live_events,
    rejected_messages,
    filter_valid_messages,
)


class MicroBatch(NamedTuple):
    """A micro-batch's load ID, valid messages, and affected periods and device days. Its events are already stored."""

    name: str
    messages: DataFrame
    periods: list[str]
    device_days: LookupTable

    def touched(self, table: Table) -> DataFrame:
        """Read the stored events for the batch's device days."""
        events = table.read(self.periods)
        return self.device_days.join(
            events.select("*", event_date()), "left_semi"
        ).select(events.columns)

    def redo(self, table: Table, date_expr: Column, df: DataFrame) -> None:
        """Replace the table's rows for the batch's device days with ``df``."""
        existing_df = table.read(self.periods, or_like=df).withColumn(
            "event_date", date_expr
        )
        unchanged_df = self.device_days.join(existing_df, "left_anti").select(
            df.columns
        )
        table.replace_partitions(self.periods, unchanged_df.unionByName(df))

    def devices(self) -> LookupTable:
        """Return the distinct devices in the batch."""
        return LookupTable(
            self.device_days.table.select("device_id").distinct(), "device_id"
        )


ViewUpdater = Callable[[Lake, MicroBatch], None]


def start_telemetry(
    lake: Lake,
    messages: DataFrame,
    view_updaters: Sequence[ViewUpdater] = (),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Store each valid event once, quarantine invalid messages with a reject reason, and update the views.

    ``messages`` is a stream of ``schema.TELEMETRY_SCHEMA`` rows from any source.
    """

    def ingest_batch(batch_df: DataFrame, load_id: str) -> None:
        valid_df = filter_valid_messages(batch_df)
        affected_keys = valid_df.select("device_id", event_date()).distinct()
        with temporary_folder(lake.spark) as temp_dir:
            periods, device_days, _ = run_in_parallel(
                lake.spark,
                lambda: lake.live_events.insert_missing(
                    live_events(valid_df), LIVE_EVENT_COLUMNS, source=valid_df
                ),
                lambda: LookupTable(
                    materialize(affected_keys, temp_dir), *affected_keys.columns
                ),
                lambda: lake.rejected_messages.write_load(
                    rejected_messages(batch_df), load_id
                ),
            )
            micro_batch = MicroBatch(load_id, valid_df, periods, device_days)
            run_in_parallel(
                lake.spark,
                *(partial(updater, lake, micro_batch) for updater in view_updaters),
            )

    return start_stream(messages, lake.checkpoint("telemetry"), ingest_batch, every)


def update_hourly_counts(lake: Lake, arrival: MicroBatch) -> None:
    """Update the ``lake.hourly_events`` view."""
    counts = monitoring.hourly_counts(arrival.touched(lake.live_events))
    arrival.redo(lake.hourly_events, utc_date("hour_start_utc"), counts)


def update_alerts(lake: Lake, arrival: MicroBatch) -> None:
    """Update the ``lake.alerts`` view. Episodes still too short for an alert are kept in ``lake.episode_parts``."""
    recomputed_df = monitoring.episode_parts(arrival.touched(lake.live_events))
    arrival.redo(lake.episode_parts, utc_date("episode_end_utc"), recomputed_df)
    lake.alerts.create(recomputed_df.schema)
    if not (periods := _get_periods_with_lookback(lake.episode_parts, arrival.periods)):
        return

    # An alert that ends within these periods may have started before them.
    devices = arrival.devices()
    existing_df = lake.alerts.read(periods)
    min_start = (
        devices.join(existing_df, "left_semi")
        .agg(F.min(utc_date("episode_start_utc")).cast("string"))
        .first()[0]
    )
    parts = lake.episode_parts.read(
        _get_periods_with_lookback(
            lake.episode_parts, [periods[0], min_start or periods[0]]
        )
    )
    alerts = monitoring.desaturation_alerts(devices.join(parts, "left_semi"))
    recent_alerts = alerts.filter(utc_date("episode_end_utc") >= periods[0])
    lake.alerts.replace_partitions(
        periods, devices.join(existing_df, "left_anti").unionByName(recent_alerts)
    )


def update_device_status(lake: Lake, arrival: MicroBatch) -> None:
    """Upsert the ``lake.device_status`` view with the deltas between the old and new device-day summaries.

    The summaries are written last. A retry before that write computes the same deltas, and skips any status
    row already tagged with the batch's load ID.
    """
    devices = arrival.devices()
    periods = _get_periods_with_lookback(lake.device_days, arrival.periods)
    with temporary_folder(lake.spark) as temp_dir:
        recomputed_df = materialize(
            monitoring.device_days(arrival.touched(lake.live_events)), temp_dir
        )
        old_summaries = devices.join(
            lake.device_days.read(periods, or_like=recomputed_df), "left_semi"
        )
        new_summaries = arrival.device_days.join(
            old_summaries, "left_anti"
        ).unionByName(recomputed_df)
        deltas = monitoring.compute_status_deltas(
            old_summaries, new_summaries, arrival.name
        )

        buckets = lake.device_status.partitions_of(devices.table)
        existing_df = lake.device_status.read(buckets, or_like=deltas)
        updated_df = monitoring.apply_status_deltas(
            devices.join(existing_df, "left_semi"), deltas
        )
        lake.device_status.replace_partitions(
            buckets, devices.join(existing_df, "left_anti").unionByName(updated_df)
        )
        arrival.redo(lake.device_days, F.col("event_date"), recomputed_df)


def update_patient_days(lake: Lake, arrival: MicroBatch) -> None:
    """Update ``lake.attributed_events`` and ``lake.patient_days`` using the device holders known at arrival time."""
    holders = arrival.devices().join(lake.holders.read(), "left_semi")
    attributed_df = monitoring.attribute_to_holders(
        live_events(arrival.messages), holders
    )
    lake.attributed_events.insert_missing(
        attributed_df, LIVE_EVENT_COLUMNS, source=arrival.messages
    )
    recomputed_df = monitoring.patient_device_days(
        arrival.touched(lake.attributed_events)
    )
    arrival.redo(lake.patient_device_days, F.col("event_date"), recomputed_df)

    per_device_df = lake.patient_device_days.read(arrival.periods)
    keys = (
        arrival.device_days.join(per_device_df, "left_semi")
        .select("patient_key", "event_date")
        .distinct()
    )
    lake.patient_days.replace_keys(
        keys,
        monitoring.patient_days(filter_by_keys(per_device_df, keys)),
        arrival.periods,
    )


VIEW_UPDATERS = {
    "hourly": update_hourly_counts,
    "alerts": update_alerts,
    "status": update_device_status,
    "patients": update_patient_days,
}


def start_feed_health(
    lake: Lake, messages: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain ``lake.feed_health``: the feed's volume, rejects and latency by hour received.

    Each batch's counts are stored under its load ID and the affected hours are reaggregated, so every message
    is counted exactly once, regardless of batch order.
    """

    def update_feed_health(batch_df: DataFrame, load_id: str) -> None:
        batch_counts = feed_health(batch_df).withColumn("_batch", F.lit(load_id))
        periods = lake.feed_counts.insert_missing(
            batch_counts, ["hour_start_utc", "_batch"]
        )
        lake.feed_health.replace_partitions(
            periods, merge_feed_health(lake.feed_counts.read(periods))
        )

    return start_stream(
        messages, lake.checkpoint("feed_counts"), update_feed_health, every
    )


def _get_periods_with_lookback(table: Table, dates: list[str]) -> list[str]:
    """Return the table's period partitions, starting with the last one that begins before the earliest date."""
    if not dates:
        return []
    periods = table.partitions()
    return periods[max(bisect_left(periods, min(dates)) - 1, 0) :]
