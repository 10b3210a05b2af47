"""Streaming queries that replay archived telemetry in arrival order, with a stop and restart halfway."""

from pyspark.sql import DataFrame, SparkSession

from somnolake.queries.common import NOW, SALT, create_lake
from somnolake.sources.lake import Lake
from somnolake.sources.snapshots import load
from somnolake.streaming import telemetry
from somnolake.streaming.replay import replay, split_into_batches
from somnolake.transforms.custody import prepare_handover_entries, build_holder_history
from somnolake.transforms.monitoring import with_silence_status


def stream_telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored telemetry events, deduplicated across retries and redeliveries."""
    lake = create_lake(spark)
    _replay_telemetry(lake, data_dir)
    return lake.live_events.read()


def stream_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hourly event counts and minimum oxygen saturation per device."""
    lake = create_lake(spark)
    _replay_telemetry(lake, data_dir, telemetry.update_hourly_counts)
    return lake.hourly_events.read()


def stream_desaturation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored alerts, one per episode of at least three oxygen desaturations."""
    lake = create_lake(spark)
    _replay_telemetry(lake, data_dir, telemetry.update_alerts)
    return lake.alerts.read()


def stream_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's stored status and whether it has stopped reporting."""
    lake = create_lake(spark)
    _replay_telemetry(lake, data_dir, telemetry.update_device_status)
    return with_silence_status(lake.device_status.read(), NOW)


def stream_patient_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily event counts per patient, attributed to the device's holder at event time."""
    lake = create_lake(spark)
    lake.holders.replace(
        build_holder_history(
            prepare_handover_entries(load(spark, data_dir, "device_handovers"), SALT)
        )
    )
    _replay_telemetry(lake, data_dir, telemetry.update_patient_days)
    return lake.patient_days.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's stored volume, reject and latency metrics per arrival hour."""
    lake = create_lake(spark)
    messages = load(spark, data_dir, "device_telemetry")
    replay(
        split_into_batches(messages, "received_at_utc", 2),
        lambda stream: telemetry.start_feed_health(lake, stream),
    )
    return lake.feed_health.read()


def _replay_telemetry(lake: Lake, data_dir: str, *views: telemetry.ViewUpdater) -> None:
    messages = load(lake.spark, data_dir, "device_telemetry")
    replay(
        split_into_batches(messages, "received_at_utc", 2),
        lambda stream: telemetry.start_telemetry(lake, stream, views),
    )
