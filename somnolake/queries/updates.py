"""Queries that update stored tables incrementally, without a full rebuild."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from somnolake.functions.times import DAY
from somnolake.plans.amendments import apply_amendments
from somnolake.plans.handovers import merge_handovers
from somnolake.plans.incremental import merge_uploads
from somnolake.plans.layers import build_gold
from somnolake.queries.common import (
    NOW,
    SALT,
    load_bronze,
    create_lake,
    load_sessions,
    split_by_timestamp,
)
from somnolake.schema import SESSION_KEY
from somnolake.sources.snapshots import load
from somnolake.streaming.replay import replay, split_into_batches
from somnolake.streaming.uploads import start_replay_dedupe
from somnolake.transforms.amendments import consolidate_requests


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold marts as of a week ago, merge the last week's uploads and return the restated trend values."""
    lake = create_lake(spark)
    history_df, last_week_df = split_by_timestamp(
        load_bronze(spark, data_dir), "_ingested_at_utc", NOW - 7 * DAY
    )
    merge_uploads(lake, history_df, SALT)
    build_gold(lake)
    merge_uploads(lake, last_week_df, SALT, log_as=NOW.date().isoformat())
    return lake.trend_changes.read()


def amend_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply correction and void requests to the silver table and return the remaining sessions."""
    lake = create_lake(spark)
    requests = load(spark, data_dir, "session_amendments")
    lake.sessions.replace(load_sessions(spark, data_dir))
    apply_amendments(lake, requests, NOW)
    return (
        lake.sessions.read()
        .join(consolidate_requests(requests), list(SESSION_KEY), "left")
        .select(
            *SESSION_KEY, "patient_key", "ahi", "duration_minutes", "correction_count"
        )
        .fillna(0, "correction_count")
    )


def handover_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device holder history from earlier handovers, merge the later ones and return the result."""
    lake = create_lake(spark)
    handovers = load(spark, data_dir, "device_handovers")
    for batch_df in split_by_timestamp(
        handovers, "recorded_at_utc", datetime(2026, 2, 1, tzinfo=UTC)
    ):
        merge_handovers(lake, batch_df, SALT)
    return lake.holders.read()


def stream_replay_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze in ingestion order, restarting halfway, and return the first upload of each session."""
    lake = create_lake(spark)
    uploads = load_bronze(spark, data_dir).drop("events")
    replay(
        split_into_batches(uploads, "_ingested_at_utc", 2),
        lambda stream: start_replay_dedupe(lake, stream, SALT),
    )
    return lake.first_uploads.read()
