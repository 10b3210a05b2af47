"""Tests that telemetry stream output is independent of batch boundaries, batch order and crashes."""

from datetime import timedelta

import pytest

from somnolake.plans.handovers import merge_handovers
from somnolake.queries.common import NOW, SALT
from somnolake.queries.sql import build_statement
from somnolake.schema import TELEMETRY_SCHEMA
from somnolake.sources.snapshots import load
from somnolake.streaming.replay import replay
from somnolake.streaming.telemetry import (
    VIEW_UPDATERS,
    start_feed_health,
    start_telemetry,
)
from somnolake.transforms import monitoring
from tests.builders import parse_utc, make_df, make_message, values
from tests.compare import assert_same_rows, run_sql
from tests.faults import stopped_at


@pytest.fixture
def send(spark, lake, tmp_path):
    """Return a function that appends any messages to the source and processes all available data for one view."""

    def append_and_process(view: str, *messages: dict) -> None:
        if messages:
            make_df(spark, TELEMETRY_SCHEMA, list(messages)).write.mode(
                "append"
            ).parquet(str(tmp_path))
        stream_df = spark.readStream.schema(TELEMETRY_SCHEMA).parquet(str(tmp_path))
        start_telemetry(lake, stream_df, [VIEW_UPDATERS[view]]).awaitTermination()

    return append_and_process


def drop(event_time: str, **overrides) -> dict:
    return make_message(event_time, "desaturation", spo2_min_pct=85.0, **overrides)


def test_all_views_match_reference_sql_with_out_of_order_messages(
    spark, lake, snapshot
):
    merge_handovers(lake, load(spark, snapshot, "device_handovers"), SALT)
    messages_df = load(spark, snapshot, "device_telemetry")
    batches = [
        messages_df.filter(f"pmod(message_id, 3) = {bucket}") for bucket in (2, 0, 1, 0)
    ]
    replay(
        batches,
        lambda stream_df: start_telemetry(
            lake, stream_df, list(VIEW_UPDATERS.values())
        ),
    )

    for name, actual_df in {
        "stream_telemetry_ingest": lake.live_events.read(),
        "stream_event_windows": lake.hourly_events.read(),
        "stream_desaturation_alerts": lake.alerts.read(),
        "stream_device_status": monitoring.with_silence_status(
            lake.device_status.read(), NOW
        ),
        "stream_patient_attribution": lake.patient_days.read(),
    }.items():
        assert_same_rows(actual_df, run_sql(build_statement(name), snapshot))


def test_invalid_messages_are_quarantined_with_reject_reason(lake, send):
    event_time = "2026-03-01 22:00"
    week = timedelta(days=7)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    boundary_messages = [
        make_message(event_time, "rera", delay)
        for delay in (week, week + microsecond, -hour, -hour - microsecond)
    ]
    send(
        "hourly",
        *boundary_messages,
        *(
            make_message(event_time, **{name: None})
            for name in ("device_id", "event_timestamp_utc")
        ),
    )
    reasons = values(lake.rejected_messages.read(), "reject_reason")
    assert reasons == ["in_the_future", "missing_device_id", "missing_time", "too_old"]
    assert values(lake.hourly_events.read(), "event_count") == [2]


def test_late_desaturation_merges_episodes_across_midnight(lake, send):
    send(
        "alerts",
        *(drop(f"2026-03-01 23:{minute}") for minute in (30, 40, 50)),
        drop("2026-03-02 00:10"),
    )
    assert values(lake.alerts.read(), "episode_end_utc", "drop_count") == [
        (parse_utc("2026-03-01 23:50"), 3)
    ]
    send("alerts", drop("2026-03-02 00:00", delay=timedelta(days=6)))
    assert values(lake.alerts.read(), "episode_end_utc", "drop_count") == [
        (parse_utc("2026-03-02 00:10"), 5)
    ]


def test_multi_day_episode_preserves_start_time(lake, send):
    start = parse_utc("2026-03-01 00:00")
    desaturations = [
        drop(f"{start + n * timedelta(minutes=10):%F %T}") for n in range(700)
    ]
    send(
        "alerts",
        *desaturations[:-1],
        *(drop(f"2026-03-02 12:0{n}", device_id="D2") for n in range(3)),
    )
    send("alerts", desaturations[-1])
    assert values(lake.alerts.read(), "episode_start_utc", "drop_count") == [
        (start, 700),
        (parse_utc("2026-03-02 12:00"), 3),
    ]


@pytest.mark.parametrize("after", [False, True])
def test_late_heartbeat_retracts_disconnect_exactly_once_after_crash(lake, send, after):
    send(
        "status",
        drop("2026-02-01 03:00"),
        make_message("2026-03-01 23:30"),
        make_message("2026-03-02 00:30"),
    )
    assert values(lake.device_status.read(), "event_count", "disconnect_count") == [
        (3, 1)
    ]
    with stopped_at(lake.device_days, "replace_partitions", after):
        send("status", make_message("2026-03-02 00:00", delay=timedelta(days=2)))
    send("status")
    status = values(
        lake.device_status.read(),
        "last_event_utc",
        "event_count",
        "last_spo2_pct",
        "disconnect_count",
    )
    assert status == [(parse_utc("2026-03-02 00:30"), 4, 85.0, 0)]


@pytest.mark.parametrize(
    ("view", "regrouping"),
    list(
        zip(
            VIEW_UPDATERS,
            ["hourly_counts", "episode_parts", "device_days", "patient_device_days"],
        )
    ),
)
def test_late_message_reaggregates_only_affected_device_day(
    spark, lake, send, monkeypatch, view, regrouping
):
    merge_handovers(lake, make_df(spark, "device_handovers", []), SALT)
    send(
        view,
        *(
            drop(f"2026-03-0{day} 03:00", device_id=f"D{n}")
            for day in (1, 2)
            for n in range(20)
        ),
    )
    aggregate = getattr(monitoring, regrouping)
    input_counts = []
    monkeypatch.setattr(
        monitoring,
        regrouping,
        lambda events_df: input_counts.append(events_df.count())
        or aggregate(events_df),
    )
    send(view, drop("2026-03-01 04:00", delay=timedelta(days=3)))
    assert input_counts == [2]


def test_feed_health_counts_each_message_once_regardless_of_batch_order(
    spark, lake, tmp_path
):
    def run_feed_health() -> None:
        start_feed_health(
            lake, spark.readStream.schema(TELEMETRY_SCHEMA).parquet(str(tmp_path))
        ).awaitTermination()

    hour = timedelta(hours=1)
    batches = [
        [make_message("2026-03-01 09:00", delay=hour)],
        [make_message("2026-03-10 10:00")],
        [
            make_message("2026-03-01 09:00", delay=1.5 * hour),
            make_message("2026-03-01 10:00", device_id=None),
        ],
    ]
    for batch in batches:
        make_df(spark, TELEMETRY_SCHEMA, batch).write.mode("append").parquet(
            str(tmp_path)
        )
        with stopped_at(lake.feed_health, "replace_partitions"):
            run_feed_health()
        run_feed_health()
    health_df = lake.feed_health.read()
    expected = [
        (parse_utc("2026-03-01 10:00"), 3, 1, 1, 5400.0),
        (parse_utc("2026-03-10 10:00"), 1, 0, 0, 2.0),
    ]
    assert values(health_df, *health_df.columns) == expected
