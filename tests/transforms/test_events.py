"""Tests for exploding, deduplicating, sorting and clustering event arrays."""

from datetime import timedelta

from somnolake.transforms import events
from somnolake.transforms.silver import build_sessions
from tests.builders import SALT, parse_utc, bronze, make_event, upload, values
from tests.compare import assert_same_rows


def test_record_without_events_produces_one_row(spark):
    bronze_df = bronze(
        spark, upload(events=[]), upload(events=None), upload(events=[None])
    )
    assert values(events.build_events(bronze_df, SALT), "event_id") == [None] * 3


def test_collect_events_sorts_and_round_trips_when_flattened(spark):
    raw_events = [
        make_event("untimed", "never"),
        make_event("late", "2026-03-01T23:00:00Z"),
        None,
        make_event("late", "2026-03-01T18:00:00-05:00"),
        make_event(None, "2026-03-01T23:00:00Z"),
        make_event("early", "2026-03-01T22:30:00Z"),
    ]
    bronze_df = bronze(
        spark, upload(events=raw_events), upload(device_id="D2", events=None)
    )
    sessions_df = build_sessions(bronze_df, SALT, "events")
    nested_df = events.collect_events(events.distinct_events(sessions_df))

    assert values(nested_df, "events.event_id", by="device_id") == [
        ["early", "late", None, "untimed"],
        [],
    ]
    flattened_df = nested_df.selectExpr(
        "device_id", "session_start_utc", "inline(events)"
    )
    assert_same_rows(
        flattened_df,
        events.conform_events(sessions_df).drop("patient_key", "in_session"),
    )


def test_gap_of_exactly_five_minutes_does_not_split_cluster(spark):
    times = ["21:59:59", "22:00:00", "22:05:00", "22:10:00.000001"]
    raw_events = [
        make_event(time, f"2026-03-01T{time}", spo2=80.0 + i)
        for i, time in enumerate(times)
    ]
    clusters_df = events.event_clusters(bronze(spark, upload(events=raw_events)), SALT)
    assert values(
        clusters_df, "cluster_start_utc", "event_count", "lowest_spo2_pct"
    ) == [
        (parse_utc("2026-03-01 22:00"), 2, 81.0),
        (parse_utc("2026-03-01 22:10:00.000001"), 1, 83.0),
    ]


def test_cluster_events_handles_large_array_with_duplicates(spark):
    start = parse_utc("2026-03-01 22:00")
    raw_events = [
        make_event(f"E{n}", (start + timedelta(seconds=n)).isoformat())
        for n in range(20_000)
    ]
    bronze_df = bronze(spark, upload(events=raw_events + raw_events))
    assert values(events.event_clusters(bronze_df, SALT), "event_count") == [20_000]
    assert events.event_clusters(bronze_df, SALT, gap=timedelta(0)).count() == 20_000


def test_event_transforms_break_upload_ties_by_greatest_event_array(spark):
    base_upload = upload(
        events=[
            make_event("A", "2026-03-01T23:00:00Z"),
            make_event("B", "2026-03-01T23:01:00Z"),
        ]
    )
    bronze_df = bronze(
        spark,
        base_upload,
        {**base_upload, "events": [make_event("C", "2026-03-01T22:30:00Z")]},
        {**base_upload, "events": None},
    )
    assert values(
        events.conform_events(build_sessions(bronze_df, SALT, "events")), "event_id"
    ) == ["C"]
    assert values(
        events.get_events_on_dates(bronze_df, SALT, [parse_utc("2026-03-01").date()]),
        "event_id",
    ) == ["C"]
    assert values(events.event_clusters(bronze_df, SALT), "event_count") == [1]
    assert values(events.recompute_ahi(bronze_df, SALT), "event_count") == [1]
