"""Tests for each job's shuffle and write volume relative to the rows it changes."""

from datetime import date
from functools import partialmethod

import pytest

from somnolake.operators.skew import LookupTable
from somnolake.plans.daily import run_daily, run_increment
from somnolake.plans.handovers import merge_handovers
from somnolake.plans.identity import rotate_pseudonyms
from somnolake.plans.layers import replace_silver
from somnolake.plans.repairs import release_repairable, withdraw_ingest_dates
from somnolake.plans.retention import purge_expired
from somnolake.sources.lake import Lake
from somnolake.sources.tables import Table
from somnolake.transforms import marts
from somnolake.transforms.events import build_events
from somnolake.transforms.silver import build_sessions
from tests.builders import SALT, parse_utc, bronze, make_event, make_df, upload, values
from tests.compare import assert_same_rows
from tests.usage import measured

EXISTING_SESSION_COUNT = 5_000


@pytest.fixture
def built(spark, new_lake) -> Lake:
    """Build a lake with many January 2020 sessions (one duplicated) and three around the end of March 2020."""
    starts = [
        f"2020-01-01 {n // 3600:02}:{n // 60 % 60:02}:{n % 60:02}"
        for n in (0, *range(EXISTING_SESSION_COUNT))
    ]
    later_ahi = {
        "2020-03-26 00:00": 9.0,
        "2020-03-31 23:59": 7.0,
        "2020-04-01 00:00": 2.0,
    }
    lake = new_lake("small")
    lake.bronze.append(
        bronze(
            spark,
            *map(upload, starts),
            *(upload(start, ahi=ahi) for start, ahi in later_ahi.items()),
        )
    )
    run_daily(lake, None, SALT)
    return lake


def test_rebuild_shuffles_only_keys_for_non_duplicate_sessions(spark, built):
    with measured(spark) as baseline_metrics:
        expected = build_sessions(built.clean.read(), SALT).toArrow()
    with measured(spark) as metrics:
        replace_silver(built, SALT)
    assert_same_rows(built.sessions.read(), expected)
    assert metrics.shuffled_bytes < baseline_metrics.shuffled_bytes / 2


def test_purge_recomputes_retained_trend_without_shuffling_long_expired_sessions(
    spark, built
):
    assert (
        values(built.ahi_trend.read(), "ahi_7night_avg", by="session_date")[-1] == 6.0
    )
    with measured(spark) as metrics:
        purge_expired(built, date(2026, 4, 1))
    assert (
        values(built.ahi_trend.read(), "ahi_7night_avg")
        == values(built.compliance.read(), "ahi")
        == [2.0]
    )
    assert (
        values(built.fleet_health.read(), "total_sessions")
        == [built.sessions.count()]
        == [1]
    )
    assert metrics.shuffled_rows < EXISTING_SESSION_COUNT / 2


def test_rotation_does_not_sort_events_when_vault_is_too_large_to_broadcast(
    built, monkeypatch, capsys
):
    original_update = Table.update

    def explain_and_update(table: Table, transform) -> None:
        if table is built.events:
            transform(table.read()).explain()
        original_update(table, transform)

    monkeypatch.setattr(Table, "update", explain_and_update)
    monkeypatch.setattr(
        LookupTable, "__init__", partialmethod(LookupTable.__init__, broadcast_up_to=0)
    )
    rotate_pseudonyms(built, "another-made-up-salt")
    assert_same_rows(
        built.events.read(), build_events(built.clean.read(), "another-made-up-salt")
    )
    assert "ShuffledHashJoin" in capsys.readouterr().out


def test_full_month_of_sessions_is_written_to_partition_without_shuffle(
    spark, built, lake
):
    lake.clean.replace(built.clean.read())
    with measured(spark) as metrics:
        replace_silver(lake, SALT)
    assert_same_rows(lake.sessions.read(), build_sessions(lake.clean.read(), SALT))
    assert lake.sessions.partitions() == ["2020-01-01", "2020-03-01", "2020-04-01"]
    assert metrics.shuffled_rows < EXISTING_SESSION_COUNT + 100


def test_rebuild_does_not_stage_non_duplicate_sessions(spark, built):
    with measured(spark) as metrics:
        counts = replace_silver(built, SALT)
    assert counts == (EXISTING_SESSION_COUNT + 3, EXISTING_SESSION_COUNT + 4)
    assert metrics.written_rows < sum(counts) + 100


def test_quarantine_release_does_not_rewrite_existing_records_or_events(spark, built):
    events = [make_event("E1", "2026-03-01T23:00:00Z"), make_event("E2", None)]
    built.bronze.append(
        bronze(spark, upload(patient_id=None, device_id="D2", events=events))
    )
    run_daily(built, None, SALT)
    handover = (1, "D2", "BEN", parse_utc("2026-01-01"), parse_utc("2026-01-01"))
    merge_handovers(built, make_df(spark, "device_handovers", [handover]), SALT)
    with measured(spark) as metrics:
        release_repairable(built, SALT)
    assert_same_rows(
        built.clean.read().drop("events"),
        built.bronze.read().fillna("BEN", "patient_id").drop("events"),
    )
    assert_same_rows(
        built.events.read(),
        build_events(built.bronze.read().fillna("BEN", "patient_id"), SALT),
    )
    assert metrics.written_rows < 100


def test_withdrawal_does_not_shuffle_sessions_of_unaffected_patients(
    spark, built, configure
):
    original = upload("2020-01-02 22:00", patient_id="BEN", device_id="D2", ahi=1.0)
    built.bronze.append(
        bronze(
            spark,
            original,
            {**original, "ahi": 8.0, "_ingested_at_utc": parse_utc("2026-03-25")},
        )
    )
    run_daily(built, None, SALT)
    configure({"autoBroadcastJoinThreshold": -1})
    with measured(spark) as metrics:
        withdraw_ingest_dates(built, [date(2026, 3, 25)], SALT)
    assert values(built.compliance.read().filter("device_id = 'D2'"), "ahi") == [1.0]
    assert_same_rows(built.ahi_trend.read(), marts.ahi_trend(built.sessions.read()))
    assert metrics.shuffled_rows < EXISTING_SESSION_COUNT / 2


def test_incremental_run_above_broadcast_limit_does_not_shuffle_existing_sessions(
    spark, built, monkeypatch
):
    monkeypatch.setattr("somnolake.operators.keys.MAX_BROADCAST_HASHES", 32)
    late_uploads = (
        upload("2020-01-02 22:00", patient_id=f"P{n}", device_id=f"L{n}")
        for n in range(40)
    )
    built.bronze.write_load(
        bronze(spark, *late_uploads, upload("2020-04-01 00:00", ahi=5.0)), "late"
    )
    with measured(spark) as metrics:
        run_increment(built, None, SALT)
    assert_same_rows(built.sessions.read(), build_sessions(built.clean.read(), SALT))
    assert_same_rows(built.ahi_trend.read(), marts.ahi_trend(built.sessions.read()))
    assert metrics.shuffled_rows < EXISTING_SESSION_COUNT
