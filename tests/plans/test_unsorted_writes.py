"""Tests that jobs write records and events without sorting by load, which would spill the largest tables to disk."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

import pytest

from somnolake.plans.daily import run_daily, run_increment
from somnolake.plans.gate import run_quality_gate
from somnolake.plans.handovers import merge_handovers
from somnolake.plans.identity import erase_patients
from somnolake.plans.repairs import release_repairable, withdraw_ingest_dates
from somnolake.sources.lake import Lake
from somnolake.sources.layout import LOAD_COLUMN
from tests.builders import SALT, parse_utc, bronze, make_df, upload, values
from tests.usage import executed_plans


@contextmanager
def never_sorted_by_load(lake: Lake) -> Iterator[None]:
    with executed_plans(lake.spark) as plans:
        yield
    assert any("WriteFiles" in plan for plan in plans)
    assert not any(re.search(rf"{LOAD_COLUMN}#\d+ ASC", plan) for plan in plans)


@pytest.fixture
def loaded(spark, new_lake) -> Lake:
    lake = new_lake("small")
    later_upload = upload(
        patient_id="BEN", device_id="D2", _ingested_at_utc=parse_utc("2026-03-21")
    )
    lake.bronze.write_load(
        bronze(spark, upload(), later_upload, upload(patient_id=None, device_id="D3")),
        "first",
    )
    return lake


@pytest.fixture
def built(loaded) -> Lake:
    run_daily(loaded, None, SALT, threshold=1.0)
    return loaded


def test_restart_does_not_sort_by_load(built):
    with never_sorted_by_load(built):
        run_daily(built, None, SALT, threshold=1.0, stages=["gate", "vault"])
        run_daily(built, None, SALT, threshold=1.0)
    assert values(built.events.read(), "device_id") == ["D1", "D2"]


def test_quarantine_release_does_not_sort_by_load(spark, built):
    handover = (1, "D3", "ANNA", parse_utc("2026-01-01"), parse_utc("2026-01-01"))
    merge_handovers(built, make_df(spark, "device_handovers", [handover]), SALT)
    with never_sorted_by_load(built):
        release_repairable(built, SALT)
    assert values(built.events.read(), "device_id") == ["D1", "D2", "D3"]


def test_withdrawal_does_not_sort_by_load(built):
    with never_sorted_by_load(built):
        withdraw_ingest_dates(built, [date(2026, 3, 21)], SALT)
    assert values(built.events.read(), "device_id") == ["D1"]


def test_incremental_run_does_not_sort_by_load(spark, built):
    built.bronze.write_load(bronze(spark, upload(device_id="D4")), "second")
    with never_sorted_by_load(built):
        assert run_increment(built, None, SALT) == ["second"]
    assert values(built.events.read(), "device_id") == ["D1", "D2", "D4"]


def test_erasure_does_not_sort_by_load(spark, built):
    with never_sorted_by_load(built):
        erase_patients(
            built,
            make_df(
                spark, "erasure_requests", [(1, "BEN", True, parse_utc("2026-03-22"))]
            ),
            SALT,
        )
    assert values(built.events.read(), "device_id") == ["D1"]


def test_first_daily_run_does_not_sort_by_load(loaded):
    with never_sorted_by_load(loaded):
        run_daily(loaded, None, SALT, threshold=1.0)
    assert values(loaded.events.read(), "device_id") == ["D1", "D2"]


def test_quality_gate_does_not_sort_by_load(loaded):
    with never_sorted_by_load(loaded):
        run_quality_gate(loaded, loaded.bronze.read_loads(), threshold=1.0)
    assert (loaded.clean.count(), loaded.quarantine.count()) == (2, 1)
