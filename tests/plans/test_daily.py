"""Tests for full and incremental runs of the daily job: quality gates, failure recovery and reruns."""

import pytest

from somnolake.plans.daily import (
    StageFailedError,
    get_row_counts,
    run_daily,
    run_increment,
)
from somnolake.plans.gate import QualityGateError
from somnolake.plans.layers import build_gold
from somnolake.sources.catalog import SchemaMismatchError
from tests.builders import (
    SALT,
    parse_utc,
    make_event,
    write_landing_file,
    make_silver_df,
    upload,
    values,
)
from tests.compare import assert_same_rows
from tests.faults import reopen_with_empty_catalog, stopped_at

MONDAY = parse_utc("2026-03-09 05:00")
TUESDAY = parse_utc("2026-03-10 05:00")
LENIENT_THRESHOLD = 0.5

INVALID_UPLOAD = upload(ahi=-1.0)
FIRST_FILE = [
    upload(
        "2026-02-27 22:00", ahi=2.0, events=[make_event("E1", "2026-02-27T23:00:00Z")]
    ),
    upload("2026-03-02 22:00", ahi=4.0),
    upload("2026-03-02 22:00", device_id="D2"),
    upload("2025-12-24 22:00", device_id="D3", patient_id="BEN"),
    INVALID_UPLOAD,
    INVALID_UPLOAD,
]
SECOND_FILE = [
    upload("2026-02-28 22:00", ahi=30.0),
    upload("2026-03-02 22:00", device_id="D2", patient_id="CARA"),
    upload("2025-12-24 22:00", device_id="D3", patient_id="BEN", ahi=None),
    INVALID_UPLOAD,
]


@pytest.fixture(scope="module")
def undisturbed(new_lake, tmp_path_factory):
    """Build a baseline lake from two full runs. The second has a late, a reassigned and a withdrawn session."""
    lake = new_lake()
    landing = tmp_path_factory.mktemp("landing")
    for uploads, run_time in ((FIRST_FILE, MONDAY), (SECOND_FILE, TUESDAY)):
        write_landing_file(landing, *uploads)
        run_daily(lake, str(landing), SALT, run_time, LENIENT_THRESHOLD)
    return lake


def assert_same_tables(lake, expected_lake) -> None:
    for table, expected in zip(
        lake.daily_tables, expected_lake.daily_tables, strict=True
    ):
        assert_same_rows(
            table.read().drop("_source_file"), expected.read().drop("_source_file")
        )


def test_two_full_runs_populate_all_daily_tables(undisturbed):
    assert list(get_row_counts(undisturbed).values()) == [10, 3, 7, 3, 4, 7, 4, 4, 2]
    vault_rows = values(undisturbed.vault.read(), "patient_id", "_created_at_utc")
    assert vault_rows == [("ANNA", MONDAY), ("BEN", MONDAY), ("CARA", TUESDAY)]
    schemas_with_ids = {
        table.name.split(".")[0] for table in undisturbed.tables_with("patient_id")
    }
    assert schemas_with_ids == {"bronze", "quarantine", "phi_restricted"}


def test_interrupted_run_recovers_from_persisted_state(lake, landing, undisturbed):
    write_landing_file(landing, *FIRST_FILE)
    run_increment(lake, str(landing), SALT, MONDAY, LENIENT_THRESHOLD)
    write_landing_file(landing, *SECOND_FILE)
    with stopped_at(lake.sessions, "replace"):
        run_daily(lake, str(landing), SALT, TUESDAY, LENIENT_THRESHOLD)

    lake = reopen_with_empty_catalog(lake)
    run_daily(lake, str(landing), SALT, TUESDAY, LENIENT_THRESHOLD)
    assert run_increment(lake, str(landing), SALT, TUESDAY) == []
    assert_same_tables(lake, undisturbed)


def test_incremental_run_matches_full_run_after_interruptions(
    lake, landing, undisturbed
):
    write_landing_file(landing, *FIRST_FILE)
    run_daily(lake, str(landing), SALT, MONDAY, LENIENT_THRESHOLD)
    write_landing_file(landing, *SECOND_FILE)
    merge_targets = (lake.ahi_trend, lake.fleet_health, lake.dropped_sessions)
    failure_points = [
        *((table, "replace_keys") for table in merge_targets),
        (lake.finished_loads, "append"),
    ]
    for table, method in failure_points:
        with stopped_at(table, method):
            run_increment(lake, str(landing), SALT, TUESDAY, LENIENT_THRESHOLD)

    assert len(run_increment(lake, str(landing), SALT, TUESDAY, LENIENT_THRESHOLD)) == 1
    assert_same_tables(lake, undisturbed)
    assert values(lake.trend_changes.read(), "change_type") == [
        "delete",
        "insert",
        "update",
        "update",
    ]


def test_large_layout_produces_same_tables(new_lake, landing, undisturbed):
    lake = new_lake("large")
    for job, uploads, run_time in (
        (run_daily, FIRST_FILE, MONDAY),
        (run_increment, SECOND_FILE, TUESDAY),
    ):
        write_landing_file(landing, *uploads)
        job(lake, str(landing), SALT, run_time, LENIENT_THRESHOLD, files_per_batch=1)
    assert_same_tables(lake, undisturbed)


@pytest.mark.parametrize("job", [run_daily, run_increment])
def test_failed_quality_gate_quarantines_invalid_rows_and_skips_downstream_stages(
    lake, landing, job
):
    write_landing_file(landing, *FIRST_FILE)
    for _ in range(2):
        with pytest.raises(
            StageFailedError, match="0.3333, above the threshold of 0.1"
        ) as exc_info:
            job(lake, str(landing), SALT, MONDAY)
    assert exc_info.value.stage == "gate"
    assert isinstance(exc_info.value.__cause__, QualityGateError)
    assert list(get_row_counts(lake).values()) == [6, 2, 0, 0, 0, 0, 0, 0, 0]


@pytest.mark.parametrize("job", [run_daily, run_increment])
def test_empty_salt_is_rejected_before_any_write(lake, landing, job):
    with pytest.raises(ValueError, match="salt"):
        job(lake, str(landing), "")
    assert not lake.bronze.exists()


def test_mart_is_not_overwritten_on_schema_mismatch(spark, lake):
    lake.sessions.replace(make_silver_df(spark, upload()))
    lake.fleet_health.append(spark.range(3))
    with pytest.raises(SchemaMismatchError):
        build_gold(lake)
    assert values(lake.fleet_health.read(), "id") == [0, 1, 2]
