"""Tests that changes made by one job persist through later jobs on the same lake."""

from datetime import date
from random import Random

import pytest

from somnolake.plans.amendments import apply_amendments
from somnolake.plans.daily import get_row_counts, run_daily, run_increment
from somnolake.plans.handovers import merge_handovers
from somnolake.plans.identity import (
    UnknownPseudonymsError,
    erase_patients,
    reidentify,
    rotate_pseudonyms,
)
from somnolake.plans.incremental import merge_uploads
from somnolake.plans.repairs import release_repairable, withdraw_ingest_dates
from somnolake.plans.retention import purge_expired
from somnolake.streaming.replay import replay
from somnolake.streaming.uploads import start_replay_dedupe
from somnolake.transforms import marts
from somnolake.transforms.quality import get_clean_records
from somnolake.transforms.silver import build_sessions
from tests.builders import (
    SALT,
    parse_utc,
    bronze,
    make_df,
    write_landing_file,
    make_silver_df,
    upload,
    values,
)
from tests.compare import assert_same_rows
from tests.faults import reopen_with_empty_catalog, stopped_at
from tests.plans.test_privacy import NEW_SALT, hash_patient_id, read_all_parquet_text

CLOCK = parse_utc("2026-04-01 05:00")
ACCEPT_ALL_THRESHOLD = 1.0


@pytest.fixture
def build(spark, lake):
    """Return a function that writes uploads to bronze and runs the daily job."""

    def load_and_run(*uploads: dict) -> None:
        lake.bronze.write_load(bronze(spark, *uploads), "first")
        run_daily(lake, None, SALT, CLOCK, ACCEPT_ALL_THRESHOLD)

    return load_and_run


def assert_marts_match_silver(lake) -> None:
    sessions_df = lake.sessions.read()
    assert_same_rows(lake.compliance.read(), marts.compliance_summary(sessions_df))
    assert_same_rows(lake.ahi_trend.read(), marts.ahi_trend(sessions_df))
    assert_same_rows(lake.fleet_health.read(), marts.fleet_health(sessions_df))


def test_interleaved_full_incremental_and_merge_runs_match_rebuild(spark, lake):
    tied_upload = upload(device_id="D2")
    late_ingest = {"_ingested_at_utc": parse_utc("2026-03-25")}
    rng = Random(2)
    batches = [
        [upload(), {**tied_upload, "patient_id": "BEN"}],
        [
            {**tied_upload, "patient_id": "CARA"},
            upload("2026-02-27 22:00", leak_rate_avg_lpm=float("nan")),
        ],
        [
            upload("2026-02-27 22:00", ahi=None, **late_ingest),
            upload(device_id="D3", ahi=None, **late_ingest),
        ],
    ]
    jobs = {
        "daily": lambda _: run_daily(lake, None, SALT, CLOCK, ACCEPT_ALL_THRESHOLD),
        "increment": lambda _: run_increment(lake, None, SALT, CLOCK),
        "merge": lambda batch_df: merge_uploads(lake, batch_df, SALT),
    }
    steps = [
        (
            [upload(ahi=None, **late_ingest), tied_upload, upload(device_id="D3")],
            "daily",
        )
    ]
    steps += zip(
        rng.sample(batches, 3), rng.sample(["increment", "merge", "increment"], 3)
    )
    lake.bronze.write_load(bronze(spark, upload(ahi=-1.0)), "only rejects")
    for load_id, (uploads, job_name) in enumerate(steps):
        lake.bronze.write_load(bronze(spark, *uploads), str(load_id))
        jobs[job_name](bronze(spark, *uploads))
        assert_same_rows(
            lake.sessions.read(),
            build_sessions(get_clean_records(lake.bronze.read()), SALT),
        )
    assert_marts_match_silver(lake)


def test_fleet_mart_refresh_does_not_read_unaffected_months(spark, lake, build):
    nan_leak = {"device_id": "D2", "leak_rate_avg_lpm": float("nan")}
    existing = [
        upload("2025-06-01 22:00", leak_rate_avg_lpm=2.0),
        upload("2025-06-01 22:00", **nan_leak),
        upload(device_id="D3"),
    ]
    incoming = [
        upload(),
        upload(device_id="D2"),
        upload(device_id="D3", ahi=None, _ingested_at_utc=CLOCK),
    ]
    build(*existing)
    for row in (
        lake.sessions.read(["2025-06-01"])
        .selectExpr("_metadata.file_path")
        .distinct()
        .collect()
    ):
        with open(row.file_path.removeprefix("file:"), "w") as corrupt_file:
            corrupt_file.write("deliberately damaged for the test")
    merge_uploads(lake, bronze(spark, *incoming), SALT)
    assert_same_rows(
        lake.fleet_health.read(),
        marts.fleet_health(make_silver_df(spark, *existing, *incoming)),
    )


def test_rotation_and_erasure_cover_patients_loaded_outside_daily_job(
    spark, lake, build
):
    build(upload())
    merge_uploads(lake, bronze(spark, upload(patient_id="BEN", device_id="D2")), SALT)
    merge_handovers(
        lake,
        make_df(spark, "device_handovers", [(1, "D3", "CARA", CLOCK, CLOCK)]),
        SALT,
    )
    replay(
        [bronze(spark, upload(patient_id="DORA"))],
        lambda stream: start_replay_dedupe(lake, stream, SALT),
    )
    requests_df = make_df(
        spark,
        "reidentify_requests",
        [(1, hash_patient_id("BEN").upper(), "someone", "phi_admin", "recall", CLOCK)],
    )
    reidentify(lake, requests_df)

    rotate_pseudonyms(lake, NEW_SALT)
    assert values(reidentify(lake, requests_df), "outcome", "patient_id") == [
        ("resolved", "BEN")
    ]
    erased_ids = ("BEN", "CARA", "DORA")
    erase_patients(
        lake,
        make_df(
            spark,
            "erasure_requests",
            [(1, patient_id, True, CLOCK) for patient_id in erased_ids],
        ),
        NEW_SALT,
    )
    merge_handovers(
        lake,
        make_df(spark, "device_handovers", [(2, "D4", "CARA", CLOCK, CLOCK)]),
        NEW_SALT,
    )

    stored_text = read_all_parquet_text(lake.root)
    removed_keys = [
        hash_patient_id("ANNA"),
        *(
            hash_patient_id(patient_id, salt)
            for patient_id in erased_ids
            for salt in (SALT, NEW_SALT)
        ),
    ]
    assert not any(patient_id in stored_text for patient_id in erased_ids) and not any(
        key in stored_text.lower() for key in removed_keys
    )
    assert (
        hash_patient_id("ANNA", NEW_SALT) in stored_text
        and lake.access_audit.count() == 1
    )

    lake.sessions.append(make_silver_df(spark, upload(patient_id="STRAY")))
    with pytest.raises(UnknownPseudonymsError):
        rotate_pseudonyms(lake, SALT)


def test_voids_corrections_and_erasures_persist_after_reingestion(
    spark, lake, landing, build
):
    uploads = [
        upload(),
        upload(device_id="D2"),
        upload(device_id="D3", patient_id="BEN"),
    ]
    build(*uploads)
    start = parse_utc("2026-03-01 22:00")
    amendments = [
        (1, "D1", start, "void", None, None, CLOCK),
        (2, "D2", start, "correct", 9.0, 100, CLOCK),
    ]
    amendments.append((3, "D4", start, "correct", 1.0, None, CLOCK))
    erase_patients(
        lake, make_df(spark, "erasure_requests", [(1, "BEN", True, CLOCK)]), SALT
    )
    apply_amendments(lake, make_df(spark, "session_amendments", amendments))
    assert values(lake.compliance.read(), "device_id", "ahi", "compliant_night") == [
        ("D2", 9.0, 0)
    ]

    write_landing_file(
        landing, *uploads, upload(device_id="D4"), upload(patient_id="BEN", ahi=-1.0)
    )
    for job in (run_increment, run_daily):
        job(lake, str(landing), SALT, CLOCK)
        assert values(lake.sessions.read(), "device_id", "ahi") == [
            ("D2", 9.0),
            ("D4", 1.0),
        ]
        assert values(lake.events.read(), "device_id") == ["D2", "D2", "D4"]
        assert_marts_match_silver(lake)
    assert values(lake.withheld_audit.read(), "withheld_rows") == [
        2
    ] and "BEN" not in read_all_parquet_text(lake.root)


def test_withdrawal_restores_superseded_uploads_and_persists_after_full_run(
    lake, build
):
    bad_ingest = {"_ingested_at_utc": parse_utc("2026-03-25 05:00")}
    build(
        upload(ahi=1.0),
        upload(ahi=2.0, **bad_ingest),
        upload(device_id="D2", **bad_ingest),
        upload(ahi=-1.0, **bad_ingest),
    )
    with stopped_at(lake.sessions, "replace_keys"):
        withdraw_ingest_dates(lake, [date(2026, 3, 25)], SALT)
    withdraw_ingest_dates(lake, [date(2026, 3, 25)], SALT)
    assert values(lake.sessions.read(), "device_id", "ahi") == [("D1", 1.0)]
    assert_marts_match_silver(lake)

    counts = get_row_counts(lake)
    run_daily(lake, None, SALT, CLOCK)
    assert (
        list(counts.values()) == [4, 1, 1, 1, 1, 1, 1, 1, 1]
        and get_row_counts(lake) == counts
    )


def test_released_record_is_audited_once_and_not_quarantined_again(spark, lake, build):
    orphan = upload(patient_id=None, device_id="D2")
    build(
        upload(),
        orphan,
        orphan,
        upload(patient_id=None, device_id="D3"),
        {**orphan, "ahi": -1.0},
    )
    merge_handovers(
        lake,
        make_df(
            spark,
            "device_handovers",
            [(1, "D2", "BEN", parse_utc("2026-03-01 22:00"), CLOCK)],
        ),
        SALT,
    )
    with stopped_at(lake.quarantine, "replace_partitions"):
        release_repairable(lake, SALT)
    for job in (
        lambda: release_repairable(lake, SALT),
        lambda: run_daily(lake, None, SALT, CLOCK, ACCEPT_ALL_THRESHOLD),
    ):
        job()
        assert list(get_row_counts(lake).values()) == [5, 2, 3, 2, 2, 3, 2, 2, 2]
    assert (
        values(lake.release_audit.read(), "patient_key") == [hash_patient_id("BEN")] * 2
    )
    assert "BEN" not in read_all_parquet_text(
        lake.release_audit.location
    ) + read_all_parquet_text(lake.bronze.location)


def test_release_interrupted_before_event_write_recovers_without_duplicates(
    spark, lake, build
):
    orphan = upload(patient_id=None, device_id="D2")
    build(upload(), orphan, orphan, {**orphan, "patient_id": "BEN"})
    merge_handovers(
        lake,
        make_df(
            spark,
            "device_handovers",
            [(1, "D2", "BEN", parse_utc("2026-03-01 22:00"), CLOCK)],
        ),
        SALT,
    )
    with stopped_at(lake.events, "append"):
        release_repairable(lake, SALT)
    release_repairable(lake, SALT)
    assert list(get_row_counts(lake).values()) == [4, 0, 4, 2, 2, 4, 2, 2, 2]


def test_interrupted_purge_removes_all_expired_data_on_rerun(lake, build):
    expired_fields = {"start": "2020-03-31 23:59", "record_id": "EXPIRED"}
    expired_uploads = [
        upload(**expired_fields, ahi=ahi, device_id=f"D{n}")
        for n, ahi in enumerate((50.0, None, -1.0), start=1)
    ]
    build(
        *expired_uploads,
        upload(**expired_fields, patient_id="BEN", device_id="D9"),
        upload("2020-04-01 00:00", ahi=2.0),
    )
    with pytest.raises(ValueError, match="at least 6 years"):
        purge_expired(lake, CLOCK.date(), years=5)
    with stopped_at(lake.clean, "delete_where"):
        purge_expired(lake, CLOCK.date())

    lake = reopen_with_empty_catalog(lake)
    purge_expired(lake, CLOCK.date())
    assert list(get_row_counts(lake).values()) == [1, 0, 1, 1, 1, 1, 1, 1, 1]
    assert values(lake.ahi_trend.read(), "ahi_7night_avg") == [2.0]
    assert not any(
        identifier in read_all_parquet_text(lake.root)
        for identifier in ("EXPIRED", "BEN", hash_patient_id("BEN"), "D9")
    )
