"""Tests for the business rules applied from the bronze layer through to the marts."""

from datetime import date

import pytest

from somnolake.operators.rules import PASSED_COLUMN
from somnolake.operators.skew import HOT_KEY_ROW_THRESHOLD
from somnolake.transforms import marts, quality
from somnolake.transforms.silver import SESSION_COLUMNS, dropped_sessions
from tests.builders import SALT, parse_utc, bronze, make_silver_df, upload, values
from tests.compare import assert_same_rows

NAN = float("nan")

# Each case is (overrides applied to a valid upload, passes the quality gate, reaches silver).
VALIDATION_CASES = [
    ({}, True, True),
    ({"patient_id": ""}, True, True),
    ({"patient_id": None}, False, False),
    ({"session_end_utc": "2026-03-01T17:00:00-05:00"}, False, False),
    ({"session_end_utc": "2026-03-01T04:00:00"}, False, False),
    ({"session_end_utc": "not a time"}, False, False),
    ({"session_start_utc": None}, False, False),
    ({"ahi": -0.01}, False, False),
    ({"ahi": 0.0}, True, True),
    ({"ahi": NAN}, True, True),
    ({"ahi": None}, True, False),
    ({"avg_spo2_pct": 49.9}, True, False),
    ({"avg_spo2_pct": 50.0}, True, True),
    ({"avg_spo2_pct": 100.0}, True, True),
    ({"avg_spo2_pct": 100.1}, True, False),
    ({"avg_spo2_pct": NAN}, True, False),
    ({"avg_spo2_pct": None}, True, True),
    ({"duration_minutes": 0}, False, False),
    ({"duration_minutes": 1}, True, True),
    ({"duration_minutes": 1440}, True, True),
    ({"duration_minutes": 1441}, False, False),
    ({"duration_minutes": None}, True, False),
]


def test_validation_cases_have_expected_quality_gate_and_silver_outcomes(spark):
    uploads = [
        upload(device_id=f"D{i:02}", **overrides)
        for i, (overrides, *_) in enumerate(VALIDATION_CASES)
    ]
    passed_flags = values(
        quality.flag_records(bronze(spark, *uploads)), PASSED_COLUMN, by="device_id"
    )
    silver_device_ids = values(make_silver_df(spark, *uploads), "device_id")
    outcomes = [
        (passed, record["device_id"] in silver_device_ids)
        for passed, record in zip(passed_flags, uploads, strict=True)
    ]
    assert outcomes == [case[1:] for case in VALIDATION_CASES]


@pytest.mark.parametrize(
    ("good", "bad", "passes"), [(0, 0, True), (90, 10, True), (89, 11, False)]
)
def test_quality_gate_fails_only_when_failure_rate_exceeds_ten_percent(
    spark, good, bad, passes
):
    bronze_df = bronze(spark, *[upload()] * good, *[upload(device_id=None)] * bad)
    assert (
        quality.evaluate_quality_gate(quality.flag_records(bronze_df))
        .first()
        .gate_passed
        == passes
    )


def test_dedupe_keeps_latest_by_ingest_time_then_export_time_then_record_id(spark):
    sessions_df = make_silver_df(
        spark,
        upload(device_id="A", record_id="9", source_export_ts_utc="2026-03-09"),
        upload(
            device_id="A",
            record_id="1",
            _ingested_at_utc=parse_utc("2026-03-21"),
            source_export_ts_utc=None,
        ),
        upload(device_id="B", record_id="9", source_export_ts_utc="unreadable"),
        upload(
            device_id="B", record_id="2", session_start_utc="2026-03-01T17:00:00-05:00"
        ),
        upload(device_id="C", record_id=None),
        upload(device_id="C", record_id="3"),
    )
    assert values(sessions_df, "device_id", "record_id") == [
        ("A", "1"),
        ("B", "2"),
        ("C", "3"),
    ]


def test_dedupe_tiebreak_is_independent_of_input_order(spark):
    base_upload = upload(mask_type="full_face")
    tied_uploads = [
        base_upload,
        {**base_upload, "patient_id": "BEN"},
        {**base_upload, "patient_id": "BEN", "mask_type": None},
    ]
    assert_same_rows(
        make_silver_df(spark, *tied_uploads),
        make_silver_df(spark, *reversed(tied_uploads)),
    )


def test_dedupe_breaks_ties_in_column_order(spark):
    first = upload(patient_timezone="America/New_York", leak_rate_avg_lpm=9.0, ahi=8.0)
    second = {
        **first,
        "patient_timezone": "Europe/Berlin",
        "leak_rate_avg_lpm": 1.0,
        "ahi": 2.0,
    }
    assert values(make_silver_df(spark, first, second), "ahi", "leak_rate_avg_lpm") == [
        (2.0, 1.0)
    ]


def test_session_with_invalid_latest_upload_is_dropped_and_reported(spark):
    uploads = [upload(), upload(ahi=None, _ingested_at_utc=parse_utc("2026-03-21"))]
    assert make_silver_df(spark, *uploads).isEmpty()
    assert values(
        dropped_sessions(bronze(spark, *uploads), SALT),
        "missing_ahi",
        "valid_copy_lost",
    ) == [(True, True)]


def test_silver_replaces_patient_id_with_stable_pseudonym(spark):
    sessions_df = make_silver_df(spark, upload(), upload("2026-03-02 22:00"))
    assert tuple(sessions_df.columns) == SESSION_COLUMNS
    assert not {"patient_id", "events"} & set(SESSION_COLUMNS)
    assert [len(key) for key in set(values(sessions_df, "patient_key"))] == [64]


def test_compliance_is_evaluated_per_session_by_utc_date(spark):
    compliance_df = marts.compliance_summary(
        make_silver_df(
            spark, upload("2026-03-01 23:59", 239), upload("2026-03-02 00:00", 240)
        )
    )
    assert values(compliance_df, "session_date", "compliant_night") == [
        (date(2026, 3, 1), 0),
        (date(2026, 3, 2), 1),
    ]


@pytest.mark.parametrize(
    ("earlier_start", "earlier_ahi", "ahi", "mean"),
    [
        ("2026-03-01 22:00:00", 2.0, 4.0, 3.0),
        ("2026-03-01 21:59:59.999", 2.0, 4.0, 4.0),
        ("2026-03-06 22:00:00", 1.0, 1.01, 1.01),
        ("2026-03-06 22:00:00", 2.0, NAN, 2.0),
        ("2026-03-06 22:00:00", float("inf"), NAN, None),
        ("2026-03-06 22:00:00", 1e22, 2.0, 5e21),
        ("2026-03-06 22:00:00", 1.5e308, 1.5e308, 1.5e308),
    ],
)
def test_ahi_trend_uses_exact_six_day_lookback_and_rounds_half_up(
    spark, earlier_start, earlier_ahi, ahi, mean
):
    sessions_df = make_silver_df(
        spark,
        upload(earlier_start, ahi=earlier_ahi),
        upload("2026-03-07 22:00:00.5", ahi=ahi),
    )
    assert (
        values(marts.ahi_trend(sessions_df), "ahi_7night_avg", by="session_date")[-1]
        == mean
    )


def test_extreme_value_in_hot_key_does_not_corrupt_later_rolling_averages(spark):
    hot_key_uploads = [
        upload("2026-03-08 22:00", device_id=f"D{n}", ahi=1.25)
        for n in range(HOT_KEY_ROW_THRESHOLD)
    ]
    trend_df = marts.ahi_trend(
        make_silver_df(
            spark,
            upload(ahi=1e300),
            upload("2026-03-02 21:00", ahi=1e22),
            *hot_key_uploads,
        )
    )
    assert values(trend_df.distinct(), "ahi_7night_avg") == [1.25, 5e299, 1e300]


def test_fleet_health_counts_sessions_with_null_leak_rate(spark):
    sessions_df = make_silver_df(
        spark,
        upload(leak_rate_avg_lpm=None),
        upload("2026-03-02 22:00", leak_rate_avg_lpm=None),
    )
    health_df = marts.fleet_health(sessions_df)
    assert values(health_df, *health_df.columns) == [
        ("D1", parse_utc("2026-03-02 22:00"), 2, None)
    ]
