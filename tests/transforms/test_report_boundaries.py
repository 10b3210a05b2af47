"""Boundary tests for report thresholds, with hand-calculated expected results."""

from datetime import date, timedelta
from hashlib import sha256

from somnolake.schema import TELEMETRY_SCHEMA
from somnolake.transforms import adherence, fleet, quality, severity, telemetry
from somnolake.transforms.exports import verify_checksums
from somnolake.transforms.nights import patient_nights
from somnolake.transforms.silver import find_patient_id_variants
from tests.builders import (
    SALT,
    parse_utc,
    bronze,
    make_df,
    make_message,
    make_silver_df,
    upload,
    values,
)

HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2026-03-01."""
    return date(2026, 2, 28) + timedelta(days=number)


def make_night_upload(number: int, minutes: int = 400, **overrides) -> dict:
    return upload(f"{day(number)} 22:00", minutes, **overrides)


def test_adherence_requires_21_nights_of_four_hours_within_30_days(spark):
    uploads = [
        *(make_night_upload(n, 240) for n in range(1, 21)),
        make_night_upload(29, 239),
        make_night_upload(30, 240),
        make_night_upload(31, 239),
        make_night_upload(70),
    ]
    periods_df = adherence.compute_rolling_adherence(
        patient_nights(make_silver_df(spark, *uploads))
    )
    rows = values(
        periods_df,
        "period_end",
        "nights_used",
        "compliant_nights",
        "is_adherent",
        "is_partial",
    )
    assert [row[0] for row in rows] == [*map(day, range(1, 61)), day(70)]
    assert [row[1:] for row in rows[28:31]] == [
        (21, 20, False, True),
        (22, 21, True, False),
        (22, 20, False, False),
    ]


def test_therapy_gap_requires_three_missed_nights_and_is_capped_at_report_date(spark):
    nights_df = patient_nights(
        make_silver_df(
            spark,
            make_night_upload(1),
            make_night_upload(4, 10),
            make_night_upload(8, 20),
            make_night_upload(12),
        )
    )
    gaps_df = adherence.find_therapy_gaps(nights_df, report_date=day(11))
    actual = values(
        gaps_df, "gap_start", "gap_end", "missed_nights", "is_open", "minutes_before"
    )
    assert actual == [(day(5), day(7), 3, False, 10), (day(9), day(11), 3, True, 20)]


def test_21_nights_meet_adherence_in_30_day_month_but_not_31_day_month(spark):
    uploads = [make_night_upload(n) for n in (*range(1, 22), *range(32, 53))]
    uploads += [
        make_night_upload(n, 100 * n, patient_id="BEN", device_id="D2") for n in (1, 2)
    ]
    registry_df = make_df(spark, "patient_registry", [("ANNA", None, None, None, 7)])
    report_df = adherence.build_clinic_report(
        patient_nights(make_silver_df(spark, *uploads)), registry_df, SALT
    )
    assert values(
        report_df,
        "clinic_id",
        "report_month",
        "compliant_nights",
        "adherent_patients",
        "median_minutes",
    ) == [
        (None, day(1), 0, 0, 100),
        (7, day(1), 21, 0, 400),
        (7, day(32), 21, 1, 400),
    ]


def test_leak_spike_exceeds_twice_the_lower_median_of_at_least_five_sessions(spark):
    leak_rates = [4.0, 5.0, 6.0, 7.0, 99.0, float("nan"), 12.0, 12.5, 24.5]
    sessions_df = make_silver_df(
        spark,
        *(
            make_night_upload(n, device_model="M", leak_rate_avg_lpm=rate)
            for n, rate in enumerate(leak_rates)
        ),
    )
    spikes_df = fleet.detect_leak_spikes(
        sessions_df, make_df(spark, "device_models", [("M", "Maker", "cpap", 12.5)])
    )
    assert values(spikes_df, "leak_rate_avg_lpm", "baseline_lpm", "over_limit") == [
        (12.5, 6.0, False),
        (24.5, 7.0, True),
    ]


def test_clock_offset_ignores_delays_over_one_hour_and_is_forward_filled(spark):
    delays_by_day = {2: [HOUR, 2 * HOUR], 3: [HOUR + TICK], 4: [-TICK, TICK]}
    heartbeats = [
        make_message(f"{day(n)} 1{k}:00", delay=delay)
        for n in delays_by_day
        for k, delay in enumerate(delays_by_day[n])
    ]
    corrected_df = telemetry.correct_clock_drift(
        make_df(
            spark,
            TELEMETRY_SCHEMA,
            [make_message(f"{day(1)} 10:00", "rera"), *heartbeats],
        )
    )
    assert values(corrected_df, "offset_micros", by="device_time_utc") == [
        None,
        *[3_600_000_000] * 3,
        -1,
        -1,
    ]
    assert values(corrected_df, "corrected_time_utc")[:2] == [
        parse_utc(f"{day(1)} 10:00"),
        parse_utc(f"{day(2)} 11:00"),
    ]


def test_verify_checksums_assigns_first_matching_status_to_each_file(spark):
    earlier = parse_utc("2026-04-01")
    later = parse_utc("2026-04-02")
    digest = sha256("é\n".encode()).hexdigest()
    manifest_entries = [
        ("ok", "0", 9, earlier),
        ("ok", digest.upper(), None, later),
        ("size_mismatch", None, 2, earlier),
        ("no_checksum", None, 3, earlier),
        ("checksum_mismatch", "0", 3, earlier),
        ("missing_file", digest, 3, earlier),
    ]
    export_files = [
        (name, earlier, "é\n")
        for name in (
            "ok",
            "size_mismatch",
            "no_checksum",
            "checksum_mismatch",
            "unlisted",
        )
    ]
    verified_df = verify_checksums(
        make_df(spark, "export_files", export_files),
        make_df(spark, "export_manifest", manifest_entries),
    )
    assert [
        name == status for name, status in values(verified_df, "file_name", "status")
    ] == [True] * 6


def test_ingest_is_flagged_after_30_hour_gap_or_below_half_baseline_row_count(spark):
    start = parse_utc("2026-03-01 00:00")
    row_counts = {
        start: 4,
        start + 30 * HOUR: 4,
        start + 60 * HOUR + TICK: 2,
        start + 80 * HOUR: 1,
    }
    bronze_df = bronze(
        spark,
        *(
            upload(_ingested_at_utc=ingested_at)
            for ingested_at, row_count in row_counts.items()
            for _ in range(row_count)
        ),
    )
    flags = values(
        quality.detect_ingest_anomalies(bronze_df),
        "is_late",
        "is_thin",
        by="ingest_date",
    )
    assert flags == [(False, False), (False, False), (True, False), (False, True)]


def test_padded_and_lowercase_ids_are_variants_with_or_without_canonical_id(spark):
    patient_ids = ("ANNA", "ANNA", "ANNA", " ANNA", "anna", "anna", "ben")
    bronze_df = bronze(
        spark, *(upload(patient_id=patient_id) for patient_id in patient_ids)
    )
    assert values(
        find_patient_id_variants(bronze_df, SALT), "upload_count", "proper_upload_count"
    ) == [(1, 0), (1, 3), (2, 3)]


def test_lowest_effective_pressure_requires_three_sessions_and_ahi_under_five(spark):
    readings = (
        [(6.9, 1.0)] * 2 + [(7.0, 5.0)] * 3 + [(8.5, 4.75)] * 3 + [(9.0, 1.0)] * 3
    )
    sessions_df = make_silver_df(
        spark,
        *(
            make_night_upload(n, pressure_avg_cmh2o=pressure, ahi=ahi)
            for n, (pressure, ahi) in enumerate(readings)
        ),
    )
    actual = values(
        severity.compute_pressure_response(sessions_df),
        "pressure_cmh2o",
        "is_lowest_effective",
    )
    assert actual == [(6, False), (7, False), (8, True), (9, False)]
