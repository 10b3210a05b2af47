"""Boundary and edge-case tests for the column functions."""

from datetime import date, datetime
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from somnolake.functions.clinical import is_adherent, severity_band
from somnolake.functions.json_text import extract_unknown_fields, is_complete_object
from somnolake.functions.pseudonyms import salted_hash
from somnolake.functions.times import (
    parse_timestamp,
    utc_date,
    to_local_timestamp,
    zone_or_utc,
)
from tests.builders import SALT, parse_utc, make_df, values


@pytest.fixture
def check(spark):
    def assert_outputs(input_type: str, expression, expected: dict) -> None:
        cases_df = make_df(spark, f"n int, x {input_type}", list(enumerate(expected)))
        assert (
            dict(
                zip(
                    expected,
                    values(cases_df.withColumn("y", expression), "y", by="n"),
                    strict=True,
                )
            )
            == expected
        )

    return assert_outputs


def test_parse_timestamp_accepts_supported_formats(check):
    equivalent_inputs = [
        "2026-03-01T22:00:00",
        "2026-03-01 22:00:00",
        " 2026-03-01T22:00:00Z ",
        "2026-03-01T22:00:00.000+00:00",
        "2026-03-01T17:00:00-05:00",
        "2026-03-02T03:45:00+0545",
    ]
    edge_cases = {
        "2026-03-01": parse_utc("2026-03-01 00:00"),
        "1969-12-31T23:59:59.999999999Z": parse_utc("1969-12-31 23:59:59.999999"),
        # In the test session's time zone, the first of these falls in a DST gap and the second in a DST overlap.
        "2026-03-08 02:30:00": parse_utc("2026-03-08 02:30"),
        "2025-11-02 01:30:00": parse_utc("2025-11-02 01:30"),
    }
    check(
        "string",
        parse_timestamp("x"),
        dict.fromkeys(equivalent_inputs, parse_utc("2026-03-01 22:00")) | edge_cases,
    )


def test_parse_timestamp_returns_null_for_invalid_input(check):
    unparseable = [
        None,
        "",
        "now",
        "epoch",
        "22:41",
        "03/01/2026 22:00",
        "2026-02-30",
        "2026-03-01T25:00:00",
    ]
    invalid_zones = [
        "2026-03-01T22:00:00 EST",
        "2026-03-01T22:00:00+25:00",
        "2026-03-01T22:00:00Z+00:00",
    ]
    check("string", parse_timestamp("x"), dict.fromkeys(unparseable + invalid_zones))


def test_utc_date_and_local_timestamp_ignore_session_time_zone(check):
    utc_dates = {
        parse_utc("2026-03-02 00:00"): date(2026, 3, 2),
        parse_utc("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    check("timestamp", utc_date("x"), utc_dates)
    local_times = {
        parse_utc("2026-03-08 06:59"): datetime(2026, 3, 8, 1, 59),
        parse_utc("2026-03-08 07:00"): datetime(2026, 3, 8, 3),
    }
    check("timestamp", to_local_timestamp("x", F.lit("America/New_York")), local_times)


def test_zone_or_utc_accepts_only_exact_region_names(check):
    invalid_zones = [
        None,
        "",
        "EST",
        "+02:00",
        "europe/berlin",
        " Europe/Berlin",
        "Mars/Base",
        "SystemV/EST5",
    ]
    check(
        "string",
        zone_or_utc("x"),
        {"Europe/Berlin": "Europe/Berlin", **dict.fromkeys(invalid_zones, "UTC")},
    )


def test_severity_band_lower_bounds_are_inclusive(check):
    bands = {
        0.0: "normal",
        4.99: "normal",
        5.0: "mild",
        14.99: "mild",
        15.0: "moderate",
        30.0: "severe",
    }
    check(
        "double",
        severity_band(F.col("x")),
        bands | dict.fromkeys([None, float("nan"), float("inf"), float("-inf")]),
    )


def test_21_nights_is_adherent_over_30_days_but_not_31(check):
    check("int", is_adherent(F.lit(21), F.col("x")), {28: True, 30: True, 31: False})


def test_salted_hash_uses_exact_id_and_requires_salt(check):
    expected_hashes = {
        text: sha256((text + SALT).encode()).hexdigest()
        for text in ["ANNA", "anna", " ANNA", "", "ZOË"]
    }
    check("string", salted_hash("x", SALT), expected_hashes | {None: None})
    with pytest.raises(ValueError, match="salt"):
        salted_hash("x", "")


def test_is_complete_object_requires_exactly_one_json_object(check):
    # Synthetic test inputs that are deliberately malformed or not a single JSON object.
    invalid_lines = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}}',
        '{"a": 1}, "b": 2',
        "[{}]",
        "null",
        "7",
        "",
    ]
    valid_lines = ["{}", ' {"a": {"b": "}"}}\r']
    check(
        "string",
        is_complete_object(F.col("x")),
        dict.fromkeys(invalid_lines, False) | dict.fromkeys(valid_lines, True),
    )


def test_extract_unknown_fields_preserves_values_and_types(check):
    expected = {
        '{"a": 1}': None,
        '{"a": 1, "A": null, "b": [1, "2"]}': '{"A":null,"b":[1,"2"]}',
    }
    check("string", extract_unknown_fields(F.col("x"), ["a"]), expected)
