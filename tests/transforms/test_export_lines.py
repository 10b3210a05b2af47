"""Tests for parsing and validating export lines, using Python's JSON parser as the reference.

The input lines are synthetic and deliberately corrupted.
"""

import json
import math
from random import Random

import pytest

from somnolake.schema import (
    EXPORT_SCHEMA,
    INTEGER,
    NUMBER,
    REQUIRED_EXPORT_FIELDS,
    TEXT,
)
from somnolake.transforms.exports import find_invalid_lines, parse_fields
from tests.builders import make_event, make_df, line, upload, values

EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "0",
        "-0",
        "7",
        "7.0",
        "7.5",
        "1e2",
        "2147483647",
        "2147483648",
        "1" + "0" * 40,
    ),
    *(
        '""',
        '" "',
        '"7"',
        '"Infinity"',
        '"\\u00e9\\n\\"\\u0000"',
        "[]",
        "[null]",
        "{}",
        '{"a":1,"a":[2]}',
    ),
]
VALID_LINE = line(upload(events=[make_event("E1", "2026-03-01T23:00:00Z")]))


@pytest.fixture(scope="module")
def lines() -> list[str]:
    rng = Random(6)
    fields = json.loads(VALID_LINE)
    edge_case_lines = [
        json.dumps(fields | {name: "?"}).replace('"?"', value)
        for name in fields
        for value in EDGE_CASE_VALUES
    ]
    missing_field_lines = [
        json.dumps({name: fields[name] for name in fields if name != omitted})
        for omitted in fields
    ]
    truncated_lines = [VALID_LINE[:length] for length in range(1, len(VALID_LINE))]
    mutations = (
        (rng.randrange(len(VALID_LINE)), rng.choice('{}[]",:\\x1 \t'))
        for _ in range(2000)
    )
    fuzzed_lines = [
        VALID_LINE[:offset] + char + VALID_LINE[offset + rng.randrange(2) :]
        for offset, char in mutations
    ]
    return edge_case_lines + missing_field_lines + truncated_lines + fuzzed_lines


@pytest.fixture(scope="module")
def numbered(spark, lines):
    return make_df(
        spark,
        "file_name string, line_no int, line string",
        [("f", *entry) for entry in enumerate(lines)],
    )


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def matches_type(value, data_type) -> bool:
    if data_type == INTEGER:
        return type(value) is int and -(2**31) <= value < 2**31
    return type(value) in {TEXT: [str], NUMBER: [int, float]}.get(data_type, [list])


def get_expected_fault(text: str) -> str | None:
    if (record := parse_json_object(text)) is None:
        return "unparseable"
    if any(
        record.get(field.name) is not None
        and not matches_type(record[field.name], field.dataType)
        for field in EXPORT_SCHEMA
    ):
        return "mistyped"
    return (
        "missing_required"
        if any(record.get(name) is None for name in REQUIRED_EXPORT_FIELDS)
        else None
    )


def test_fault_classification_matches_reference_parser(lines, numbered):
    faults_by_line = dict(values(find_invalid_lines(numbered), "line_no", "fault"))
    assert [
        (text, faults_by_line.get(n))
        for n, text in enumerate(lines)
        if faults_by_line.get(n) != get_expected_fault(text)
    ] == []


def test_invalid_field_parses_as_null_without_affecting_other_fields(lines, numbered):
    mismatches = []
    for row in parse_fields(numbered).collect():
        record = parse_json_object(row.line) or {}
        for field in EXPORT_SCHEMA:
            expected = record.get(field.name)
            actual = row[field.name]
            if isinstance(expected, list) and field.name == "events":
                expected = len(expected)
                actual = actual if actual is None else len(actual)
            elif field.dataType == TEXT:
                actual = (
                    actual
                    if expected is None or isinstance(expected, str)
                    else json.loads(actual)
                )
            else:
                expected = (
                    float(expected) if matches_type(expected, field.dataType) else None
                )
            mismatches += [(field.name, expected, actual)] if actual != expected else []
    assert mismatches == []


def test_unquoted_nan_parses_as_valid_number(spark):
    df = make_df(
        spark,
        "file_name string, line_no int, line string",
        [("f", 1, line(upload(ahi=float("nan"))))],
    )
    assert math.isnan(parse_fields(df).first().ahi)
    assert find_invalid_lines(df).isEmpty()
