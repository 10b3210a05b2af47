"""Test the bucketed window operators against per-key Python reference implementations."""

from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from somnolake.functions.times import HOUR, time_bucket
from somnolake.operators.medians import aggregate_with_median
from somnolake.operators.ordered import (
    max_agg,
    merge_intervals,
    with_running_aggregates,
    build_scd2_history,
    sum_agg,
    with_preceding,
)
from somnolake.operators.trailing import with_trailing_sums
from tests.builders import parse_utc, make_df, values

STEP = timedelta(minutes=10)
SCHEMA = "key int, at timestamp, value bigint"

randoms = st.randoms(use_true_random=True)


def generate_time_series(rng, choices) -> dict[int, list[tuple]]:
    """Generate time-ordered rows per key, ranging from a single row to a row at nearly every time step."""
    return {
        key: [
            (key, parse_utc("1969-12-31 20:00") + step * STEP, rng.choice(choices))
            for step in sorted(rng.sample(range(60), key))
        ]
        for key in range(1, 60, 3)
    }


def table(spark, rows_by_key):
    return make_df(
        spark, SCHEMA, [row for rows in rows_by_key.values() for row in rows]
    )


@given(randoms)
def test_running_aggregates_carry_across_buckets(spark, rng):
    rows_by_key = generate_time_series(rng, [None, None, -3, 1, 8])
    expected = []
    for rows in rows_by_key.values():
        series = [value for _, _, value in rows]
        maxima = [
            max((v for v in series[: index + 1] if v is not None), default=None)
            for index in range(len(rows))
        ]
        sums = accumulate(value or 0 for value in series)
        expected += [
            (*row[:2], *agg_values)
            for row, *agg_values in zip(rows, sums, maxima, strict=True)
        ]

    aggregates = {"sum": sum_agg(F.col("value")), "peak": max_agg(F.col("value"))}
    result = with_running_aggregates(
        table(spark, rows_by_key), ["key"], ["at"], aggregates, time_bucket("at", HOUR)
    )
    assert values(result, "key", "at", "sum", "peak") == expected


@given(randoms, st.sampled_from([1, 2, 9]))
def test_preceding_values_include_earlier_buckets(spark, rng, lookback):
    rows_by_key = generate_time_series(rng, range(100))
    expected = [
        (key, ts, [row[2] for row in rows[max(index - lookback, 0) : index]])
        for rows in rows_by_key.values()
        for index, (key, ts, _) in enumerate(rows)
    ]
    result = with_preceding(table(spark, rows_by_key), ["key"], "at", "value", lookback)
    assert values(result, "key", "at", "preceding") == expected


@given(randoms)
def test_scd2_history_merges_runs_across_buckets_with_null_safe_equality(spark, rng):
    rows_by_key = generate_time_series(rng, [None, 1, 1, 1, 1, 2])
    expected = []
    for key, rows in rows_by_key.items():
        groups = [list(group) for _, group in groupby(rows, lambda row: row[2])]
        ends = [group[0][1] for group in groups[1:]] + [None]
        expected += [
            (key, group[0][1], end, group[0][2], len(group))
            for group, end in zip(groups, ends, strict=True)
        ]

    result = build_scd2_history(table(spark, rows_by_key), ["key"], "at", "value")
    assert (
        values(result, "key", "valid_from_utc", "valid_to_utc", "value", "row_count")
        == expected
    )


@given(randoms)
def test_merges_overlapping_contained_and_nearby_intervals(spark, rng):
    rows_by_key = generate_time_series(rng, [0, 1, 1, 12])
    expected = []
    for key, start, steps in (row for rows in rows_by_key.values() for row in rows):
        end = start + steps * STEP
        if expected and expected[-1][0] == key and start - expected[-1][2] <= 3 * STEP:
            _, merged_start, merged_end, size = expected.pop()
            expected.append((key, merged_start, max(merged_end, end), size + 1))
        else:
            expected.append((key, start, end, 1))

    intervals = table(spark, rows_by_key).withColumn(
        "end", F.timestamp_seconds(F.unix_seconds("at") + F.col("value") * 600)
    )
    result = merge_intervals(
        intervals, ["key"], "at", "end", 3 * STEP, {"size": sum_agg(F.lit(1))}
    )
    assert values(result, "key", "at", "end", "size") == expected


@given(randoms)
def test_trailing_sums_match_reference_for_regular_and_skewed_keys(spark, rng):
    keys = [key for key in range(30) for _ in range(key)]
    rows = [
        (key, rng.randrange(-300, 300, 10), rng.choice([None, 1, 7])) for key in keys
    ]
    expected = sorted(
        (
            key,
            tick,
            sum(
                value or 0
                for k, t, value in rows
                if k == key and tick - 100 <= t <= tick
            ),
        )
        for key, tick, _ in rows
    )
    df = make_df(spark, "key int, tick bigint, value bigint", rows)
    result = with_trailing_sums(
        df, ["key"], F.col("tick"), 100, {"sum": F.col("value")}, heavy_above=15
    )
    assert values(result, "key", "tick", "sum") == expected


@pytest.mark.parametrize("reach", [0, 5, 63, 64, 200])
def test_trailing_window_bounds_are_exact_for_dense_skewed_key(spark, reach):
    ticks = range(-250, 250)
    expected = [
        (tick, sum(t * t for t in ticks if tick - reach <= t <= tick)) for tick in ticks
    ]
    df = make_df(spark, "key int, tick int", [(1, tick) for tick in ticks])
    squares = {"sum": F.col("tick") * F.col("tick")}
    assert (
        values(
            with_trailing_sums(df, ["key"], F.col("tick"), reach, squares, 15),
            "tick",
            "sum",
        )
        == expected
    )


@given(randoms)
def test_medians_match_reference_for_regular_and_skewed_keys(spark, rng):
    choices = [None, -1e12, -2.5, 0.0, 1.0, 1.0, 1.0001, 1.0002, 3e9]
    groups = {
        key: [rng.choice(choices) for _ in range(key)] for key in range(1, 30)
    } | {0: [None]}
    expected = []
    for key, group in sorted(groups.items()):
        non_null = sorted(value for value in group if value is not None)
        expected.append(
            (key, len(group), non_null[(len(non_null) - 1) // 2] if non_null else None)
        )

    df = make_df(
        spark,
        "key int, value double",
        [(key, value) for key, group in groups.items() for value in group],
    )
    result = aggregate_with_median(
        df, ["key"], "value", F.count("*").alias("rows"), heavy_above=10
    )
    assert values(result, "key", "rows", "median") == expected
