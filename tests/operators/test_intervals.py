"""Test the interval operators against brute-force pairwise comparison."""

from datetime import timedelta
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from somnolake.functions.times import to_micros
from somnolake.operators.intervals import as_of, find_covered_points, compute_overlaps
from tests.builders import parse_utc, make_df, values

STEP = timedelta(minutes=20)
GRID = [parse_utc("1969-12-31 18:00") + step * STEP for step in range(40)]
KEYS = range(1, 30, 2)

randoms = st.randoms(use_true_random=True)


def holds(start, end, ts) -> bool:
    return start is not None and start <= ts and (end is None or ts < end)


@given(randoms)
def test_as_of_matches_active_interval_and_preserves_all_points(spark, rng):
    history = [
        (key, start, end, rng.randrange(1000))
        for key in KEYS
        for start, end in pairwise([*sorted(rng.sample(GRID, key)), None])
        if rng.random() < 0.7
    ]
    points = [
        (point_id, rng.choice([*KEYS, 0, None]), rng.choice(GRID))
        for point_id in range(400)
    ]
    expected = [
        (
            point_id,
            next(
                (
                    label
                    for k, start, end, label in history
                    if k == key and holds(start, end, ts)
                ),
                None,
            ),
        )
        for point_id, key, ts in points
    ]
    result = as_of(
        make_df(spark, "number int, key int, at timestamp", points),
        make_df(
            spark,
            "key int, valid_from_utc timestamp, valid_to_utc timestamp, label int",
            history,
        ),
        ["key"],
        "at",
        listed_up_to=8,
    )
    assert values(result, "number", "in_force.label") == expected


@given(randoms)
def test_covered_points_match_reference_for_regular_and_skewed_keys(spark, rng):
    def sample_timestamp():
        return rng.choice(GRID) + timedelta(microseconds=rng.choice([-1, 0, 0, 1]))

    def sample_bound():
        return sample_timestamp() if rng.random() < 0.9 else None

    intervals = [
        (
            key,
            rng.choice([None, "a", "b"]),
            sample_bound(),
            sample_bound(),
            rng.randrange(1000),
        )
        for key in KEYS
        for _ in range(key)
    ]
    points = [
        (point_id, rng.choice(KEYS), rng.choice([None, "a", "c"]), sample_timestamp())
        for point_id in range(600)
    ]
    expected = []
    for point_id, key, channel, ts in points:
        candidates = [
            interval[2:]
            for interval in intervals
            if interval[:2] in ((key, None), (key, channel))
        ]
        ranks = [rank for start, end, rank in candidates if holds(start, end, ts)]
        expected += [(point_id, max(ranks))] if ranks else []

    result = find_covered_points(
        make_df(spark, "number int, key int, channel string, at timestamp", points),
        make_df(
            spark,
            "key int, channel string, valid_from_utc timestamp, valid_to_utc timestamp, rank int",
            intervals,
        ),
        "key",
        "channel",
        "at",
        F.col("rank"),
        listed_up_to=6,
    )
    assert values(result, "number", "best") == expected


@given(randoms)
def test_overlaps_match_reference_for_regular_and_skewed_keys(spark, rng):
    lengths = {
        (key, rng.choice("abc"), rng.choice(GRID)): rng.randint(1, 9)
        for key in KEYS
        for _ in range(key)
    }
    steps_by_interval = {
        interval: {interval[2] + step * STEP for step in range(length)}
        for interval, length in lengths.items()
    }
    expected = []
    for (key, channel, start), steps in sorted(steps_by_interval.items()):
        overlaps = [
            steps & other_steps
            for (k, c, _), other_steps in steps_by_interval.items()
            if k == key and c != channel and steps & other_steps
        ]
        expected.append(
            (
                key,
                channel,
                start,
                len(overlaps),
                len(set().union(*overlaps)) * to_micros(STEP),
            )
        )

    rows = [
        (*interval, interval[2] + length * STEP) for interval, length in lengths.items()
    ]
    intervals = make_df(
        spark, "key int, channel string, start timestamp, end timestamp", rows
    )
    result = compute_overlaps(
        intervals, "key", "channel", "start", "end", heavy_above=12
    )
    assert (
        values(result, "key", "channel", "start", "overlap_count", "shared_micros")
        == expected
    )
