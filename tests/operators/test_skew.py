"""Tests that skew-aware joins and deduplication match the plain operations while spreading hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from somnolake.operators.copies import latest_per_key, find_missing_rows
from somnolake.operators.keys import (
    MAX_BROADCAST_HASHES,
    filter_by_keys,
    possibly_matching,
)
from somnolake.operators.ordered import time_slices
from somnolake.operators.skew import LookupTable, find_hot_keys, with_group_aggregate
from tests.builders import make_df, values
from tests.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have the key ``hot`` and another third have a null key."""
    return spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key", "id"
    )


@pytest.fixture
def labels(spark):
    return make_df(
        spark,
        "key string, label int",
        [("hot", -1), *((str(key), key) for key in range(0, 900, 2))],
    )


@pytest.fixture
def fixed_shuffles(configure):
    """Use 16 shuffle partitions and disable AQE and automatic broadcast joins."""
    configure(
        {
            "adaptive.enabled": False,
            "autoBroadcastJoinThreshold": -1,
            "shuffle.partitions": 16,
        }
    )


def largest_task_share(df) -> float:
    partition_ids = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .to_pylist()
    )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_find_hot_keys_returns_keys_above_threshold(skewed):
    assert values(
        find_hot_keys(skewed.dropna(), ["key"], above=100), "key", "_key_rows"
    ) == [("hot", 3000)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_up_to", [0, 10**6])
def test_lookup_matches_plain_join(skewed, labels, how, broadcast_up_to):
    lookup = LookupTable(labels, "key", broadcast_up_to=broadcast_up_to, heavy_above=20)
    assert lookup.is_small == (broadcast_up_to > 0)
    assert_same_rows(lookup.join(skewed, how), skewed.join(labels, "key", how))


def test_large_lookup_distributes_hot_and_null_keys(skewed, labels, fixed_shuffles):
    assert largest_task_share(skewed.join(labels, "key", "left")) > 1 / 3
    assert (
        largest_task_share(
            LookupTable(labels, "key", broadcast_up_to=0, heavy_above=20).join(skewed)
        )
        < 0.1
    )


def test_group_aggregate_is_added_to_every_row_without_skew(skewed, fixed_shuffles):
    df = skewed.dropna()
    result = with_group_aggregate(df, "key", "id", df, F.count("*").alias("count"))
    assert_same_rows(result, df.join(df.groupBy("key").count(), "key"))
    assert largest_task_share(result) < 0.1


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_by_keys_uses_aqe_skew_join(spark, configure, capsys, how):
    aqe_sizes = dict.fromkeys(
        ["skewJoin.skewedPartitionThresholdInBytes", "advisoryPartitionSizeInBytes"],
        "8k",
    )
    configure(
        {
            "autoBroadcastJoinThreshold": -1,
            **{f"adaptive.{name}": size for name, size in aqe_sizes.items()},
        }
    )
    df = spark.range(50_000).selectExpr("if(id % 10 = 0, id, 0) AS key", "id")
    matched_df = filter_by_keys(
        df, df.filter("id < 25000").select("key").distinct(), how
    )
    assert len(matched_df.collect()) == (47_500 if how == "left_semi" else 2_500)
    matched_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_hash_prefilter_keeps_all_matches_and_is_skipped_above_broadcast_limit(skewed):
    keys_df = skewed.filter("id < 3").select("key")
    assert_same_rows(
        possibly_matching(skewed, keys_df, key_count=3), filter_by_keys(skewed, keys_df)
    )
    assert possibly_matching(skewed, keys_df, MAX_BROADCAST_HASHES + 1) is skewed


def test_time_slice_count_scales_with_shuffle_partitions(spark, configure):
    one_day_df = spark.range(86_400).select(F.timestamp_seconds("id").alias("at"))
    slice_counts = []
    for num_partitions in (8, 2_000, 100_000):
        configure({"shuffle.partitions": num_partitions})
        slice_counts.append(F.max(time_slices(one_day_df, "at")) + 1)
    assert tuple(one_day_df.agg(*slice_counts).first()) == (24, 240, 1440)


def test_latest_per_key_ranks_nulls_last(spark):
    df = make_df(
        spark,
        "key string, a int, b int",
        [("x", None, 9), ("x", 1, None), ("x", 1, 2), (None, None, None)],
    )
    assert values(latest_per_key(df, ["key"], ["a", "b"]), "key", "a", "b") == [
        (None, None, None),
        ("x", 1, 2),
    ]


def test_find_missing_rows_counts_duplicates_like_except_all(spark):
    nan = float("nan")
    source_df = make_df(
        spark,
        "a string, b double",
        [(None, None)] * 25 + [("x", nan)] * 3 + [("y", 1.0)],
    )
    target_df = make_df(
        spark,
        "a string, b double",
        [(None, None)] * 4 + [("x", nan)] * 3 + [("z", 1.0)],
    )
    assert_same_rows(
        find_missing_rows(source_df, target_df, chunk=10),
        source_df.exceptAll(target_df),
    )
