"""Rolling sums over a trailing range, in time linear in the row count even for hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.operators.skew import (
    HOT_KEY_ROW_THRESHOLD,
    materialize_hot_keys,
    split_by_keys,
)

SLICES_PER_RANGE = 64


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    lookback: int,
    sums: Mapping[str, Column],
    heavy_above: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Add each of ``sums`` per key, over the inclusive integer range from ``order_by - lookback`` to ``order_by``.

    Nulls count as 0. The input is scanned more than once, so materialize it if expensive to compute.
    """
    prepared_df = df.withColumns(
        {
            "_tick": order_by,
            **{name: F.coalesce(value, F.lit(0)) for name, value in sums.items()},
        }
    )
    normal_df, hot_df = split_by_keys(
        prepared_df, materialize_hot_keys(df, keys, heavy_above), keys
    )

    trailing_window = (
        Window.partitionBy(*keys).orderBy("_tick").rangeBetween(-lookback, 0)
    )
    normal_result = normal_df.withColumns(
        {name: F.sum(name).over(trailing_window) for name in sums}
    )
    hot_result = _trailing_sums_by_slice(hot_df, keys, lookback, list(sums))
    return normal_result.unionByName(hot_result).select(*df.columns, *sums)


def _trailing_sums_by_slice(
    df: DataFrame, keys: Sequence[str], lookback: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute trailing sums without subtraction, so a very large value cannot cause precision loss in later sums.

    A window frame consists of a suffix of its first slice, the full slices in between, and a prefix of its last slice.
    Full slices are summed from their totals. Each value is also copied to the slice where it leaves the frame, and is
    summed in reverse order there. The three parts combine in one shuffle, and a task processes one key slice at a time.
    """
    sliced_df = df.withColumn(
        "_slice",
        F.floor(F.col("_tick").cast("long") * SLICES_PER_RANGE / (lookback + 1)),
    )
    slice_totals = sliced_df.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    full_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rangeBetween(1 - SLICES_PER_RANGE, -1)
    )
    full_slice_sums = slice_totals.withColumns(
        {name: F.sum(name).over(full_slices_window) for name in sum_cols}
    )
    expiring_values = sliced_df.select(
        *keys,
        (F.col("_slice") + SLICES_PER_RANGE).alias("_slice"),
        (F.col("_tick") + lookback).alias("_tick"),
        F.struct(*sum_cols).alias("_ending"),
    )
    helper_rows = full_slice_sums.unionByName(expiring_values, allowMissingColumns=True)
    combined_df = sliced_df.withColumn("_is_row", F.lit(True)).unionByName(
        helper_rows, allowMissingColumns=True
    )

    slice_window = Window.partitionBy(*keys, "_slice")
    asc_window = slice_window.orderBy(F.asc_nulls_first("_tick"))
    desc_window = slice_window.orderBy(F.desc("_tick"))
    sums = {
        name: F.sum(name).over(asc_window)
        + F.coalesce(F.sum(F.col("_ending")[name]).over(desc_window), F.lit(0))
        for name in sum_cols
    }
    return (
        combined_df.repartition(*keys, "_slice")
        .withColumns(sums)
        .filter("_is_row")
        .select(df.columns)
    )
