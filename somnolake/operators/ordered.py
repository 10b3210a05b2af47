"""Skew-resistant window operations over each key's ordered rows.

A window partitioned only by key sends a hot key, such as a placeholder id with a third of all rows, to one task.
These operators split each key's ordered rows into *slices*, usually time buckets, and process them in parallel.
Only the few boundary rows of each slice then share one window per key, to propagate state across slices.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.times import HOUR, to_micros, micros_between, time_bucket

# Six months of evenings contain several hundred peak hours, enough slices to balance this many tasks.
MAX_TASKS_FOR_HOURLY_SLICES = 200
MIN_SLICE_WIDTH = timedelta(minutes=1)


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` that supports partial aggregation, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_agg(value: Column) -> MergeableAggregate:
    """Return a mergeable sum that treats nulls as 0."""
    return MergeableAggregate(F.coalesce(value, F.lit(0)), F.sum, add)


def min_agg(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum that ignores nulls."""
    return MergeableAggregate(value, F.min, F.least)


def max_agg(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum that ignores nulls."""
    return MergeableAggregate(value, F.max, F.greatest)


def time_slices(df: DataFrame, time_col: str) -> Column:
    """Bucket ``time_col`` into hourly slices, or shorter ones if the session has many shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return time_bucket(
        time_col,
        max(
            HOUR / math.ceil(num_partitions / MAX_TASKS_FOR_HOURLY_SLICES),
            MIN_SLICE_WIDTH,
        ),
    )


def _repartition_by_slice(
    df: DataFrame, keys: Sequence[str], slices: Column
) -> DataFrame:
    # Repartition explicitly, or the window would reuse the key-only partitioning of an upstream join.
    return df.withColumn("_slice", slices).repartition(*keys, "_slice")


def _boundary_partition_key(is_boundary: Column) -> Column:
    """Return a partition value that groups a key's boundary rows together and keeps other rows partitioned by slice."""
    return F.when(~is_boundary, F.col("_slice"))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, MergeableAggregate],
    slices: Column | None,
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed over the key's rows up to and including the current row.

    ``slices`` must be non-null and non-decreasing along ``order_by``. Pass ``None`` if every key is
    known to be small, which takes one shuffle instead of three.
    """

    def apply_running_window(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {
                name: agg.aggregate(agg.value).over(running_window)
                for name, agg in aggregates.items()
            }
        )

    if slices is None:
        return apply_running_window(df, keys)

    slice_window = Window.partitionBy(*keys, "_slice")
    is_last = F.lead(F.lit(1)).over(slice_window.orderBy(*order_by)).isNull()
    partial_df = apply_running_window(
        _repartition_by_slice(df, keys, slices), [*keys, "_slice"]
    ).withColumn("_lane", _boundary_partition_key(is_last))

    prior_slices_window = (
        Window.partitionBy(*keys, "_lane")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols, result_cols = {}, {}
    for name, agg in aggregates.items():
        slice_result = F.when(F.col("_lane").isNull(), F.col(name))
        prefix_cols[f"_before{name}"] = agg.aggregate(slice_result).over(
            prior_slices_window
        )
        prefix_value = F.first(f"_before{name}", ignorenulls=True).over(slice_window)
        result_cols[name] = F.coalesce(
            agg.combine(prefix_value, F.col(name)), F.col(name)
        )
    return (
        partial_df.withColumns(prefix_cols)
        .withColumns(result_cols)
        .drop("_slice", "_lane", *prefix_cols)
    )


def with_preceding(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, lookback: int
) -> DataFrame:
    """Add ``preceding``, an array of the values from up to ``lookback`` previous rows of the key, oldest first.

    Timestamps must be unique within a key, and values must be non-null.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    is_head = F.row_number().over(slice_window) <= lookback
    is_tail = F.lead(F.lit(1), lookback).over(slice_window).isNull()
    # Each slice boundary spans ``lookback`` rows, so widen the slices by the same factor.
    partial_df = _repartition_by_slice(
        df, keys, F.floor(time_slices(df, time_col) / lookback)
    ).withColumns(
        {
            "preceding": F.when(
                ~is_head,
                F.collect_list(value_col).over(slice_window.rowsBetween(-lookback, -1)),
            ),
            "_lane": _boundary_partition_key(is_head | is_tail),
        }
    )
    # A slice's head rows only look back to rows in the same head or in the tails of earlier slices.
    boundary_window = (
        Window.partitionBy(*keys, "_lane").orderBy(time_col).rowsBetween(-lookback, -1)
    )
    preceding_values = F.coalesce(
        "preceding", F.collect_list(value_col).over(boundary_window)
    )
    return partial_df.withColumn("preceding", preceding_values).drop("_slice", "_lane")


def build_scd2_history(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Build an SCD Type 2 history from each key's observations, with one row per run of consecutive equal values.

    Returns the keys, the value, ``valid_from_utc``, ``valid_to_utc`` (the next run's start, null for the
    last) and ``row_count``. Values are compared with null-safe equality. Timestamps must be unique within a key.
    """
    observations = _repartition_by_slice(df, keys, time_slices(df, time_col)).select(
        *keys,
        "_slice",
        value_col,
        F.col(time_col).alias("valid_from_utc"),
        F.lit(None).cast("timestamp").alias("valid_to_utc"),
        F.lit(1).alias("row_count"),
    )
    slice_runs = _merge_runs(observations, [*keys, "_slice"], value_col)
    is_boundary = (F.col("_run") == 1) | F.col("valid_to_utc").isNull()
    return _merge_runs(
        slice_runs.withColumn("_lane", _boundary_partition_key(is_boundary)),
        [*keys, "_lane"],
        value_col,
    ).drop("_lane", "_run")


def _merge_runs(
    runs: DataFrame, partition_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Merge each open-ended run with the next if their values are equal; otherwise close it at the next run's start."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from_utc")
    previous_is_open = F.lag(F.col("valid_to_utc").isNull(), default=False).over(window)
    continues_run = previous_is_open & F.lag(value_col).over(window).eqNullSafe(
        F.col(value_col)
    )
    return (
        runs.withColumn("_opens", (~continues_run).cast("int"))
        .withColumn("_run", F.sum("_opens").over(window))
        .groupBy(*partition_cols, "_run", value_col)
        .agg(
            F.min("valid_from_utc").alias("valid_from_utc"),
            F.max("valid_to_utc").alias("valid_to_utc"),
            F.sum("row_count").alias("row_count"),
        )
        .withColumn(
            "valid_to_utc",
            F.coalesce("valid_to_utc", F.lead("valid_from_utc").over(window)),
        )
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` (whole seconds) apart.

    Returns the keys, the merged ``start_col`` and ``end_col``, and the aggregates. Intervals that start in the same
    slice of width ``max_gap`` always merge, so they are pre-aggregated before the shuffle, and the subsequent
    window processes at most one row per key and slice.
    """
    aggregates = {
        start_col: min_agg(F.col(start_col)),
        end_col: max_agg(F.col(end_col)),
        **aggregates,
    }
    partial_df = intervals.groupBy(
        *keys, time_bucket(start_col, max_gap).alias("_slice")
    ).agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()))
    window = Window.partitionBy(*keys).orderBy("_slice")
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_df.withColumn(
            "_opens", micros_between(previous_max_end, start_col) > to_micros(max_gap)
        )
        .withColumn("_island", F.count_if("_opens").over(window))
        .groupBy(*keys, "_island")
        .agg(
            *(
                agg.aggregate(F.col(name)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        .drop("_island")
    )
