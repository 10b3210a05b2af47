"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.numbers import lower_median
from somnolake.operators.ordered import with_running_aggregates, sum_agg
from somnolake.operators.skew import HOT_KEY_ROW_THRESHOLD, find_hot_keys

SLICES_PER_LOG_UNIT = 1_000


def value_slice(value: Column) -> Column:
    """Bucket finite numbers into order-preserving log-scale slices, each with a relative width of about 0.1%."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * SLICES_PER_LOG_UNIT)


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    heavy_above: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Return one row per key with the aggregates and ``median``, the exact lower median of ``value_col``.

    Values must be finite or null. Spark's exact percentile collects a group's distinct values in one task,
    so it is only used for normal keys; hot keys are ranked in parallel. The input is scanned more than
    once, so materialize it if expensive to compute.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    hot_keys = find_hot_keys(non_null_df, keys, heavy_above)
    summary = (
        df.join(hot_keys, list(keys), "left")
        .withColumn("_ordinary", F.when(F.col("_key_rows").isNull(), F.col(value_col)))
        .groupBy(*keys)
        .agg(*aggregates, lower_median("_ordinary").alias("median"))
    )

    histogram = (
        non_null_df.join(hot_keys, list(keys))
        .groupBy(*keys, "_key_rows", value_col)
        .count()
    )
    ranked = with_running_aggregates(
        histogram,
        keys,
        [value_col],
        {"_rank": sum_agg(F.col("count"))},
        value_slice(F.col(value_col)),
    )
    median_rank = F.shiftright(F.col("_key_rows") + 1, 1)
    contains_median = median_rank.between(
        F.col("_rank") - F.col("count") + 1, F.col("_rank")
    )
    hot_medians = ranked.filter(contains_median).select(
        *keys, F.col(value_col).alias("_heavy_median")
    )

    return (
        summary.join(hot_medians, list(keys), "left")
        .withColumn("median", F.coalesce("median", "_heavy_median"))
        .drop("_heavy_median")
    )
