"""Interval joins and overlap metrics that avoid a per-key cross join.

Intervals are half-open: ``valid_from_utc`` is inclusive and ``valid_to_utc`` is exclusive, or null if open-ended.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.operators.ordered import (
    max_agg,
    with_running_aggregates,
    time_slices,
    sum_agg,
)
from somnolake.operators.skew import (
    HOT_KEY_ROW_THRESHOLD,
    LookupTable,
    materialize_hot_keys,
    split_by_keys,
)

MAX_COLLECTED_INTERVALS = 64

_MAX_TIMESTAMP_MICROS = 2**63 - 1
_BITS_PER_LEVEL = 2


def as_of(
    points: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    listed_up_to: int = MAX_COLLECTED_INTERVALS,
) -> DataFrame:
    """As-of join: add ``in_force``, a struct of the ``history`` row valid at each point's timestamp, or null.

    Intervals must not overlap within a key. Keys with few intervals are joined to a collected array to avoid sorting
    the points; only hot keys use a forward fill. The history is scanned more than once.
    """
    hot_keys = materialize_hot_keys(history, keys, listed_up_to)
    (normal_history, hot_history), (normal_points, hot_points) = (
        split_by_keys(df, hot_keys, keys) for df in (history, points)
    )
    lookup = LookupTable(
        normal_history.groupBy(*keys).agg(
            F.collect_list(_interval_struct(history, keys)).alias("_spans")
        ),
        *keys,
    )
    normal_result = lookup.join(normal_points).selectExpr(
        *points.columns,
        f"get(filter(_spans, s -> {_interval_contains_sql(time_col)}), 0) AS in_force",
    )
    return normal_result.unionByName(
        _as_of_join_by_forward_fill(hot_points, hot_history, keys, time_col)
    )


def _interval_struct(history: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(
        "valid_from_utc",
        *(name for name in history.columns if name not in (*keys, "valid_from_utc")),
    )


def _interval_contains_sql(time_col: str) -> str:
    return f"s.valid_from_utc <= {time_col} AND coalesce({time_col} < s.valid_to_utc, true)"


def _as_of_join_by_forward_fill(
    points: DataFrame, history: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Union points with interval starts and forward-fill the latest interval, in linear time even for hot keys."""
    starts = history.dropna(subset=list(keys)).select(
        *keys,
        F.col("valid_from_utc").alias(time_col),
        _interval_struct(history, keys).alias("in_force"),
    )
    timeline = points.withColumn("_is_point", F.lit(True)).unionByName(
        starts, allowMissingColumns=True
    )
    latest_start = {"in_force": max_agg(F.col("in_force"))}
    order_by = [time_col, F.asc_nulls_first("_is_point")]
    filled = with_running_aggregates(
        timeline, keys, order_by, latest_start, time_slices(timeline, time_col)
    )

    valid_to = F.col("in_force.valid_to_utc")
    active_interval = F.when(
        valid_to.isNull() | (valid_to > F.col(time_col)), F.col("in_force")
    )
    return filled.filter("_is_point").select(
        *points.columns, active_interval.alias("in_force")
    )


def find_covered_points(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    channel_col: str,
    time_col: str,
    rank: Column,
    listed_up_to: int = MAX_COLLECTED_INTERVALS,
) -> DataFrame:
    """Return the points that fall in an interval with the same key, with the highest matching ``rank`` as ``best``.

    Intervals may overlap. Each applies to one channel, or to all if ``channel_col`` is null. Keys with few
    intervals are joined to a collected array. Intervals of hot keys are first flattened into a non-overlapping
    history. Points must be distinct and are scanned more than once, so materialize them if expensive to compute.
    """
    ranked_intervals = intervals.filter(
        "coalesce(valid_from_utc < valid_to_utc, valid_from_utc IS NOT NULL)"
    )
    ranked_intervals = ranked_intervals.select(
        key, channel_col, "valid_from_utc", "valid_to_utc", rank.alias("best")
    )
    hot_keys = materialize_hot_keys(ranked_intervals, [key], listed_up_to)
    normal_intervals, hot_intervals = split_by_keys(ranked_intervals, hot_keys, [key])

    lookup = LookupTable(
        normal_intervals.groupBy(key).agg(
            F.collect_list(F.struct(*ranked_intervals.columns[1:])).alias("_spans")
        ),
        key,
    )
    channel_match_sql = f"(s.{channel_col} IS NULL OR s.{channel_col} = {channel_col})"
    max_rank_sql = f"array_max(filter(_spans, s -> {channel_match_sql} AND {_interval_contains_sql(time_col)}).best) AS best"
    normal_result = lookup.join(points, "inner").selectExpr(
        *points.columns, max_rank_sql
    )

    # Wrap the channel in an array so that null ("all channels") becomes a non-null join key.
    history = _flatten_intervals(
        hot_intervals.withColumn("_scope", F.array(channel_col)), [key, "_scope"]
    )
    hot_points = points.join(hot_keys, key, "left_semi").selectExpr(
        "*", f"explode(array(array({channel_col}), array(NULL))) AS _scope"
    )
    joined = _as_of_join_by_forward_fill(hot_points, history, [key, "_scope"], time_col)
    hot_result = joined.groupBy(*points.columns).agg(
        F.max("in_force.best").alias("best")
    )
    return normal_result.unionByName(hot_result).filter("best IS NOT NULL")


def _flatten_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each interval boundary, return the maximum ``best`` of the intervals active at that time, or null.

    As in a segment tree, time is divided into nested cells. Each interval is assigned to cells it fully covers, and
    each cell keeps only its maximum. A boundary then joins to at most one row per level, however many intervals overlap.
    """
    intervals = intervals.selectExpr(
        *keys,
        "best",
        "unix_micros(valid_from_utc) AS _from",
        "unix_micros(valid_to_utc) AS _to",
    )
    # Each interval explodes into dozens of rows, which Spark cannot account for when sizing partitions.
    intervals = intervals.repartition(
        intervals.sparkSession.sparkContext.defaultParallelism, "_from", "best"
    )
    cell_keys = [*keys, "_bits", "_cell"]
    cell_ranks = (
        _decompose_into_cells(intervals.fillna({"_to": _MAX_TIMESTAMP_MICROS}))
        .groupBy(*cell_keys)
        .agg(F.max("best").alias("best"))
    )
    boundaries = intervals.selectExpr(
        *keys, "explode(array_compact(array(_from, _to))) AS _at"
    )
    return (
        _explode_levels(boundaries)
        .withColumn("_cell", F.expr("shiftright(_at, _bits)"))
        .join(cell_ranks, cell_keys, "left")
        .groupBy(*keys, F.timestamp_micros("_at").alias("valid_from_utc"))
        .agg(F.max("best").alias("best"), F.expr("timestamp(NULL) AS valid_to_utc"))
    )


def _explode_levels(df: DataFrame) -> DataFrame:
    """Replicate each row once per level. A level's cells are ``2 ** _bits`` microseconds wide."""
    return df.withColumn(
        "_bits", F.expr(f"explode(sequence(0, 63, {_BITS_PER_LEVEL}))")
    )


def _decompose_into_cells(intervals: DataFrame) -> DataFrame:
    """Return the fully covered cells at both ends of each interval, per level. Coarser levels cover the middle."""
    sibling_mask = 2**_BITS_PER_LEVEL - 1
    first_cell = F.col("_first")
    last_cell = F.col("_last")
    leading_cells = F.sequence(
        first_cell, F.least(last_cell, first_cell.bitwiseOR(sibling_mask))
    )
    trailing_cells = F.sequence(
        F.greatest(first_cell, last_cell.bitwiseAND(~sibling_mask)), last_cell
    )
    return (
        _explode_levels(intervals)
        .withColumn("_first", F.expr("shiftright(_from - 1, _bits) + 1"))
        .withColumn("_last", F.expr("shiftright(_to, _bits) - 1"))
        .filter(first_cell <= last_cell)
        .withColumn("_cell", F.explode(F.array_union(leading_cells, trailing_cells)))
    )


def compute_overlaps(
    intervals: DataFrame,
    key: str,
    channel_col: str,
    start_col: str,
    end_col: str,
    heavy_above: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Compute each interval's overlap with the same key's intervals on other channels.

    Returns ``key``, ``channel_col`` and ``start_col``, which must uniquely identify an interval, with ``overlap_count``
    and ``shared_micros``, the time covered by at least one overlapping interval. Adjacent intervals do not
    overlap. The input is scanned more than once, so materialize it if expensive to compute.
    """
    intervals = intervals.select(key, channel_col, start_col, end_col)
    normal_intervals, hot_intervals = split_by_keys(
        intervals, materialize_hot_keys(intervals, [key], heavy_above), [key]
    )
    normal_result = _sweep_line_overlaps(
        normal_intervals.repartition(key),
        key,
        channel_col,
        start_col,
        end_col,
        slices=None,
    )
    hot_result = _sweep_line_overlaps(
        hot_intervals,
        key,
        channel_col,
        start_col,
        end_col,
        slices=time_slices(hot_intervals, "_at"),
    )
    return normal_result.unionByName(hot_result)


def _sweep_line_overlaps(
    intervals: DataFrame,
    key: str,
    channel_col: str,
    start_col: str,
    end_col: str,
    slices: Column | None,
) -> DataFrame:
    """Sweep start and end events in time order. Each metric is a running total at the end minus one at the start."""
    is_start = F.col("_opens")
    event_micros = F.unix_micros("_at")
    events = intervals.withColumn("_opens", F.explode(F.lit([True, False])))
    events = events.withColumn(
        "_at", F.when(is_start, F.col(start_col)).otherwise(F.col(end_col))
    ).drop(end_col)
    order_by = ["_at", "_opens", channel_col, start_col]
    start_count = sum_agg(is_start.cast("int"))
    end_count = sum_agg((~is_start).cast("int"))

    events = with_running_aggregates(
        events,
        [key, channel_col],
        order_by,
        {"_own_opened": start_count, "_own_closed": end_count},
        slices,
    )
    active_in_channel = F.col("_own_opened") - F.col("_own_closed")
    channel_delta = F.when(is_start & (active_in_channel == 1), 1).when(
        active_in_channel == 0, -1
    )

    events = with_running_aggregates(
        events,
        [key],
        order_by,
        {"_opened": start_count, "_closed": end_count, "_busy": sum_agg(channel_delta)},
        slices,
    )
    active_channels = F.col("_busy")
    # An interval's own channel is active throughout, so it overlaps exactly when two or more channels are active.
    signed_boundary = F.when(
        (channel_delta == 1) & (active_channels == 2), -event_micros
    ).when((channel_delta == -1) & (active_channels == 1), event_micros)

    events = with_running_aggregates(
        events, [key], order_by, {"_shared": sum_agg(signed_boundary)}, slices
    )
    cumulative_overlap = F.col("_shared") + F.when(
        active_channels >= 2, event_micros
    ).otherwise(0)
    other_channel_starts = F.col("_opened") - F.col("_own_opened")
    other_channel_ends = F.col("_closed") - F.col("_own_closed")
    return events.groupBy(key, channel_col, start_col).agg(
        F.sum(
            F.when(is_start, -other_channel_ends).otherwise(other_channel_starts)
        ).alias("overlap_count"),
        F.sum(
            F.when(is_start, -cumulative_overlap).otherwise(cumulative_overlap)
        ).alias("shared_micros"),
    )
