"""Row deduplication and multiset difference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 10_000


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row when sorted by ``order_cols`` descending, nulls last.

    Spark plans this as a window group limit on both sides of the shuffle, so each task shuffles at most one
    row per key regardless of the number of duplicates.
    """
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in order_cols)
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {order_by})"
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def find_missing_rows(
    source_df: DataFrame, target_df: DataFrame, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Return the rows of ``source_df`` that are missing from ``target_df``, counting duplicates.

    Equivalent to ``exceptAll``, which would replicate all duplicates of a row in a single task's memory.
    This generates them in chunks distributed across the cluster instead.
    """
    columns = source_df.columns
    signed_counts_df = source_df.withColumn("_copies", F.lit(1)).unionByName(
        target_df.withColumn("_copies", F.lit(-1))
    )
    missing_counts_df = (
        signed_counts_df.groupBy(*columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies > 0")
    )
    chunks_df = missing_counts_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_copies", F.lit(chunk)))
    )
    copy_numbers = F.sequence("_first", F.least(F.col("_first") + chunk - 1, "_copies"))
    return (
        chunks_df.repartition(*columns, "_first")
        .withColumn("_copy", F.explode(copy_numbers))
        .select(columns)
    )
