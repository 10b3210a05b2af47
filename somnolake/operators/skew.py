"""Detect and isolate hot keys to mitigate data skew."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROW_THRESHOLD = 1_000
MAX_HOT_KEYS = 50_000
NUM_SHARDS = 1_024
MAX_SHARDS_PER_KEY = 16_384
BROADCAST_THRESHOLD_BYTES = 32 * 2**20
FIELD_BYTES = 8


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], above: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Return the most frequent keys that have more than ``above`` rows, with their row count as ``_key_rows``.

    The list only selects which of two exact algorithms handles a key, so it never affects results. It is
    capped to be safe to broadcast, and any key dropped by the cap accounts for less than
    ``1 / MAX_HOT_KEYS`` of the rows.
    """
    counts = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_key_rows"))
        .filter(F.col("_key_rows") > above)
    )
    return F.broadcast(counts.orderBy(F.desc("_key_rows"), *keys).limit(MAX_HOT_KEYS))


def materialize_hot_keys(
    df: DataFrame, keys: Sequence[str], above: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Eagerly evaluate ``find_hot_keys`` once. If it is empty, Spark prunes the hot-key branch from the plan."""
    hot_keys = find_hot_keys(df, keys, above)
    return F.broadcast(
        df.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)
    )


def split_by_keys(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with normal keys and rows whose key is in ``hot_keys``."""
    return df.join(hot_keys, list(keys), "left_anti"), df.join(
        hot_keys, list(keys), "left_semi"
    )


def with_group_aggregate(
    df: DataFrame, key: str, salt_col: str, source_df: DataFrame, aggregate: Column
) -> DataFrame:
    """Join a per-key aggregate of ``source_df`` to each row, without sending all of a key's rows to one task.

    ``source_df`` must contain the same ``key`` and ``salt_col`` pairs as ``df``. The join is salted by
    ``salt_col``, and each aggregate is replicated only to the shards that contain its key.
    """
    shard = F.pmod(F.xxhash64(salt_col), F.lit(NUM_SHARDS))
    aggregated_df = source_df.groupBy(key).agg(
        aggregate, F.collect_set(shard).alias("_shard")
    )
    replicated_df = aggregated_df.withColumn("_shard", F.explode("_shard"))
    return (
        df.withColumn("_shard", shard)
        .join(replicated_df, [key, "_shard"])
        .drop("_shard")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    heavy_above: int = HOT_KEY_ROW_THRESHOLD,
    any_entry: bool = False,
    hashed: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates arbitrary key skew in ``df``.

    Each hot key is salted across a number of shards proportional to its row count, and its ``lookup_df`` row
    is replicated to each. With ``any_entry``, the lookup is deduplicated by key. With ``hashed``, a shuffle
    hash join avoids sorting the rows by holding each task's partition of the lookup in memory.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(df, keys, heavy_above)
    required_shards = F.ceil(F.coalesce("_key_rows", F.lit(1)) / heavy_above)
    shard_count = F.least(required_shards, F.lit(MAX_SHARDS_PER_KEY))
    replicated_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), shard_count - 1))
    )
    if any_entry:
        replicated_df = replicated_df.dropDuplicates([*keys, "_shard"])
    # Rows with a null join key never match, so they can go to any shard.
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    row_hash = F.xxhash64(
        *(
            name
            for name, dtype in df.dtypes
            if "array<" not in dtype and "map<" not in dtype
        )
    )
    shard = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, shard_count))
    salted_df = df.join(hot_keys, keys, "left").withColumn("_shard", shard)
    if hashed:
        replicated_df = replicated_df.hint("shuffle_hash")
    return (
        salted_df.drop("_key_rows")
        .join(replicated_df.drop("_key_rows"), [*keys, "_shard"], how)
        .drop("_shard")
    )


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df``. Fixed-width columns are not read, so Parquet footers often suffice."""
    widths = [F.lit(FIELD_BYTES * (len(df.columns) + 1)).cast("long")]
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            widths.append(
                F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
            )
    return df.select(F.sum(reduce(add, widths))).first()[0] or 0


class LookupTable:
    """A lookup table with one row per key, for joining to DataFrames with arbitrary key skew.

    Its size is estimated once. A small table is broadcast; otherwise the join is salted.
    """

    def __init__(
        self,
        table: DataFrame,
        *keys: str,
        broadcast_up_to: int = BROADCAST_THRESHOLD_BYTES,
        heavy_above: int = HOT_KEY_ROW_THRESHOLD,
    ) -> None:
        self.table = table
        self.keys = list(keys)
        self.heavy_above = heavy_above
        self.is_small = estimate_memory_bytes(table) <= broadcast_up_to

    def join(self, df: DataFrame, how: str = "left", hashed: bool = False) -> DataFrame:
        """Join ``df`` to the lookup table (inner, left, semi or anti). For ``hashed``, see ``salted_join``."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(
            df, self.table, self.keys, how, self.heavy_above, hashed=hashed
        )
