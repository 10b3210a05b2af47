"""Filter rows by a DataFrame of keys."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At eight bytes each, this many hashes are safe to broadcast.
MAX_BROADCAST_HASHES = 2_000_000
# Larger key sets use a Bloom filter of the same size, where each key sets this many bits of one 64-bit word.
BITS_PER_KEY = 3


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi-join or anti-join ``rows`` on all columns of ``keys``, using null-safe equality."""
    renamed_keys = keys.toDF(*(f"_key_{name}" for name in keys.columns))
    return rows.join(
        renamed_keys,
        F.expr(" AND ".join(f"{name} <=> _key_{name}" for name in keys.columns)),
        how,
    )


def align_key_types(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Cast the key columns to their types in ``rows``. Equal values only hash the same if their types match."""
    return keys.select(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in keys.columns)
    )


def possibly_matching(
    rows: DataFrame, keys: DataFrame, key_count: int, bloom: bool = False
) -> DataFrame:
    """Return a superset of the rows that match ``keys``, with few false positives for a small key set.

    This prefilter avoids shuffling a large stored table when joining it to a small batch. With ``bloom``, large batches
    are prefiltered too, at the cost of aggregating their keys; the false positive rate grows with the batch size.
    """
    if key_count > MAX_BROADCAST_HASHES:
        return _join_by_bloom_filter(rows, keys, "left_semi") if bloom else rows
    return _join_by_hash(rows, keys, "left_semi")


def surely_unmatched(
    rows: DataFrame, keys: DataFrame, key_count: int, bloom: bool = False
) -> DataFrame:
    """Return the complement of ``possibly_matching``, also without shuffling ``rows``."""
    if key_count > MAX_BROADCAST_HASHES:
        return (
            _join_by_bloom_filter(rows, keys, "left_anti") if bloom else rows.limit(0)
        )
    return _join_by_hash(rows, keys, "left_anti")


def _join_by_hash(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = F.xxhash64(*keys.columns)
    return rows.join(
        F.broadcast(keys.select(key_hash.alias("_hash"))),
        key_hash == F.col("_hash"),
        how,
    )


def _join_by_bloom_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % (
        MAX_BROADCAST_HASHES // 2 + 1
    )
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        how,
    )
