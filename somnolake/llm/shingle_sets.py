"""Build each document's set of word shingles, sorted by ascending document frequency across the corpus.

Sorting needs the document frequency of every shingle. Shuffling one row per shingle and joining the counts back
would move many times the corpus size. Instead, documents are partitioned into batches and shingles into buckets,
both of bounded size. Each batch emits one packed row of partial counts per bucket, and each bucket returns totals
for the few shingles that occur more than once. A shingle present in every document costs one entry per batch.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.llm.corpus import total_text_bytes
from somnolake.llm.tasks import ship_package
from somnolake.llm.words import (
    WHITE_SPACE,
    make_translation_table,
    lengths_to_offsets,
    sorted_unique,
    split_words,
    string_hashes,
    window_hashes,
)

BATCH_BYTES = 2**22
BATCHES_PER_BUCKET = 2
LOWERCASE_TABLE = make_translation_table(WHITE_SPACE, lower=True)

# A token packs a shingle's frequency class (high bits) and hash prefix (low bits), so tokens sort in global order.
HASH_BITS = 57
MAX_FREQUENCY_CLASS = 63

COUNTS_SCHEMA = "batch long, bucket long, keys array<int>, counts array<int>"
ORDERED_SETS_SCHEMA = "doc_id long, row_key long, n_shingles long, set_id binary, tokens array<long>, anchor long"


def build_ordered_sets(
    docs: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Replace ``text`` from ``select_keyed_texts`` with ``n_shingles``, ``set_id``, ``tokens`` and ``anchor``.

    ``tokens`` holds the sorted shingles that may also occur in another document. Unique shingles sort first, and
    only their count is needed. Identical sets share a ``set_id``, and similar sets tend to share an ``anchor``.
    These three are null if the document has too few shared shingles to reach ``threshold_percent`` similarity
    with any other. Each row counts as ``weight`` documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    num_batches = max(
        ceil(total_text_bytes(docs) / BATCH_BYTES),
        2 * spark.sparkContext.defaultParallelism,
    )
    num_buckets = ceil(num_batches / BATCHES_PER_BUCKET)
    to_shingles = partial(shingle_sets, width=width)

    batched_docs = docs.withColumn(
        "batch", F.pmod("row_key", F.lit(num_batches))
    ).groupBy("batch")
    partial_counts = batched_docs.applyInArrow(
        lambda batch: _count_shingles(batch, to_shingles(batch["text"]), num_buckets),
        COUNTS_SCHEMA,
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        _sum_repeated_counts, COUNTS_SCHEMA
    )
    return batched_docs.cogroup(totals.groupBy("batch")).applyInArrow(
        lambda batch, global_counts: _sort_shingles_by_frequency(
            batch,
            to_shingles(batch["text"]),
            global_counts,
            num_buckets,
            threshold_percent,
        ),
        ORDERED_SETS_SCHEMA,
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = split_words(texts, LOWERCASE_TABLE)
    # Zero-pad between texts so that a short text still fills one shingle.
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = string_hashes(
        words.vocabulary
    )[words.codes]
    shingles = window_hashes(padded, width)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        sorted_unique(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _counter_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket (high bits) and 32-bit key (low bits) into a long.

    An occasional collision overestimates a frequency, but does not affect which documents match.
    """
    return ((shingles >> 32) * num_buckets >> 32 << 32 | shingles & 0xFFFFFFFF).view(
        np.int64
    )


def _pack_counts(
    batch_ids: np.ndarray,
    bucket_ids: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
):
    list_arrays = (
        pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))
        for values in (keys, counts)
    )
    return pa.table(
        [batch_ids, bucket_ids, *list_arrays], ["batch", "bucket", "keys", "counts"]
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _count_shingles(
    batch: pa.Table, sets: list[np.ndarray], num_buckets: int
) -> pa.Table:
    keys, counts = np.unique(
        _counter_keys(np.concatenate(sets), num_buckets), return_counts=True
    )
    weights = batch["weight"].to_numpy()
    for row in np.flatnonzero(weights > 1):
        counts[np.searchsorted(keys, _counter_keys(sets[row], num_buckets))] += (
            weights[row] - 1
        )
    counts = np.minimum(counts, 2**31 - 1)
    bucket_ids, bucket_sizes = np.unique(keys >> 32, return_counts=True)
    return _pack_counts(
        np.full(len(bucket_ids), batch["batch"][0].as_py()),
        bucket_ids,
        lengths_to_offsets(bucket_sizes),
        keys,
        counts,
    )


def _sum_repeated_counts(tallies: pa.Table) -> pa.Table:
    _, key_indices = np.unique(_flatten_to_numpy(tallies["keys"]), return_inverse=True)
    totals = np.minimum(
        np.bincount(key_indices, _flatten_to_numpy(tallies["counts"])), 2**31 - 1
    ).astype(np.int32)[key_indices]
    repeated = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(
        repeated, lengths_to_offsets(pc.list_value_length(tallies["keys"]).to_numpy())
    )
    return _pack_counts(
        tallies["batch"],
        tallies["bucket"],
        offsets,
        _flatten_to_numpy(tallies["keys"])[repeated],
        totals[repeated],
    )


def _document_frequencies(
    shingles: np.ndarray, global_counts: pa.Table, num_buckets: int
) -> np.ndarray:
    """Return the number of documents that contain each shingle."""
    if not global_counts.num_rows:
        return np.ones(len(shingles), np.int32)
    bucket_ids = np.repeat(
        global_counts["bucket"].to_numpy(),
        pc.list_value_length(global_counts["keys"]).to_numpy(),
    )
    repeated_keys = pa.array(
        bucket_ids << 32 | _flatten_to_numpy(global_counts["keys"]).view(np.uint32)
    )
    indices = pc.index_in(_counter_keys(shingles, num_buckets), repeated_keys)
    return (
        pc.list_flatten(global_counts["counts"]).take(indices).fill_null(1).to_numpy()
    )


def _sort_shingles_by_frequency(
    batch: pa.Table,
    sets: list[np.ndarray],
    global_counts: pa.Table,
    num_buckets: int,
    threshold_percent: int,
) -> pa.Table:
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    frequencies = np.split(
        _document_frequencies(np.concatenate(sets), global_counts, num_buckets),
        np.cumsum(sizes)[:-1],
    )
    set_ids, token_lists, anchors = ([None] * len(sets) for _ in range(3))
    for row, (shingles, frequency) in enumerate(zip(sets, frequencies)):
        is_shared = frequency > 1
        if len(shingles) and 100 * np.count_nonzero(
            is_shared
        ) >= threshold_percent * len(shingles):
            frequency_classes = np.minimum(
                2 * np.log2(frequency[is_shared]), MAX_FREQUENCY_CLASS
            ).astype(np.int64)
            tokens = np.sort(
                frequency_classes << HASH_BITS
                | (shingles[is_shared] >> 64 - HASH_BITS).view(np.int64)
            )
            set_ids[row], token_lists[row] = xxhash.xxh3_128_digest(shingles), tokens
            # Anchor on the lowest hash in the median frequency class to ignore both rare edits and common boilerplate.
            anchors[row] = tokens[
                np.searchsorted(
                    tokens, tokens[len(tokens) // 2] >> HASH_BITS << HASH_BITS
                )
            ]
    return pa.table(
        {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "n_shingles": sizes,
            "set_id": pa.array(set_ids, pa.binary()),
            "tokens": pa.array(token_lists, pa.list_(pa.int64())),
            "anchor": pa.array(anchors, pa.int64()),
        }
    )
