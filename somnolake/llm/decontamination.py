"""Detect benchmark contamination in a corpus, including copies with altered numbers, names or units.

Benchmark items and documents are canonicalised into templates, and their token windows (n-grams) are joined by
hash. A Bloom filter of the benchmark windows prunes most corpus windows before the join. Windows that align an
item to the same document offset must then substitute the item's slot values consistently.

A common phrase can occur in many items and in much of the corpus. To limit join fan-out, each document is first
reduced to a *trace*: its matching windows, with relative positions and slot values. Each distinct trace is joined once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.llm.corpus import row_key, store
from somnolake.llm.hash_filter import HashFilter
from somnolake.llm.tasks import select_keyed_texts, map_chunks
from somnolake.llm.templates import (
    LITERAL,
    NAME,
    Lexicon,
    Templates,
    canonicalise,
    split_words_with_case,
)
from somnolake.llm.words import lengths_to_offsets, string_hashes
from somnolake.operators.skew import LookupTable
from somnolake.sources.scratch import temporary_folder

WINDOW_TOKENS = 8
MIN_ITEM_TOKENS = 5
PASSAGE_TOKENS = 13
MIN_COVERAGE = 0.7
MIN_CONSISTENCY = 0.9

SLOTS_TYPE = "array<struct<kind: byte, value: long>>"
WINDOWS_SCHEMA = f"id long, key long, window long, position int, width int, length int, slots {SLOTS_TYPE}"


@dataclass(frozen=True)
class Leaks:
    """The contaminated ``documents`` with their traces, and the benchmark ``items`` matched by each trace."""

    documents: DataFrame
    items: DataFrame

    def matches(self) -> DataFrame:
        """Return one row per document and leaked item, for auditing.

        The columns are ``doc_id``, ``row_key``, ``item_id``, ``first_token`` (zero-based position in the document),
        ``matched_tokens``, ``coverage`` and ``changed_values``, which is 0 for a verbatim copy.
        """
        pairs = LookupTable(self.items, "trace").join(self.documents, "inner")
        return pairs.withColumn(
            "first_token", F.col("offset") + F.col("first_token")
        ).drop("trace", "offset")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_TOKENS,
    passage_tokens: int = PASSAGE_TOKENS,
    min_coverage: float = MIN_COVERAGE,
    min_consistency: float = MIN_CONSISTENCY,
    min_item_tokens: int = MIN_ITEM_TOKENS,
) -> Leaks:
    """Search the documents for benchmark items (``item_id``, ``text``).

    An item has leaked if consistent ``width``-token windows cover at least ``passage_tokens`` of its tokens, or a
    fraction of at least ``min_coverage``. Windows are consistent if, for at least ``min_consistency`` of the
    substitutions, a repeated value always has the same replacement and distinct names stay distinct. Items shorter
    than a window must match in full; those under ``min_item_tokens`` tokens are skipped as common phrases.

    Case and punctuation are ignored, and texts are never truncated. Null or empty texts and empty tables produce no
    matches. Duplicate rows count once, rows with a shared or null id are distinguished by their text, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    inputs = benchmark.selectExpr("item_id AS doc_id", "text"), docs
    items, texts = (select_keyed_texts(df).toDF("id", "key", "text") for df in inputs)
    with temporary_folder(spark) as folder:
        lexicon = spark.sparkContext.broadcast(_build_lexicon(items, folder))

        def extract_item_windows(chunk: pa.RecordBatch) -> Iterator[dict]:
            templates = canonicalise(chunk["text"], lexicon.value)
            lengths = np.diff(templates.bounds)
            item_width = np.repeat(np.minimum(lengths, width), lengths)
            for size in range(min(min_item_tokens, width), width + 1):
                hashes = templates.windows(size)
                yield _extract_windows(
                    chunk, templates, size, hashes, item_width[: len(hashes)] == size
                )

        index = store(map_chunks(items, extract_item_windows, WINDOWS_SCHEMA), folder)
        widths = [row.width for row in index.select("width").distinct().collect()]
        bloom_filter = spark.sparkContext.broadcast(
            HashFilter.of(index.select("window"))
        )

        def extract_document_windows(chunk: pa.RecordBatch) -> Iterator[dict]:
            templates = canonicalise(chunk["text"], lexicon.value)
            for size in widths:
                hashes = templates.windows(size)
                yield _extract_windows(
                    chunk, templates, size, hashes, bloom_filter.value.holds(hashes)
                )

        candidates = store(
            map_chunks(texts, extract_document_windows, WINDOWS_SCHEMA), folder
        )
        verified = LookupTable(
            index.select("window", "width").distinct(), "window", "width"
        ).join(candidates, "left_semi")
        doc_traces = store(_build_traces(verified), folder)

        item_cols = (
            F.col(name).alias(f"item_{name}")
            for name in ("id", "key", "position", "length", "slots")
        )
        trace_windows = doc_traces.dropDuplicates(["trace"]).select(
            "trace", F.inline("windows")
        )
        hits = LookupTable(
            index.select("window", "width", *item_cols), "window", "width"
        ).join(trace_windows, "inner")
        matches = _aggregate_by_item(
            _align_windows(hits).filter(F.col("consistency") >= min_consistency)
        )
        leaked = store(
            matches.filter(
                (F.col("matched_tokens") >= passage_tokens)
                | (F.col("coverage") >= min_coverage)
            )
        )
        contaminated = LookupTable(leaked.select("trace").distinct(), "trace").join(
            doc_traces.drop("windows"), "left_semi"
        )
        return Leaks(store(contaminated), leaked)


def flag_contamination(docs: DataFrame, leaks: Leaks) -> DataFrame:
    """Annotate every row of ``docs`` with the results of ``find_leaks``.

    Adds or replaces ``contaminated``, ``n_items``, and the ``item_id`` and ``changed_values`` of the item with the
    highest coverage. Ties are broken by the largest item id.
    """
    best_match = F.max(F.struct("coverage", "item_id", "changed_values")).alias("best")
    per_trace = LookupTable(
        leaks.items.groupBy("trace").agg(F.count("*").alias("n_items"), best_match),
        "trace",
    )
    per_document = LookupTable(
        per_trace.join(leaks.documents).select("row_key", "n_items", "best"), "row_key"
    )
    joined = per_document.join(
        docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    )
    row = (
        F.col("row")
        .withField("contaminated", F.isnotnull("n_items"))
        .withField("n_items", F.coalesce("n_items", F.lit(0)))
        .withField("item_id", F.col("best.item_id"))
        .withField("changed_values", F.col("best.changed_values"))
    )
    return joined.select(row.alias("row")).select("row.*")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a benchmark item, leaving the rest unchanged."""
    leaks = LookupTable(
        find_leaks(docs, benchmark).documents.select("row_key"), "row_key"
    )
    return leaks.join(
        docs.select(row_key().alias("row_key"), F.struct("*").alias("row")), "left_anti"
    ).select("row.*")


def _build_lexicon(items: DataFrame, folder: str) -> Lexicon:
    def hash_words_with_case(chunk: pa.RecordBatch) -> Iterator[dict]:
        _, case_folded, is_capitalised = split_words_with_case(chunk["text"])
        yield {
            "word": string_hashes(case_folded).view(np.int64),
            "capitalised": is_capitalised,
        }

    words = store(
        map_chunks(items, hash_words_with_case, "word long, capitalised boolean"),
        folder,
    )
    return Lexicon(
        *(
            HashFilter.of(words.filter(case).select("word"))
            for case in ("NOT capitalised", "capitalised")
        )
    )


def _extract_windows(
    chunk: pa.RecordBatch,
    templates: Templates,
    width: int,
    hashes: np.ndarray,
    mask: np.ndarray,
) -> dict:
    """Return the windows selected by ``mask`` with their slot values, skipping any that cross a text boundary."""
    starts = np.flatnonzero(mask)
    text_indices = np.searchsorted(templates.bounds, starts, side="right") - 1
    in_bounds = starts + width <= templates.bounds[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    token_indices = starts[:, None] + np.arange(width)
    is_slot = templates.kinds[token_indices] != LITERAL
    slots = templates.kinds[token_indices[is_slot]], templates.values[
        token_indices[is_slot]
    ].view(np.int64)
    return {
        "id": chunk["id"].take(text_indices),
        "key": chunk["key"].take(text_indices),
        "window": hashes[starts].view(np.int64),
        "position": starts - templates.bounds[text_indices],
        "width": np.full(len(starts), width),
        "length": np.diff(templates.bounds)[text_indices],
        "slots": pa.ListArray.from_arrays(
            lengths_to_offsets(is_slot.sum(axis=1)).astype(np.int32),
            pa.StructArray.from_arrays(slots, ["kind", "value"]),
        ),
    }


def _build_traces(matched_windows: DataFrame) -> DataFrame:
    """Collect each document's matching ``windows``, relative to the first one's ``offset``, and hash them as ``trace``.

    ``collect_set`` removes duplicates, so each array is bounded by the length of one document.
    """
    per_document = matched_windows.groupBy(F.col("key").alias("row_key")).agg(
        F.min("id").alias("doc_id"),
        F.min("position").alias("offset"),
        F.sort_array(
            F.collect_set(F.struct("position", "window", "width", "slots"))
        ).alias("windows"),
    )
    relative_windows = F.transform(
        "windows", lambda w: w.withField("position", w["position"] - F.col("offset"))
    )
    return per_document.withColumn("windows", relative_windows).withColumn(
        "trace", F.xxhash64("windows")
    )


def _align_windows(hits: DataFrame) -> DataFrame:
    """Group windows that align an item to the same offset in a trace, and score their substitution consistency.

    Each item window appears at most once per group, so group size is bounded by the item's length.
    """
    substitutions = "zip_with(item_slots, slots, (old, new) -> struct(old.kind, old.value AS old, new.value AS new))"
    alignment_offset = (F.col("position") - F.col("item_position")).alias("place")
    aligned = hits.groupBy(
        "trace", "item_id", "item_key", "item_length", alignment_offset
    ).agg(
        F.min("position").alias("first_token"),
        _collect_array_union(
            "sequence(item_position, item_position + width - 1)", "covered"
        ),
        _collect_array_union(substitutions, "pairs"),
    )
    n_old_values = "size(array_distinct(transform(pairs, pair -> pair.old)))"
    name_pairs = f"filter(pairs, pair -> pair.kind = {NAME})"
    n_name_collisions = f"size({name_pairs}) - size(array_distinct(transform({name_pairs}, pair -> pair.new)))"
    return aligned.selectExpr(
        "* EXCEPT (pairs)",
        f"coalesce(try_divide({n_old_values} - ({n_name_collisions}), size(pairs)), 1D) AS consistency",
        "size(filter(pairs, pair -> pair.old != pair.new)) AS changed_values",
    )


def _aggregate_by_item(alignments: DataFrame) -> DataFrame:
    """Merge an item's alignments within a trace, since insertions and deletions shift the offset of later tokens."""
    matches = alignments.groupBy("trace", "item_id", "item_key", "item_length").agg(
        F.min("first_token").alias("first_token"),
        _collect_array_union("covered", "covered"),
        F.max("changed_values").alias("changed_values"),
    )
    return matches.selectExpr(
        "trace",
        "item_id",
        "first_token",
        "size(covered) AS matched_tokens",
        "size(covered) / item_length AS coverage",
        "changed_values",
    )


def _collect_array_union(array_expr: str, alias: str) -> Column:
    return F.expr(
        f"array_sort(array_distinct(flatten(collect_set({array_expr})))) AS {alias}"
    )
