"""Tests for the prefix-tree Jaccard similarity join against a brute-force all-pairs reference."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from somnolake.llm import prefix_tree
from somnolake.llm.jaccard import cluster_by_jaccard, remove_near_duplicates
from somnolake.llm.queries import near_duplicate_clusters
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    collect_records,
    compute_component_ids,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force_components(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> Counter:
    ids = [row[0] for row in rows]
    shingle_sets = [get_shingles(row[1], width) for row in rows]
    neighbours = [[] for _ in rows]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if 100 * min(len(left), len(right)) >= percent * max(
                len(left), len(right)
            ) and meets_jaccard_threshold(left, right, percent):
                neighbours[i].append(j)
                neighbours[j].append(i)
    return Counter(
        zip(
            ids,
            map(len, shingle_sets),
            compute_component_ids(ids, neighbours),
            map(len, neighbours),
        )
    )


def generate_near_duplicates() -> list[tuple]:
    rng = Random(1)
    boilerplate, texts = generate_text(rng, 12), []
    for n_variants, n_words in ((120, 90), (12, 200), (12, 40), (3, 700)):
        original = generate_text(rng, n_words)
        texts += [
            f"{boilerplate}\n{apply_random_edits(rng, original, rng.randint(0, 4))}"
            for _ in range(n_variants)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 8))
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(0, 5))}" for _ in range(40)
    ]
    texts += [
        texts[0].upper(),
        texts[0].replace(" ", "\x0b"),
        apply_random_edits(rng, LONG_TEXT, 200),
    ]
    return [*zip(rng.sample(range(-50, 900), len(texts)), texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("width", "percent", "block_sets"), [(5, 80, 1000), (5, 80, 7), (2, 55, 16)]
)
def test_clusters_and_link_counts_match_brute_force_for_any_block_size(
    spark, width, percent, block_sets
):
    rows = generate_near_duplicates()
    docs = with_conflicting_columns(
        documents(spark, rows), "n_shingles", "tokens", "set_id"
    )
    actual = (
        cluster_by_jaccard(docs, width, percent, block_sets).select(*COLUMNS).collect()
    )
    assert Counter(map(tuple, actual)) == brute_force_components(rows, width, percent)


def test_near_duplicate_clusters_match_brute_force_on_sample_corpus(spark, test_data):
    table = pq.read_table(test_data / "sf0.001" / "documents.parquet").to_pydict()
    actual = near_duplicate_clusters(spark, str(test_data / "sf0.001")).collect()
    assert Counter(map(tuple, actual)) == brute_force_components(
        list(zip(table["doc_id"], table["text"]))
    )


def test_keeps_one_row_per_cluster_and_threshold_is_inclusive(spark):
    rows = [
        (3, "a b c d e f g h"),
        (2, "a b c d e f g h i"),
        (5, "p q r s t u v"),
        (4, "p q r s t u v w"),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_records(deduplicated_df)
    ) == Counter(set(rows[1:]))


def test_counts_every_copy_of_heavily_duplicated_rows(spark):
    rows = (
        [(7, "a b c d e f g h")] * 1_500
        + [(None, None)] * 1_200
        + [(2, "a b c d e f g h i")]
    )
    actual = Counter(
        map(
            tuple, cluster_by_jaccard(documents(spark, rows)).select(*COLUMNS).collect()
        )
    )
    assert actual == {
        (7, 4, 2, 1_500): 1_500,
        (None, 0, None, 0): 1_200,
        (2, 5, 2, 1_500): 1,
    }


def test_links_isolated_exact_duplicates_regardless_of_count(spark):
    rows = (
        [(7, "a b c d e f g h")] * 1_500
        + [(None, "p q r s t u")] * 1_001
        + [(3, "k l m")] * 1_000
        + [(1, "x y")]
    )
    actual = Counter(
        map(
            tuple, cluster_by_jaccard(documents(spark, rows)).select(*COLUMNS).collect()
        )
    )
    assert actual == {
        (7, 4, 7, 1_499): 1_500,
        (None, 2, None, 1_000): 1_001,
        (3, 1, 3, 999): 1_000,
        (1, 1, 1, 0): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicates(documents(spark, [])).collect() == []


@settings(max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=12),
    st.integers(1, 100),
)
def test_prefix_tree_matches_brute_force(token_sets, percent):
    token_arrays = [np.array(sorted(tokens)) for tokens in token_sets]
    sizes = np.array([len(tokens) for tokens in token_sets])
    indexed_ids = range(0, len(token_sets), 2)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "MEMBERSHIP_BYTES", 40)
        matches = list(
            prefix_tree.PrefixTree(token_arrays[::2], sizes[::2]).similar(
                token_arrays, sizes, percent
            )
        )
    expected = [
        (i, j)
        for i in indexed_ids
        for j in range(len(token_sets))
        if meets_jaccard_threshold(token_sets[i], token_sets[j], percent)
    ]
    assert (
        sorted(
            (indexed_ids[leaf], probe) for leaf, probes in matches for probe in probes
        )
        == expected
    )
