"""Test near-duplicate detection against brute-force pairwise comparison."""

from collections import Counter

import pytest

from somnolake.llm.simhash_copies import cluster_duplicates, text_key
from tests.llm.corpora import documents, with_conflicting_columns
from tests.llm.test_jaccard import brute_force_components, generate_near_duplicates


@pytest.mark.parametrize("tile_places", [256, 7])
def test_links_exactly_the_pairs_with_at_least_80_percent_similarity(
    spark, tile_places
):
    rows = generate_near_duplicates()
    docs = documents(spark, rows)
    clusters = cluster_duplicates(
        with_conflicting_columns(docs, "set_id", "text_key", "terms"), tile_places
    )
    result = docs.select("doc_id", text_key()).join(clusters, "text_key", "left")
    result = result.selectExpr(
        "doc_id", "coalesce(class_id, doc_id)", "coalesce(n_near, 0)"
    )
    expected = Counter(
        (doc_id, cluster_id, neighbour_count)
        for doc_id, _, cluster_id, neighbour_count in brute_force_components(
            rows
        ).elements()
    )
    assert Counter(map(tuple, result.collect())) == expected
