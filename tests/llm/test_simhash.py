"""Test SimHash against a reference per-bit majority vote, and its block index against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from somnolake.llm.simhash import (
    cluster_fingerprints,
    find_near_fingerprint_pairs,
    simhash,
)
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    collect_records,
    uses_python_udf,
    compute_component_ids,
    with_conflicting_columns,
)

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def generate_clustered_fingerprints(rng: Random) -> list[int]:
    centres = [rng.getrandbits(64) for _ in range(6)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 4)))
        for _ in range(400)
    )
    return [
        (rng.choice(centres + centres[:1] * 3) ^ mask) - 2**63 for mask in flip_masks
    ]


def test_simhash_weights_terms_by_frequency(spark):
    rng = Random(6)
    texts = [
        *(generate_text(rng, size) for size in (1, 2, 126, 127, 128, 129, 600)),
        "ka " * 400 + "mo ru",
        "",
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    term_hashes = F.expr(
        "transform(array_remove(split(coalesce(text, ''), ' '), ''), word -> xxhash64(xxhash64(word)))"
    )
    for fingerprint, hashes in docs.select(
        simhash("text", width=1), term_hashes
    ).collect():
        votes = [
            sum(1 if term_hash >> bit & 1 else -1 for term_hash in hashes)
            for bit in range(64)
        ]
        assert fingerprint % 2**64 == sum(
            1 << bit for bit, vote in enumerate(votes) if vote > 0
        )


def test_hamming_distance_increases_with_edits_anywhere_in_text(spark):
    rng = Random(7)
    text = generate_text(rng, 4_000)
    unrelated = generate_text(rng, 4_000)
    texts = [
        text,
        text.upper().replace(" ", "\n "),
        apply_random_edits(rng, text, 3),
        f"{text} {unrelated}",
        unrelated,
    ]
    fingerprints_df = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]).select(
        "text", simhash("text")
    )
    fingerprints = dict(fingerprints_df.collect())
    same, near, half, far = (
        hamming_distance(fingerprints[text], fingerprints[variant])
        for variant in texts[1:]
    )
    assert (
        same == 0
        and near <= 4
        and near < half < far
        and not uses_python_udf(fingerprints_df)
    )
    assert (
        fingerprints[None] == fingerprints[""] == fingerprints[" \t\r\n"] == 0
        and fingerprints["yashi noka"] != fingerprints["kamo ruti senno"]
    )


@pytest.mark.parametrize(
    ("radius", "key_blocks", "tile_size"), [(3, 3, 512), (3, 1, 8), (5, 2, 16)]
)
def test_finds_each_pair_within_radius_exactly_once(
    spark, radius, key_blocks, tile_size
):
    fingerprints = sorted(set(generate_clustered_fingerprints(Random(radius))))
    pairs = find_near_fingerprint_pairs(
        make_df(spark, FINGERPRINT_SCHEMA, list(enumerate(fingerprints))),
        radius,
        key_blocks,
        tile_size,
    )
    assert sorted(map(tuple, pairs.collect())) == [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert not uses_python_udf(pairs)


def test_clustering_is_transitive_and_counts_duplicates(spark):
    fingerprints = generate_clustered_fingerprints(Random(8))
    rows = [
        *enumerate(fingerprints),
        (0, fingerprints[0]),
        (None, fingerprints[1]),
        (None, 12345),
        (900, None),
        (901, None),
    ]
    fingerprint_by_index = {
        index: fingerprint
        for index, (_, fingerprint) in enumerate(rows)
        if fingerprint is not None
    }
    neighbours = [
        [
            j
            for j, y in fingerprint_by_index.items()
            if i != j and x and hamming_distance(x, y) <= 3
        ]
        for i, (_, x) in enumerate(rows)
    ]
    ids = [doc_id for doc_id, _ in rows]
    actual = collect_records(
        cluster_fingerprints(
            with_conflicting_columns(
                make_df(spark, FINGERPRINT_SCHEMA, rows), "class_id", "copies"
            )
        )
    )
    expected = Counter(
        zip(ids, compute_component_ids(ids, neighbours), map(len, neighbours))
    )
    assert (
        Counter((row["doc_id"], row["class_id"], row["n_near"]) for row in actual)
        == expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_fingerprints(make_df(spark, FINGERPRINT_SCHEMA, [])).collect() == []
