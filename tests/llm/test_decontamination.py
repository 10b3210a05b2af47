"""Tests for detecting benchmark items, verbatim or with substituted values. The questions are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from somnolake.llm.decontamination import decontaminate, find_leaks, flag_contamination
from somnolake.llm.hash_filter import HashFilter
from somnolake.llm.queries import benchmark_leaks
from tests.builders import make_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

QUESTION = "{} walks {} {} to school, and {} walks {} {} more than {} does. How far does {} walk to get there?"
ITEM = QUESTION.format("Tom", 3, "miles", "Anna", 2, "miles", "Tom", "Anna")
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, "Which river flows through Vienna?"),
    (3, "the end"),
    (4, None),
    (None, ""),
]
ITEMS.append((5, "12 km 7 kg 30 cm 4 mm 9 ml"))

# Maps each case to its text and the expected (item id, number of changed values), or None if it is not a leak.
CONTAMINATION_CASES = {
    "verbatim": (ITEM, (1, 0)),
    "in capitals": (ITEM.upper(), (1, 0)),
    "lower case, other punctuation": (
        ITEM.lower().replace(" ", " — ").replace(",", "”"),
        (1, 0),
    ),
    "other values": (
        QUESTION.format(
            "Priya", "1,250.5", "km", "Omar", "twenty five", "km", "Priya", "Omar"
        ),
        (1, 5),
    ),
    "a word put in": (ITEM.replace("than", "than little"), (1, 0)),
    "the first half": (" ".join(ITEM.split()[:14]), (1, 0)),
    "at the end of a long text": (f"{LONG_TEXT} {ITEM}", (1, 0)),
    "a short item": ("Which river flows through Budapest?", (2, 1)),
    "figures, verbatim": ("12 km 7 kg 30 cm 4 mm 9 ml", (5, 0)),
    "other figures": ("11 km 8 kg 31 cm 5 mm 2 ml", None),
    "names that do not recur": (
        QUESTION.format("Priya", 3, "miles", "Omar", 2, "miles", "Lena", "Igor"),
        None,
    ),
    "one name for two": (
        QUESTION.format("Omar", 3, "miles", "Omar", 2, "miles", "Omar", "Omar"),
        None,
    ),
    "one window only": (" ".join(ITEM.split()[-8:]), None),
    "a common phrase": ("and that was the end", None),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(spark, "item_id long, text string", ITEMS)


@pytest.fixture(scope="module")
def flagged(spark, benchmark) -> list[dict]:
    rng = Random(2)
    rows = [
        (n, f"{generate_text(rng, 9)} {text} {generate_text(rng, n % 2)}")
        for n, (text, _) in enumerate(CONTAMINATION_CASES.values())
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + EDGE_CASE_ROWS), "item_id", "n_items", "window"
    )
    return collect_records(flag_contamination(docs, find_leaks(docs, benchmark)))


@pytest.mark.parametrize("case", CONTAMINATION_CASES)
def test_flags_expected_contamination(flagged, case):
    (row,) = (
        row for row in flagged if row["doc_id"] == list(CONTAMINATION_CASES).index(case)
    )
    assert (
        (row["item_id"], row["changed_values"]) if row["contaminated"] else None
    ) == CONTAMINATION_CASES[case][1]
    assert row["n_items"] == row["contaminated"]


def test_edge_case_rows_are_preserved_and_not_flagged(flagged):
    edge_case_rows = [
        row for row in flagged if row["doc_id"] not in range(len(CONTAMINATION_CASES))
    ]
    assert [(row["contaminated"], row["row_key"]) for row in edge_case_rows] == [
        (False, "mine")
    ] * len(EDGE_CASE_ROWS)


def test_drops_only_contaminated_rows_and_windows_do_not_span_documents(
    spark, benchmark
):
    clean_rows = [
        (1, "Which river flows"),
        (2, "through Vienna?"),
        (7, "fine"),
        (None, "fine"),
        (8, None),
        (8, None),
    ]
    docs = (
        documents(spark, [*clean_rows, (7, ITEM), (None, ITEM), (None, ITEM)])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert Counter(
        tuple(row[:2]) for row in decontaminate(docs, benchmark).collect()
    ) == Counter(clean_rows)


def test_shared_preamble_does_not_cause_join_explosion(spark):
    rng = Random(3)
    preamble = (
        "read the question below with care and then choose the answer that fits it best"
    )
    items = make_df(
        spark,
        "item_id long, text string",
        [(n, f"{preamble} {generate_text(rng, 20, 'cc')}") for n in range(40)],
    )
    docs = documents(
        spark,
        [
            (n, f"{generate_text(rng, n)} {preamble} {generate_text(rng, 200)}")
            for n in range(150)
        ],
    )
    leaks = find_leaks(docs, items)
    assert (leaks.documents.count(), leaks.items.count()) == (150, 40)
    pairs = (
        leaks.matches()
        .select("doc_id", "item_id", "first_token", "matched_tokens")
        .collect()
    )
    assert sorted(pairs) == [
        (doc_id, item_id, doc_id, len(preamble.split()))
        for doc_id in range(150)
        for item_id in range(40)
    ]
    assert (
        flag_contamination(docs, leaks).select("n_items", "item_id").collect()
        == [(40, 39)] * 150
    )


def test_empty_corpus_or_benchmark_has_no_matches(spark, benchmark):
    assert find_leaks(documents(spark, []), benchmark).matches().collect() == []
    assert decontaminate(documents(spark, [(1, ITEM)]), benchmark.limit(0)).count() == 1


def test_benchmark_leaks_flags_only_documents_containing_an_item(spark, test_data):
    docs, items = (
        pq.read_table(test_data / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "benchmark")
    )
    passages = [text.upper() for text in items["text"].to_pylist()]
    expected = {
        doc["doc_id"]: any(passage in doc["text"].upper() for passage in passages)
        for doc in docs.to_pylist()
    }
    actual = (
        benchmark_leaks(spark, str(test_data / "sf0.01"))
        .select("doc_id", "contaminated")
        .collect()
    )
    assert dict(actual) == expected and any(expected.values())


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    inserted_hashes, other_hashes = np.random.default_rng(0).integers(
        0, 2**64, (2, 20_000), np.uint64
    )
    hash_filter = HashFilter.of(
        make_df(spark, "hash long", list(zip(inserted_hashes.view(np.int64).tolist())))
    )
    assert (
        hash_filter.holds(inserted_hashes).all()
        and hash_filter.holds(other_hashes).mean() < 0.001
    )
