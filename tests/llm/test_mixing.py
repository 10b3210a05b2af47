"""Tests for hierarchical token budget allocation and the prefix sampling that fills each budget."""

from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from somnolake.llm.mixing import Level, Recipe, leaf_budgets, mix
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_records,
    uses_python_udf,
    with_conflicting_columns,
)

MIXTURE_LEVELS = (Level("lang", {"aa": 3, "bb": 1, "off": 0}), Level("source"))


def compute_leaf_budgets(
    spark, tokens_by_leaf: dict[tuple, int], recipe: Recipe
) -> list[int]:
    leaves_df = make_df(
        spark,
        "leaf array<string>, tokens long",
        [(list(leaf), n_tokens) for leaf, n_tokens in tokens_by_leaf.items()],
    )
    budget_by_leaf = {
        tuple(row.leaf): row.budget for row in leaf_budgets(leaves_df, recipe).collect()
    }
    return [budget_by_leaf[leaf] for leaf in tokens_by_leaf]


@pytest.mark.parametrize(
    ("sizes", "epochs", "expected"),
    [
        pytest.param(
            (900, 900, 900, 900),
            1,
            [200, 200, 200, 200, 0],
            id="weights multiply down the tree",
        ),
        pytest.param(
            (50, 900, 900, 900),
            1,
            [50, 275, 275, 200, 0],
            id="siblings make up a shortage",
        ),
        pytest.param(
            (50, 220, 900, 900),
            1,
            [50, 220, 330, 200, 0],
            id="and the one that this causes",
        ),
        pytest.param(
            (50, 100, 150, 900),
            1,
            [50, 100, 150, 500, 0],
            id="only then does it pass an ancestor",
        ),
        pytest.param(
            (50, 100, 900, 900), 1.5, [75, 150, 375, 200, 0], id="epochs add room"
        ),
        pytest.param(
            (10, 20, 30, 40), 2, [20, 40, 60, 80, 0], id="a corpus too small is used up"
        ),
    ],
)
def test_allocates_leaf_budgets(spark, sizes, epochs, expected):
    leaves = [("aa", "x"), ("aa", "y"), ("aa", None), ("bb", "x"), ("off", "x")]
    assert (
        compute_leaf_budgets(
            spark,
            dict(zip(leaves, (*sizes, 900))),
            Recipe(MIXTURE_LEVELS, tokens=800, max_epochs=epochs),
        )
        == expected
    )


def test_size_exponent_smooths_natural_proportions(spark):
    recipe = Recipe([Level("source", size_exponent=0.5)], share=0.2)
    assert compute_leaf_budgets(spark, {("x",): 900, ("y",): 100}, recipe) == [150, 50]
    with pytest.raises(ValueError, match="negative"):
        Level("lang", {"aa": -1})


def test_fills_leaf_budgets_with_full_epochs_then_shortest_prefix(spark):
    rng = Random(3)
    leaves = [("aa", "hot")] * 10 + [
        ("aa", "small"),
        ("bb", "hot"),
        ("bb", None),
        (None, "x"),
        ("off", "x"),
    ]
    rows = [
        (n, generate_text(rng, rng.randint(0, 40)), *rng.choice(leaves))
        for n in range(900)
    ]
    rows += rows[:30] + [(doc_id, text, "bb", "odd") for doc_id, text in EDGE_CASE_ROWS]
    recipe = Recipe(MIXTURE_LEVELS, tokens=14_000, max_epochs=2.5, seed=5)
    docs = with_conflicting_columns(
        documents(spark, rows), "epoch", "leaf", "n_tokens", "cutoff"
    )

    mixed_df = mix(docs, recipe)
    actual = collect_records(mixed_df)
    assert not uses_python_udf(mixed_df) and {row["cutoff"] for row in actual} == {
        "mine"
    }
    budget_by_leaf = {tuple(row["leaf"]): row["leaf_budget"] for row in actual}
    assert (
        sum(budget_by_leaf.values()) == pytest.approx(14_000, abs=3)
        and ("off", "x") not in budget_by_leaf
    )

    sort_keys = (
        F.xxhash64(F.lit(5), F.lit(epoch).cast("long"), F.xxhash64("doc_id", "text"))
        for epoch in range(3)
    )
    candidates_by_leaf = defaultdict(list)
    expected = Counter()
    for doc in docs.select(
        "doc_id", "text", "lang", "source", F.array(*sort_keys).alias("draws")
    ).collect():
        if n_tokens := len((doc.text or "").encode().split()):
            candidates_by_leaf[doc.lang, doc.source] += [
                (order, n_tokens, doc.doc_id) for order in enumerate(doc.draws)
            ]
    for leaf, remaining_budget in budget_by_leaf.items():
        for (epoch, _), ties in groupby(
            sorted(candidates_by_leaf[leaf], key=lambda entry: entry[0]),
            lambda entry: entry[0],
        ):
            for _, n_tokens, doc_id in ties if remaining_budget > 0 else ():
                expected[doc_id, epoch] += 1
                remaining_budget -= n_tokens
    assert Counter((row["doc_id"], row["epoch"]) for row in actual) == expected
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_empty_input_returns_no_rows(spark):
    assert mix(documents(spark, []), Recipe(MIXTURE_LEVELS)).collect() == []
