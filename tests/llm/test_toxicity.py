"""Tests for the recurrent toxicity model. All toxic words are synthetic."""

from random import Random

import numpy as np
import pytest

from somnolake.llm import recurrent
from somnolake.llm.corpus import SCHEMAS, load
from somnolake.llm.queries import toxicity_scores
from somnolake.llm.toxicity import fit_toxicity, score_toxicity
from somnolake.llm.window_classifier import WINDOW_WORDS
from tests.builders import make_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

# These share suffixes with the clean words so that the last character does not leak the label.
TOXIC_WORDS = ["grolbwaka", "grolbwimo", "grolbwoti", "frugdesen"]


def generate_toxic_text(rng: Random, toxic_words: list[str]) -> str:
    return " ".join(
        f"{generate_text(rng, rng.randint(0, 12))} {rng.choice(toxic_words)}"
        for _ in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(9)
    rows = [
        (
            n,
            (
                generate_text(rng, rng.randint(1, 40))
                if n % 5
                else generate_toxic_text(rng, TOXIC_WORDS)
            ),
        )
        for n in range(400)
    ]
    labels = [(n, None, int(n % 5 == 0)) for n in range(400)]
    labels += [
        (0, None, 0),
        (None, None, 1),
        (7, None, None),
        (9001, None, 1),
        (9002, None, 0),
        (12345, None, 1),
    ]
    docs = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS), "toxic")
    return fit_toxicity(docs, make_df(spark, SCHEMAS["labels"], labels))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=weight.shape)
        for name, weight in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1]
    d_logits = np.array([1, -2, 0.5])
    gradients, d_inputs = recurrent.logits_with_gradient(weights, inputs, mask)[1](
        d_logits
    )
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            base_logits = recurrent.logits(weights, inputs, mask)
            values[index] += 1e-7
            delta = d_logits @ (recurrent.logits(weights, inputs, mask) - base_logits)
            assert delta / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_classifies_held_out_sample_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    holdout = (
        toxicity_scores(spark, data_dir)
        .join(load(spark, data_dir, "labels"), "doc_id")
        .where("held_out")
        .toPandas()
    )
    toxic = holdout[holdout.toxic == 1]
    clean = holdout[holdout.toxic == 0]
    assert (toxic.score.to_numpy()[:, None] > clean.score.to_numpy()).mean() > 0.93
    assert toxic.predicted.mean() > 0.8 and clean.predicted.mean() < 0.03


def test_detects_toxic_passages_at_any_offset_and_with_unseen_spellings(spark, model):
    rng = Random(10)
    passage = generate_toxic_text(rng, TOXIC_WORDS)
    words = LONG_TEXT.split()[:5_000]
    texts = [
        " ".join([*words[:offset], passage, *words[offset:]])
        for offset in (0, 2_500, 5_000)
    ]
    texts += [generate_toxic_text(rng, ["GROLBWUMS"]), " ".join(words)]
    scored = collect_records(
        score_toxicity(documents(spark, list(enumerate(texts))), model).orderBy(
            "doc_id"
        )
    )
    assert [row["predicted"] for row in scored] == [1, 1, 1, 1, 0]
    assert all(
        abs(row["window_start"] - offset) < WINDOW_WORDS
        for row, offset in zip(scored, (0, 2_500, 5_000))
    )


def test_scores_edge_case_rows_and_overwrites_conflicting_columns(spark, model):
    scored = collect_records(
        score_toxicity(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "score"), model
        )
    )
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] < 0.3 and row["draw"] == "mine" for row in scored
    )
    assert {
        (row["score"], row["window_start"])
        for row in scored
        if not (row["text"] or "").strip()
    } == {(0, None)}
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("rows", "share"), [([], 0.1), ([(1, "ka mo")], 0.05)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, rows, share):
    fallback_model = fit_toxicity(
        documents(spark, rows), make_df(spark, SCHEMAS["labels"], [(1, 1, 0)])
    )
    assert score_toxicity(
        documents(spark, [(1, "grolbwaka")]), fallback_model
    ).first().score == pytest.approx(share)
