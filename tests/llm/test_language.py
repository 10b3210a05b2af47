"""Tests for compression-based language identification."""

from random import Random

import pytest

from somnolake.llm.corpus import load
from somnolake.llm.language import fit_dictionaries, identify_language
from somnolake.llm.queries import language_predictions
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (n, generate_text(Random(n), 150, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 20 + ["bb"])
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(
        documents(
            spark, [*TRAINING_ROWS, *EDGE_CASE_ROWS, (1, "...", "dd"), (2, None, "aa")]
        )
    )


def test_accuracy_on_held_out_sample_documents(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    held_out_df = (
        language_predictions(spark, data_dir)
        .join(load(spark, data_dir, "documents"), "doc_id")
        .filter("held_out")
    )
    accuracy, rejection_rate, n_docs = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))", "count(*)"
    ).first()
    assert accuracy > 0.97 and rejection_rate < 0.02 and n_docs > 150


def test_dictionaries_ignore_row_order_and_duplicates_and_list_most_common_language_first(
    spark, dictionaries
):
    assert list(dictionaries) == ["aa", "bb", "cc"]
    assert fit_dictionaries(documents(spark, TRAINING_ROWS[::-1] * 2)) == dictionaries
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_dictionaries(documents(spark, TRAINING_ROWS), max_languages=2)


def test_scores_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    rng = Random(99)
    texts = [
        f"{generate_text(rng, 2_000, 'aa')} {generate_text(rng, 20_000, 'cc')}",
        generate_text(rng, 30, "bb").upper().replace(" ", "!! "),
        "это совсем другой язык, которого никто не учил",
    ]
    predictions = collect_records(
        identify_language(
            documents(spark, list(enumerate(texts))), dictionaries
        ).orderBy("doc_id")
    )
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        ("cc", False),
        ("bb", False),
        ("aa", True),
    ]


def test_preserves_edge_case_rows_and_overwrites_conflicting_columns(
    spark, dictionaries
):
    predictions = collect_records(
        identify_language(
            with_conflicting_columns(
                documents(spark, EDGE_CASE_ROWS), "score", "rejected"
            ),
            dictionaries,
        )
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 and row["key"] == "mine" for row in predictions
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letter and (
            has_letter or row["rejected"]
        )


def test_handles_single_dictionary_no_dictionaries_and_empty_input(spark, dictionaries):
    docs = documents(spark, [(1, generate_text(Random(7), 40))])
    assert identify_language(docs, {"aa": dictionaries["aa"]}).select(
        "lang_pred", "rejected"
    ).first() == ("aa", False)
    assert fit_dictionaries(documents(spark, [])) == {}
    assert identify_language(docs, {}).select(
        "lang_pred", "score", "rejected"
    ).first() == ("und", 0.0, True)
    assert identify_language(documents(spark, []), dictionaries).collect() == []
