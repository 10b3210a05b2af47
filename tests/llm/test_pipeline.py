"""Stage-by-stage and end-to-end tests for the corpus pipeline."""

import zlib
from collections import Counter
from random import Random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from somnolake.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS, store
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    apply_random_edits,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

PASSAGE = generate_text(Random(1000), 20)


def test_each_stage_processes_previous_stage_output(spark, tokenizers, tmp_path):
    clean_rows = [
        (n, generate_text(Random(n), 120, lang), lang, f"src{n % 4}")
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    injected_rows = [
        (100, clean_rows[0][1], "bb", None),
        (101, apply_random_edits(Random(0), clean_rows[1][1], 1), None, "src1"),
        (102, f"{generate_text(Random(102), 80)} {PASSAGE}", "aa", "src1"),
    ]
    make_df(spark, SCHEMAS["benchmark"], [(1, PASSAGE)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = documents(spark, clean_rows + injected_rows + EDGE_CASE_ROWS)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = store(
            stage(
                spark,
                with_conflicting_columns(docs, "score", "epoch", "start"),
                str(tmp_path),
            )
        )
        stage_outputs.append(collect_records(docs))

    assert all(tuple(rows[0]) == DOCUMENT_COLUMNS for rows in stage_outputs[:-1])
    identified, deduplicated, decontaminated, mixed, tokenized = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )
    assert {*range(90), 100, 101, 102, 9007, None} <= {*identified} and not {
        9001,
        9002,
        9003,
        9004,
    } & {*identified}
    assert {
        row["doc_id"]: row["lang"]
        for row in stage_outputs[0]
        if row["doc_id"] in (100, 101)
    } == {100: "aa", 101: "bb"}
    assert identified - deduplicated == Counter(
        [100, 101, 9008]
    ) and deduplicated - decontaminated == Counter([102])
    assert (
        {*mixed} <= {*decontaminated} and mixed != decontaminated and tokenized == mixed
    )

    tokenizer = Tokenizer.from_file(str(tokenizers / "word_bpe_49k.json"))
    expected_token_ids = (
        [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        for row in stage_outputs[3]
    )
    assert sorted(row["ids_crc32"] for row in stage_outputs[4]) == sorted(
        zlib.crc32(np.array(ids, "<u4")) for ids in expected_token_ids
    )


def test_pipeline_handles_empty_corpus(spark, tokenizers, tmp_path):
    for name in ("documents", "benchmark"):
        make_df(spark, SCHEMAS[name], []).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.collect() == []
    )
