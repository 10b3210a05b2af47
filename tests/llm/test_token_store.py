"""Test that token stores round-trip the exact token IDs from tokenizing each full document."""

import json
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from somnolake.llm import encoder
from somnolake.llm.token_store import read_index, read_token_store, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 2
ROWS = [
    *((n * 7 % 400, generate_text(Random(n), n % 40, "bb")) for n in range(400)),
    *EDGE_CASE_ROWS,
    (-5, "a<|endoftext|>b It's"),
]


def encode_with_eos(
    tokenizer: Tokenizer, text: str | None, eos_token_id: int = EOS_TOKEN_ID
) -> tuple[int, ...]:
    return (*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id)


@pytest.fixture(scope="module")
def by_words(tokenizers) -> tuple[encoder.Encoder, Tokenizer]:
    tokenizer_json = (tokenizers / "word_bpe_49k.json").read_text()
    return encoder.Encoder(tokenizer_json, EOS_TOKEN_ID), Tokenizer.from_str(
        tokenizer_json
    )


@pytest.fixture(scope="module")
def written(spark, tokenizers, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("token store")
    write_token_store(
        documents(spark, ROWS),
        str(store_dir),
        str(tokenizers / "word_bpe_49k.json"),
        EOS_TOKEN_ID,
    )
    return store_dir


@pytest.mark.parametrize(
    ("name", "end"),
    [("word_bpe_49k.json", EOS_TOKEN_ID), ("byte_bpe_50k.json", 70_000)],
)
def test_round_trips_all_rows_in_doc_id_order(spark, tokenizers, tmp_path, name, end):
    docs = with_conflicting_columns(documents(spark, ROWS), "start", "shard")
    write_token_store(
        docs, str(tmp_path), str(tokenizers / name), end, shard_text_bytes=60_000
    )
    records = collect_records(read_token_store(spark, str(tmp_path)).orderBy("start"))

    tokenizer = Tokenizer.from_file(str(tokenizers / name))
    actual = Counter(
        (row["doc_id"], tuple(np.frombuffer(row["ids"], "<u4").tolist()))
        for row in records
    )
    assert actual == Counter(
        (doc_id, encode_with_eos(tokenizer, text, end)) for doc_id, text in ROWS
    )
    assert [row["doc_id"] for row in records] == [
        *sorted(row[0] for row in ROWS if row[0] is not None),
        None,
        None,
    ]
    assert [row["start"] for row in records] == [
        0,
        *accumulate(row["n_tokens"] for row in records[:-1]),
    ]


def test_frame_is_readable_without_spark_and_dictionary_improves_compression(
    spark, written, by_words
):
    index_df = read_index(spark, str(written)).filter("doc_id = 210")
    entry = index_df.first()
    manifest = json.loads((written / "manifest.json").read_text())
    frame = (written / "shards" / entry.shard).read_bytes()[entry.offset :][
        : entry.n_bytes
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (written / "dictionary.zdict").read_bytes()
    )
    token_bytes = zstandard.ZstdDecompressor(dictionary).decompress(frame)

    assert tuple(np.frombuffer(token_bytes, manifest["dtype"])) == encode_with_eos(
        by_words[1], dict(ROWS)[210]
    )
    assert len(frame) < 0.8 * len(
        zstandard.ZstdCompressor(write_checksum=True).compress(token_bytes)
    )
    (row,) = read_token_store(spark, str(written), index_df).collect()
    assert (row.doc_id, row.n_tokens) == (210, len(token_bytes) // 2)


def test_dictionary_training_includes_suffixes_of_long_texts(
    spark, tokenizers, tmp_path, by_words
):
    suffix = generate_text(Random(-1), 300, "cc")
    rows = [(n, f"{generate_text(Random(n), 500)} {suffix}") for n in range(100)]
    write_token_store(
        documents(spark, rows),
        str(tmp_path),
        str(tokenizers / "word_bpe_49k.json"),
        EOS_TOKEN_ID,
    )
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zdict").read_bytes()
    )
    (token_bytes,) = by_words[0].serialise(pa.array([suffix]))
    assert len(
        zstandard.ZstdCompressor(dict_data=dictionary).compress(token_bytes)
    ) < 0.5 * len(zstandard.compress(token_bytes))


def test_rejects_overwrite_and_dictionary_checksum_mismatch(spark, tokenizers, written):
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, []),
            str(written),
            str(tokenizers / "word_bpe_49k.json"),
            EOS_TOKEN_ID,
        )
    mismatched_index = read_index(spark, str(written)).selectExpr(
        "* EXCEPT (dictionary_sha256)", "'0' AS dictionary_sha256"
    )
    with pytest.raises(PythonException, match="not the one"):
        read_token_store(spark, str(written), mismatched_index).collect()


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_stores_corpus_too_small_to_train_dictionary(spark, tokenizers, tmp_path, rows):
    write_token_store(
        documents(spark, rows),
        str(tmp_path),
        str(tokenizers / "word_bpe_49k.json"),
        EOS_TOKEN_ID,
    )
    assert read_token_store(spark, str(tmp_path)).collect() == [
        (1, 0, 1, b"\2\0\0\0")
    ] * len(rows)


@settings(max_examples=300)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \t\n\x0b\x1c\x85\xa0'sStΣİ.1́")
            | st.characters(codec="utf-8")
        )
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(by_words, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoder, "REMEMBERED_WORDS", 50)
        patch.setattr(encoder, "FORGET_AFTER", 200)
        serialised = by_words[0].serialise(pa.array(texts, pa.string()))
    assert [tuple(np.frombuffer(token_bytes, "<u2")) for token_bytes in serialised] == [
        encode_with_eos(by_words[1], text) for text in texts
    ]
