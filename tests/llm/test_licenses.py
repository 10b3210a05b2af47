"""Tests for licence scanning against a brute-force search of every offset and block. The notices are synthetic."""

import re
from random import Random

import pytest

from somnolake.llm.license_templates import PHRASES, TEMPLATES, Template
from somnolake.llm.licenses import scan_licenses, word_frequencies
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    collect_records,
    with_conflicting_columns,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_blocks(words: list[str], percent: int) -> list[tuple]:
    blocks = []
    for template in TEMPLATES:
        template_words = split_words(template.text)
        width, tokens, spans, merged = (
            2 << (len(template_words) - 1).bit_length(),
            {*template_words},
            [],
            [],
        )
        for start in range(len(words)):
            shared = tokens.intersection(words[start : start + width])
            if 100 * len(shared) >= percent * len(tokens):
                end = next(
                    n
                    for n in range(start, start + width + 1)
                    if shared <= {*words[start:n]}
                )
                span_start = next(
                    n for n in range(end, start - 1, -1) if shared <= {*words[n:end]}
                )
                spans.append((span_start, end, len(shared) / len(tokens)))
        for start, end, containment in sorted(spans):
            if merged and start < merged[-1][1]:
                merged[-1] = (
                    merged[-1][0],
                    max(merged[-1][1], end),
                    max(merged[-1][2], containment),
                )
            else:
                merged.append((start, end, containment))
        blocks += [(template.label, *span) for span in merged]
    return sorted(blocks)


@pytest.mark.parametrize("percent", [85, 50])
def test_blocks_and_phrases_match_brute_force(spark, percent):
    rng = Random(4)
    notices = [
        *(template.text for template in TEMPLATES),
        *PHRASES,
        "CC-BY cc\nby",
        "cc byé",
        "all rights",
    ]
    texts = [
        " ".join(
            f"{apply_random_edits(rng, notice, n % 2)} {generate_text(rng, n % 7)}"
            for notice in rng.sample(notices, 3)
        )
        for n in range(150)
    ]
    rows = [
        *enumerate(
            [*texts, "reserved", "general public", f"{LONG_TEXT} ALL RIGHTS RESERVED"]
        ),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_records(
        scan_licenses(
            with_conflicting_columns(documents(spark, rows), "labels", "score"),
            percent=percent,
        )
    )

    assert len(actual) == len(rows)
    for row in actual:
        words = split_words(row["text"])
        ngrams = (
            (n, " ".join(words[n : n + size]))
            for size in (2, 3)
            for n in range(len(words) - size + 1)
        )
        phrase_matches = [
            (n, PHRASES[ngram]) for n, ngram in ngrams if ngram in PHRASES
        ]
        starts = [start for start, _ in phrase_matches]
        base_labels = sorted({label for _, label in phrase_matches})
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            len(words),
            len(phrase_matches),
            ",".join(base_labels),
        )
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert sorted(
            tuple(block.values())[:4] for block in row["blocks"]
        ) == brute_force_blocks(words, percent)
        assert {*base_labels} <= {*row["labels"].split(",")} and (
            row["score"] > 0
        ) == bool(row["labels"])


def test_selects_most_complete_match_among_similar_licenses(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "Creative Commons\nAttribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
        "the GNU Lesser General Public License, version 3": "gpl,lgpl-3.0",
        "under the MIT License or the Apache License, Version 2.0": "apache-2.0,mit",
        "a driving license for the general public": "",
    }
    scanned_df = scan_licenses(documents(spark, list(enumerate(expected))))
    assert dict(scanned_df.select("text", "labels").collect()) == expected


def test_detects_notice_with_inserted_words_at_every_offset(spark):
    header = "General Public License as published by the Free Software Foundation, either version"
    notices = {
        f"GNU {header} 3": "gpl,gpl-3.0",
        f"GNU Lesser {header} 2.1": "gpl,lgpl-2.1",
    }
    expected = {
        f"{'ka ' * n}{notice}{' mo' * 20}": labels
        for notice, labels in notices.items()
        for n in range(17)
    }
    scanned_df = scan_licenses(documents(spark, list(enumerate(expected))))
    assert dict(scanned_df.select("text", "labels").collect()) == expected


def test_word_frequencies_count_all_rows_and_scan_handles_empty_input(spark):
    docs = documents(spark, [(1, "The the"), (1, "The the"), (None, "of"), (2, None)])
    assert word_frequencies(docs, ["of", "the", "gnu"]) == {"of": 1, "the": 4, "gnu": 0}
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(docs, [Template("none", "none", "...")])
