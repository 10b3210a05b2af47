"""Detect licence notices using phrase matching and an exact set-similarity join against notice templates."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.llm.containment import Match, TemplateIndex
from somnolake.llm.license_templates import PHRASES, TEMPLATES, Template
from somnolake.llm.tasks import annotate, map_chunks, sanitised_text
from somnolake.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    make_translation_table,
    split_words,
)

CONTAINMENT_PERCENT = 85
LOWERCASE_TABLE = make_translation_table(NOT_ALPHANUMERIC, lower=True)

SCAN_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "blocks array<struct<label: string, start_word: long, end_word: long, containment: double, is_best: boolean>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Annotate each row with the licence notices in its full text. The corpus is read twice and never shuffled.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased.

    - ``n_words``: the word count.
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of ``phrases`` matches, the zero-based
      word positions at which the first and last start, and their labels.
    - ``blocks``: every word span, at any offset, containing at least ``percent`` of a template's distinct words. Each
      is trimmed to its matching words, and ``is_best`` unless an overlapping block matches a template of the same
      family with higher containment, or a longer template with equal containment. Overlapping blocks of the same
      template are then merged; the result takes their maximum containment and is best if any of them is.
    - ``labels``: the labels of all phrase matches and best blocks, deduplicated, sorted and comma-separated.
    - ``score``: the maximum containment; a phrase match counts as 1.

    Texts without a notice, including null or empty ones, get empty labels and blocks, null positions and score 0.
    Duplicate rows and other columns are preserved, but existing columns with the names above are replaced.
    """
    wordings = [*(template.text for template in templates), *phrases]
    if not 0 < percent <= 100 or not all(map(_tokenize, wordings)):
        raise ValueError(
            "percent must be above 0 and at most 100, and every template and phrase needs a word"
        )
    frequencies = word_frequencies(
        docs, sorted({word for wording in wordings for word in _tokenize(wording)})
    )
    scanner = _Scanner(
        sorted(frequencies, key=frequencies.get), templates, phrases, percent
    )
    return annotate(docs, SCAN_SCHEMA, scanner.scan)


def word_frequencies(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """Count the occurrences of each vocabulary word across the corpus."""

    def count_words(chunk: pa.RecordBatch) -> Iterator[dict]:
        counts = np.bincount(
            _lookup_ranks(split_words(chunk["text"], LOWERCASE_TABLE), vocabulary)
        )
        yield {"rank": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_chunks(
        docs.select(sanitised_text().alias("text")),
        count_words,
        "rank long, count long",
    )
    totals = dict(partial_counts.groupBy("rank").agg(F.sum("count")).collect())
    return {word: totals.get(rank, 0) for rank, word in enumerate(vocabulary)}


def _tokenize(wording: str) -> list[str]:
    return [
        word.decode() for word in wording.encode().translate(LOWERCASE_TABLE).split()
    ]


def _lookup_ranks(words: Words, vocabulary: Sequence[str]) -> np.ndarray:
    """Return each word's vocabulary index, or ``len(vocabulary)`` for out-of-vocabulary words."""
    indices = pc.index_in(words.vocabulary, pa.array(vocabulary, words.vocabulary.type))
    return indices.fill_null(len(vocabulary)).to_numpy()[words.codes]


class _Scanner:
    def __init__(
        self,
        words_by_rarity: list[str],
        templates: Sequence[Template],
        phrases: Mapping[str, str],
        percent: int,
    ) -> None:
        ranks = {word: rank for rank, word in enumerate(words_by_rarity)}
        self.vocabulary = words_by_rarity
        self.templates = templates
        self.phrases = [
            (label, [ranks[word] for word in _tokenize(phrase)])
            for phrase, label in phrases.items()
        ]
        template_ranks = [
            [ranks[word] for word in _tokenize(template.text)] for template in templates
        ]
        self.index = TemplateIndex(template_ranks, len(ranks), percent)

    def scan(self, texts: pa.Array) -> dict[str, object]:
        words = split_words(texts, LOWERCASE_TABLE)
        ranks = _lookup_ranks(words, self.vocabulary)
        phrase_starts, base_labels, matches = ([[] for _ in texts] for _ in range(3))
        for text_index, start, label in self._phrase_places(ranks, words.bounds):
            phrase_starts[text_index].append(start)
            base_labels[text_index].append(label)
        for match in self.index.matches(ranks, words.bounds):
            matches[match.text].append(match)

        blocks = [self._blocks(sorted({*text_matches})) for text_matches in matches]
        best_labels = (
            [block["label"] for block in text_blocks if block["is_best"]]
            for text_blocks in blocks
        )
        containments = (
            max((block["containment"] for block in text_blocks), default=0.0)
            for text_blocks in blocks
        )
        return {
            "n_words": words.counts,
            "n_base": [len(starts) for starts in phrase_starts],
            "first_word": [min(starts, default=None) for starts in phrase_starts],
            "last_word": [max(starts, default=None) for starts in phrase_starts],
            "base_labels": [",".join(sorted({*labels})) for labels in base_labels],
            "labels": [
                ",".join(sorted({*base, *best}))
                for base, best in zip(base_labels, best_labels)
            ],
            "score": [
                1.0 if starts else containment
                for starts, containment in zip(phrase_starts, containments)
            ],
            "blocks": blocks,
        }

    def _phrase_places(
        self, ranks: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, str]]:
        for label, phrase in self.phrases:
            starts = np.flatnonzero(ranks == phrase[0])
            text_indices = np.searchsorted(bounds, starts, side="right") - 1
            in_bounds = starts + len(phrase) <= bounds[text_indices + 1]
            starts = starts[in_bounds]
            text_indices = text_indices[in_bounds]
            mask = (ranks[starts[:, None] + np.arange(len(phrase))] == phrase).all(
                axis=1
            )
            for text_index, start in zip(
                text_indices[mask].tolist(),
                (starts - bounds[text_indices])[mask].tolist(),
            ):
                yield text_index, start, label

    def _blocks(self, matches: list[Match]) -> list[dict]:
        """Merge one text's matches into blocks, tracking the best score per template family and word position."""
        scores = [
            (match.shared / self.index.sizes[match.template], match.shared)
            for match in matches
        ]
        keys_per_match = [
            [
                (self.templates[match.template].family, position)
                for position in range(match.start, match.end)
            ]
            for match in matches
        ]
        best_scores = defaultdict(tuple)
        for score, keys in zip(scores, keys_per_match):
            best_scores.update({key: max(best_scores[key], score) for key in keys})
        blocks, last_block_by_template = [], {}
        for match, score, keys in zip(matches, scores, keys_per_match):
            fields = {
                "end_word": match.end,
                "containment": score[0],
                "is_best": all(best_scores[key] == score for key in keys),
            }
            block = last_block_by_template.get(match.template)
            if block and match.start < block["end_word"]:
                block.update(
                    {name: max(block[name], value) for name, value in fields.items()}
                )
            else:
                blocks.append(
                    {
                        "label": self.templates[match.template].label,
                        "start_word": match.start,
                        **fields,
                    }
                )
                last_block_by_template[match.template] = blocks[-1]
        return blocks
