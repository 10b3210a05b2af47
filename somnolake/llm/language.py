"""Compression-based language identification: a text compresses best with the dictionary for its language."""

import itertools
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.llm.tasks import annotate, sanitised_text
from somnolake.llm.words import SPACE, make_translation_table, utf8_bytes

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 512
DICTIONARY_BYTES = 2**16
MAX_LANGUAGES = 256
MIN_MARGIN = 0.02

EXCERPT_CHARACTERS = 1_024
SNIPPET_BYTES = 128
# Compress long texts in chunks. Otherwise back-references into the text itself would mask the dictionary's effect.
PIECE_BYTES = 2_048
# Zstandard leaves a chunk uncompressed if the saving is small. Padding forces it to compress even a single word.
PADDING = bytes(64)
LETTER_PATTERN = r"\p{L}"
LETTERS_ONLY_TABLE = make_translation_table(rb"[^A-Za-z\x80-\xff]", lower=True)

PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


def fit_dictionaries(
    labelled: DataFrame,
    sample_size: int = SAMPLE_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from snippets of up to ``sample_size`` of its texts.

    One text is sampled from each of ``sample_size`` hash buckets, so row order and duplicates have no effect and
    frequent languages cause no task skew. Rows without a language or any letters are ignored, as are texts whose
    label the rest of the sample contradicts. More than ``max_languages`` labels raise an error, which bounds the
    data collected and broadcast. Languages are returned in descending order of frequency.
    """
    valid = labelled.select("lang", sanitised_text().alias("text")).filter(
        F.col("lang") != UNDETERMINED
    )
    languages = (
        valid.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")

    text_hash = F.xxhash64("text")
    excerpt_start = F.greatest(
        (F.length("text") - EXCERPT_CHARACTERS) / 2, F.lit(0)
    ).cast("int")
    excerpts = valid.filter(F.col("text").rlike(LETTER_PATTERN)).select(
        "lang",
        F.pmod(text_hash, F.lit(sample_size)).alias("slot"),
        text_hash.alias("draw"),
        F.substring("text", excerpt_start + 1, EXCERPT_CHARACTERS).alias("excerpt"),
    )
    sample = {row.lang: [] for row in languages}
    for lang, _, excerpt in sorted(
        excerpts.groupBy("lang", "slot").agg(F.min_by("excerpt", "draw")).collect()
    ):
        sample[lang].append(excerpt)
    return _build_dictionaries(
        _drop_mislabelled(sample, dictionary_bytes), dictionary_bytes
    )


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row, using only its full text. Requires no shuffle.

    ``lang_pred`` is the language with the smallest compressed size; ties go to the first listed. ``score`` is the
    fraction of bytes saved relative to the runner-up, or to no dictionary if there is only one language. The row
    is ``rejected`` if the score is below ``min_margin``. If the text is null or has no letters, or there are no
    dictionaries, the row is labelled ``und`` with score 0 and rejected. Duplicate rows and other columns are
    preserved, but existing columns with these three names are replaced.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    return annotate(
        docs,
        PREDICTION_SCHEMA,
        lambda texts: _classify(texts, broadcast.value, min_margin),
    )


def _build_dictionaries(sample: Mapping[str, list[str]], size: int) -> dict[str, bytes]:
    return {
        lang: _interleave_snippets(_normalise_texts(pa.array(texts)), size)
        for lang, texts in sample.items()
        if texts
    }


def _drop_mislabelled(
    sample: Mapping[str, list[str]], size: int
) -> dict[str, list[str]]:
    """Drop mislabelled texts using two-fold cross-validation.

    Texts must be held out, since a dictionary that contains a text would confirm any label it was given.
    """
    folds = [
        {lang: texts[fold::2] for lang, texts in sample.items()} for fold in range(2)
    ]
    valid = {lang: [] for lang in sample}
    for holdout, train in (folds, folds[::-1]):
        dictionaries = _build_dictionaries(train, size)
        for lang in filter(holdout.get, dictionaries):
            preds = _classify(pa.array(holdout[lang]), dictionaries, MIN_MARGIN)
            valid[lang] += itertools.compress(
                holdout[lang], (preds["lang_pred"] == lang) & ~preds["rejected"]
            )
    return {lang: valid[lang] or texts for lang, texts in sample.items()}


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Normalise texts to lowercase words separated by single spaces, so layout, digits and case are ignored."""
    results = []
    for text in utf8_bytes(pc.utf8_lower(texts)):
        data = np.frombuffer(b" " + text.translate(LETTERS_ONLY_TABLE), np.uint8)
        in_word = data != SPACE
        results.append(data[1:][in_word[1:] | in_word[:-1]].tobytes())
    return results


def _interleave_snippets(excerpts: list[bytes], size: int) -> bytes:
    """Take snippets from the excerpts round-robin, so the dictionary covers as many texts as fit in ``size`` bytes."""
    starts = range(0, max(map(len, excerpts)), SNIPPET_BYTES)
    snippets = (
        excerpt[start : start + SNIPPET_BYTES]
        for start in starts
        for excerpt in excerpts
    )
    return b" ".join(dict.fromkeys(snippets))[:size]


def _compressed_sizes(texts: list[bytes], content: bytes) -> list[int]:
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=PIECE_BYTES,
        dict_size=DICTIONARY_BYTES,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return [
        sum(
            len(compress(text[start : start + PIECE_BYTES] + PADDING))
            for start in range(0, len(text), PIECE_BYTES)
        )
        for text in texts
    ]


def _classify(
    texts: pa.Array, dictionaries: Mapping[str, bytes], min_margin: float
) -> dict[str, np.ndarray]:
    normalised = _normalise_texts(texts)
    contents = [*dictionaries.values(), b"", b""][: max(len(dictionaries), 2)]
    sizes = np.array([_compressed_sizes(normalised, content) for content in contents])
    languages = np.array([*dictionaries] or [UNDETERMINED], object)
    best = sizes[: len(languages)].min(axis=0)
    runner_up = np.sort(sizes, axis=0)[1]

    can_classify = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    ) & bool(dictionaries)
    margin = np.where(can_classify, (runner_up - best) / np.maximum(runner_up, 1), 0.0)
    return {
        "lang_pred": np.where(
            can_classify,
            languages[sizes[: len(languages)].argmin(axis=0)],
            UNDETERMINED,
        ),
        "score": margin,
        "rejected": ~can_classify | (margin < min_margin),
    }
