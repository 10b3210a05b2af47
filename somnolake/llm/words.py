"""Vectorised tokenisation of text batches, using arrays to avoid per-word Python overhead."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

SPACE = ord(" ")

# Multiplier for order-sensitive hash combining: 2**64 divided by the golden ratio, an odd number with well-mixed bits.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def make_translation_table(separator_pattern: bytes, lower: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching the regex to spaces and optionally lowercases A-Z."""
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if lower else table


WHITE_SPACE = rb"[\x20\x09-\x0d]"
NOT_ALPHANUMERIC = rb"[^0-9A-Za-z\x80-\xff]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Word ``i`` is ``vocabulary[codes[i]]``, and text ``t`` spans ``codes[bounds[t] : bounds[t + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Apply a table from ``make_translation_table`` to the texts and split them on spaces."""
    encoded = utf8_bytes(texts)
    data = np.frombuffer(
        b" ".join([b"", *encoded, b""]).translate(translation_table), np.uint8
    )
    is_word_byte = data != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[0::2], boundaries[1::2]
    buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
        data[is_word_byte]
    )
    words = pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    text_starts = lengths_to_offsets(
        np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    )
    return Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, text_starts)
    )


def utf8_bytes(strings: pa.Array) -> np.ndarray:
    """Convert Arrow strings to an array of UTF-8 ``bytes`` objects."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, utf8_bytes(strings)), np.uint64, len(strings)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined += hashes[offset : offset + num_windows]
        combined *= HASH_BASE
    return combined


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
