"""Encode texts as token ids using a ``tokenizers`` file, caching the ids of frequent words."""

import os
from functools import cached_property
from itertools import batched, chain, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from somnolake.llm.words import (
    WHITE_SPACE,
    make_translation_table,
    lengths_to_offsets,
    split_words,
    utf8_bytes,
)

REMEMBERED_WORDS = 600_000
# Clear the cache after this many misses, in case the input has switched to another language.
FORGET_AFTER = 8 * REMEMBERED_WORDS
WORDS_PER_CALL = 128
TRAILING_PUNCTUATION = ".,;:!?"

CASE_PRESERVING_TABLE = make_translation_table(WHITE_SPACE, lower=False)
PROBE_TEXT = (
    " The cat's 12 lives,\tof the \r\n\nÉté .  ́x\x0b(y)\x0cNew York... Mr. No?! "
)


class Encoder:
    """Serialises a text as little-endian token ids plus an end id, as uint16 if all ids fit and uint32 otherwise.

    A tokenizer spends most of its time on repeated words. If a probe text shows that it discards whitespace and
    encodes each word independently of other words and trailing punctuation, ids are cached per word and the
    tokenizer is only called on cache misses. Otherwise, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self.tokenizer_json = tokenizer_json
        self.end_id = end_id
        self._forget()

    def __reduce__(self) -> tuple:
        return Encoder, (self.tokenizer_json, self.end_id)

    @cached_property
    def dtype(self) -> np.dtype:
        """The dtype of a serialised token id."""
        return np.dtype(
            "<u2"
            if max(self.end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )

    def serialise(self, texts: pa.Array) -> list[bytes]:
        """Return the serialised token ids of each text, without truncation."""
        payloads = (
            self._by_word(texts)
            if self._goes_by_word
            else (self._encode([text.as_py()])[0] for text in texts)
        )
        end_bytes = np.array([self.end_id], self.dtype).tobytes()
        return [payload + end_bytes for payload in payloads]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_word(self) -> bool:
        return self._encode([PROBE_TEXT])[0] == self._by_word(pa.array([PROBE_TEXT]))[0]

    @cached_property
    def _ends_a_word(self) -> np.ndarray:
        """A boolean mask, indexed by token id, of the tokens that have the end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return mask

    def _by_word(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, CASE_PRESERVING_TABLE)
        stripped = pc.ascii_rtrim(words.vocabulary, TRAILING_PUNCTUATION)
        stems = pc.if_else(pc.ascii_is_alpha(stripped), stripped, words.vocabulary)
        punctuation = pc.if_else(
            pc.ascii_is_alpha(stripped),
            pc.ascii_ltrim(words.vocabulary, ascii_letters),
            "",
        )
        parts = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        ids = self._recall(parts.dictionary).take(parts.indices)
        encoded = pc.binary_join_element_wise(ids[: len(stems)], ids[len(stems) :], b"")
        return utf8_bytes(
            pc.binary_join(
                pa.LargeListArray.from_arrays(words.bounds, encoded.take(words.codes)),
                b"",
            )
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the serialised ids of distinct words, encoding any cache misses.

        The cache is stored as two Arrow arrays, which use a fifth of the memory of a dict.
        """
        if self._unknown_words > FORGET_AFTER:
            self._forget()
        word_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()

        word_arrays = [self._known_words]
        id_arrays = [self._known_ids]
        count = len(self._known_words)
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alpha, self._encode_together),
            (~is_alpha, self._encode),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            word_arrays.append(words.take(misses))
            batches = map(
                list,
                batched(word_arrays[-1].to_numpy(zero_copy_only=False), WORDS_PER_CALL),
            )
            id_arrays.append(
                pa.array([*chain.from_iterable(map(encode, batches))], pa.binary())
            )
            cache_indices[misses], count = count + np.arange(len(misses)), count + len(
                misses
            )

        self._unknown_words += count - len(self._known_words)
        ids = pa.concat_arrays(id_arrays)
        if len(self._known_words) < REMEMBERED_WORDS:
            self._known_words, self._known_ids = pa.concat_arrays(word_arrays), ids
        return ids.take(cache_indices)

    def _forget(self) -> None:
        self._known_words, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.binary()
        )
        self._unknown_words = 0

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode alphabetic words as one text for speed, or separately if word boundaries cannot be recovered."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.dtype)
        ends = np.flatnonzero(self._ends_a_word[ids]) + 1
        return (
            _split_id_bytes(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._encode(words)
        )

    def _encode(self, texts: list[str]) -> list[bytes]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return _split_id_bytes(
            np.fromiter(chain.from_iterable(ids), self.dtype),
            lengths_to_offsets(np.fromiter(map(len, ids), np.int64)),
        )


def _split_id_bytes(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    data = ids.tobytes()
    return [
        data[start:end] for start, end in pairwise((offsets * ids.itemsize).tolist())
    ]
