"""Sliding-window text classifier that scores each text by the maximum over its overlapping word windows.

The RNN input for a word is its embedding concatenated with the max-pooled embeddings of its character n-grams,
so out-of-vocabulary and misspelt words still share features with similarly spelt words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from somnolake.llm import recurrent
from somnolake.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    make_translation_table,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    string_hashes,
    window_hashes,
)

WINDOW_WORDS = 128
STRIDE_WORDS = 96
WINDOWS_PER_BATCH = 768
WORD_DIMENSIONS = 8
NGRAM_DIMENSIONS = 4
HIDDEN_UNITS = 8
WORD_VOCAB_SIZE = 100_000
NGRAM_VOCAB_SIZE = 200_000
NGRAM_BYTES = (4, 7)

TRAINING_STEPS = 200
TEXTS_PER_CLASS = 16
LEARNING_RATE = 0.03
EMBEDDING_LEARNING_RATE = 0.3
# Fraction of words masked as out-of-vocabulary in each step, so the network learns to use character n-grams.
WORD_DROPOUT = 0.3

LOWERCASE_TABLE = make_translation_table(NOT_ALPHANUMERIC, lower=True)


@dataclass(frozen=True)
class Grams:
    """Character n-grams for a list of words. The n-grams of word ``i`` are ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Grams":
        """Extract integer-packed n-grams starting at each byte of ``<word``, truncated after the closing ``>``."""
        markers = (pa.scalar(marker, words.type) for marker in ("<", ">", ""))
        delimited_words = pc.binary_join_element_wise(next(markers), words, *markers)
        counts = pc.binary_length(words).to_numpy() + 1
        word_offsets = lengths_to_offsets(counts + 1)
        ngram_starts = concat_ranges(word_offsets[:-1], counts)
        data = delimited_words.buffers()[2].to_pybytes() + bytes(8)
        packed_bytes = np.ndarray(len(data) - 7, "<u8", data, strides=1)[ngram_starts]
        remaining_bytes = np.repeat(word_offsets[1:], counts) - ngram_starts
        values = np.empty((len(ngram_starts), len(NGRAM_BYTES)), np.uint64)
        for column, size in enumerate(NGRAM_BYTES):
            masks = np.array([256**length - 1 for length in range(size + 1)], np.uint64)
            values[:, column] = packed_bytes & masks.take(remaining_bytes, mode="clip")
        return cls(values.ravel(), lengths_to_offsets(counts * len(NGRAM_BYTES)))

    def numbered(self, vocabulary: pa.Array) -> "Grams":
        """Return the n-grams encoded as vocabulary IDs."""
        return Grams(_lookup_vocab_ids(self.values, vocabulary), self.bounds)

    def select(self, word_indices: np.ndarray) -> "Grams":
        """Return the n-grams of the words at the given indices."""
        counts = self.bounds[word_indices + 1] - self.bounds[word_indices]
        return Grams(
            self.values[concat_ranges(self.bounds[word_indices], counts)],
            lengths_to_offsets(counts),
        )


@dataclass(frozen=True)
class WindowClassifier:
    """Trained vocabularies, embeddings and RNN weights. The module constants cap their size at about 10 MB.

    The last vector in each embedding table is shared by all out-of-vocabulary words or n-grams.
    """

    known_words: pa.Array
    known_grams: pa.Array
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    weights: recurrent.Weights

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probability and the word offset of its top window, or 0 and -1 if it has no words."""
        words = _tokenize(texts)
        scores = np.zeros(len(texts))
        window_offsets = np.full(len(texts), -1)
        non_empty = np.flatnonzero(words.counts)
        if len(non_empty):
            ngrams = Grams.of(words.vocabulary).numbered(self.known_grams)
            embeddings = self.embed(
                _lookup_vocab_ids(words.vocabulary, self.known_words), ngrams
            )
            starts, _, logits = self.highest_windows(
                embeddings, words.codes, words.counts[non_empty]
            )
            scores[non_empty], window_offsets[non_empty] = (
                recurrent.sigmoid(logits.astype(float)),
                starts - words.bounds[non_empty],
            )
        return scores, window_offsets

    def embed(self, word_ids: np.ndarray, ngrams: Grams) -> np.ndarray:
        """Concatenate word embeddings with max-pooled n-gram embeddings. ``ngrams`` must hold vocabulary IDs."""
        ngram_ids = ngrams.values.astype(np.intp)
        pooled = [
            np.maximum.reduceat(dimension[ngram_ids], ngrams.bounds[:-1])
            for dimension in self.gram_vectors
        ]
        return np.hstack([self.word_vectors[word_ids], np.transpose(pooled)])

    def highest_windows(
        self, embeddings: np.ndarray, codes: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Score all windows and return the start, length and logit of each text's highest-scoring window."""
        last_start = np.maximum(word_counts - WINDOW_WORDS, 0)
        window_counts = -(-last_start // STRIDE_WORDS) + 1
        text_indices = np.repeat(np.arange(len(word_counts)), window_counts)
        window_offsets = np.minimum(
            concat_ranges(np.zeros_like(window_counts), window_counts) * STRIDE_WORDS,
            last_start[text_indices],
        )
        starts = lengths_to_offsets(word_counts)[text_indices] + window_offsets
        lengths = np.minimum(word_counts, WINDOW_WORDS)[text_indices]
        batches = np.array_split(
            np.arange(len(starts)), -(-len(starts) // WINDOWS_PER_BATCH)
        )
        sequences = (
            _build_padded_sequences(codes, starts[batch], lengths[batch])
            for batch in batches
        )
        logits = np.concatenate(
            [
                recurrent.logits(
                    self.weights, embeddings.take(padded_codes, axis=0), mask
                )
                for padded_codes, mask in sequences
            ]
        )
        best = np.lexsort((-logits, text_indices))[
            lengths_to_offsets(window_counts)[:-1]
        ]
        return starts[best], lengths[best], logits[best]


def train(
    texts: pa.Array, labels: np.ndarray, prevalence: float, seed: int = 0
) -> WindowClassifier:
    """Fit a classifier to texts with boolean labels. ``prevalence`` is the positive rate in the full corpus.

    A positive label means at least one window is positive, so training uses only each text's highest-scoring
    window. If either class has no examples containing words, the classifier falls back to predicting ``prevalence``.
    """
    rng = np.random.default_rng(seed)
    words = _tokenize(texts)
    example_indices = _deduplicate_by_minhash(words)
    encoded_texts, labels = [
        words.codes[words.bounds[i] : words.bounds[i + 1]] for i in example_indices
    ], labels[example_indices]
    raw_ngrams = Grams.of(words.vocabulary)
    unique_ngrams = pc.unique(raw_ngrams.values)
    ngrams = raw_ngrams.numbered(unique_ngrams)

    word_doc_freqs = np.zeros((2, len(words.vocabulary)))
    ngram_doc_freqs = np.zeros((2, len(unique_ngrams)))
    for codes, label in zip(encoded_texts, labels.astype(int)):
        word_doc_freqs[label, codes] += 1
        ngram_doc_freqs[label, ngrams.select(codes).values] += 1
    top_words = _most_frequent_features(word_doc_freqs, WORD_VOCAB_SIZE)
    top_ngrams = _most_frequent_features(ngram_doc_freqs, NGRAM_VOCAB_SIZE)

    model = WindowClassifier(
        words.vocabulary.take(top_words),
        unique_ngrams.take(top_ngrams),
        np.zeros((len(top_words) + 1, WORD_DIMENSIONS), np.float32),
        np.zeros((NGRAM_DIMENSIONS, len(top_ngrams) + 1), np.float32),
        recurrent.init_weights(WORD_DIMENSIONS + NGRAM_DIMENSIONS, HIDDEN_UNITS, rng),
    )
    if labels.any() and not labels.all():
        model.word_vectors[:-1, 0] = _significant_log_odds(word_doc_freqs)[top_words]
        model.gram_vectors[0, :-1] = _significant_log_odds(ngram_doc_freqs)[top_ngrams]
        word_ids = _lookup_vocab_ids(words.vocabulary, model.known_words)
        ngrams = raw_ngrams.numbered(model.known_grams)
        optimiser = recurrent.Adam(model.weights)
        for step in range(TRAINING_STEPS):
            batch_indices = np.concatenate(
                [
                    rng.choice(np.flatnonzero(class_mask), TEXTS_PER_CLASS)
                    for class_mask in (labels, ~labels)
                ]
            )
            lr_scale = min(1, 2 - 2 * step / TRAINING_STEPS)
            masked_word_ids = np.where(
                rng.random(len(word_ids)) < WORD_DROPOUT, len(top_words), word_ids
            )
            _train_step(
                model,
                optimiser,
                [encoded_texts[i] for i in batch_indices],
                labels[batch_indices],
                masked_word_ids,
                ngrams,
                lr_scale,
            )
    # Training batches are class-balanced, so correct the bias for the true class prior.
    model.weights["bias"] += np.log(prevalence / (1 - prevalence))
    return model


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), LOWERCASE_TABLE)


def _lookup_vocab_ids(
    values: pa.Array | np.ndarray, vocabulary: pa.Array
) -> np.ndarray:
    return pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()


def _most_frequent_features(doc_freqs: np.ndarray, limit: int) -> np.ndarray:
    """Return the indices of the top ``limit`` features by document frequency, among those in more than two texts."""
    totals = doc_freqs.sum(axis=0)
    ranked = np.argsort(-totals, kind="stable")[:limit]
    return ranked[totals[ranked] > 2]


def _build_padded_sequences(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    timesteps = np.arange(lengths.max())[:, None]
    return codes[starts + np.minimum(timesteps, lengths - 1)], timesteps < lengths


def _deduplicate_by_minhash(words: Words) -> np.ndarray:
    """Return the index of the first text for each MinHash signature (its two lowest shingle hashes).

    Near-duplicates would otherwise make every word they contain look predictive.
    """
    hashes = string_hashes(words.vocabulary)[words.codes]
    first_by_signature = {}
    for i in np.flatnonzero(words.counts):
        text_hashes = hashes[words.bounds[i] : words.bounds[i + 1]]
        first_by_signature.setdefault(
            np.sort(window_hashes(text_hashes, min(3, len(text_hashes))))[:2].tobytes(),
            i,
        )
    return np.array([*first_by_signature.values()], np.int64)


def _significant_log_odds(doc_freqs: np.ndarray) -> np.ndarray:
    """Return each feature's clipped log odds ratio, or 0 if it is not significantly positive.

    Used to initialise the embeddings. Labels apply to whole texts rather than words, so gradient descent alone
    would overfit a small sample before finding the few predictive words.
    """
    negatives, positives = doc_freqs
    base_rate = positives.sum() / doc_freqs.sum()
    total = negatives + positives
    positive_rate = (positives + base_rate) / (total + 1)
    log_likelihood_ratio = positives * np.log(
        positive_rate / base_rate
    ) + negatives * np.log((1 - positive_rate) / (1 - base_rate))
    log_odds = np.log(positive_rate / (1 - positive_rate)) - np.log(
        base_rate / (1 - base_rate)
    )
    return np.where(
        log_likelihood_ratio > np.log(np.count_nonzero(total > 2) + 1),
        np.clip(log_odds, 0, 4),
        0,
    )


def _train_step(
    model: WindowClassifier,
    optimiser: recurrent.Adam,
    encoded_texts: list[np.ndarray],
    labels: np.ndarray,
    word_ids: np.ndarray,
    ngrams: Grams,
    lr_scale: float,
) -> None:
    """Take one gradient step on the cross-entropy loss of each text's highest-scoring window."""
    batch_vocab, codes = np.unique(np.concatenate(encoded_texts), return_inverse=True)
    word_ids = word_ids[batch_vocab]
    ngrams = ngrams.select(batch_vocab)
    embeddings = model.embed(word_ids, ngrams)
    starts, lengths, _ = model.highest_windows(
        embeddings, codes, np.array([len(text) for text in encoded_texts])
    )
    padded_codes, mask = _build_padded_sequences(codes, starts, lengths)
    logits, backward = recurrent.logits_with_gradient(
        model.weights, embeddings[padded_codes], mask
    )
    gradients, d_inputs = backward((recurrent.sigmoid(logits) - labels) / len(labels))
    optimiser.step(gradients, LEARNING_RATE * lr_scale)

    # Use plain SGD for the embeddings: updates scale with word frequency, which avoids overfitting to rare words.
    active_codes = padded_codes[mask]
    updates = -EMBEDDING_LEARNING_RATE * lr_scale * d_inputs[mask]
    np.add.at(model.word_vectors, word_ids[active_codes], updates[:, :WORD_DIMENSIONS])
    active_ngrams = ngrams.select(active_codes)
    word_indices = np.repeat(
        np.arange(len(active_codes)), np.diff(active_ngrams.bounds)
    )
    for column, dimension in enumerate(model.gram_vectors, start=WORD_DIMENSIONS):
        is_max = (
            dimension[active_ngrams.values]
            == embeddings[active_codes, column][word_indices]
        )
        ngram_updates = updates[:, column] / np.bincount(word_indices, is_max).astype(
            np.float32
        )
        np.add.at(
            dimension, active_ngrams.values[is_max], ngram_updates[word_indices[is_max]]
        )
