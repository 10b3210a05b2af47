"""Exact set containment join between a small set of templates and all sliding-window blocks of many texts."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from somnolake.llm.tasks import slice_by_size
from somnolake.llm.words import lengths_to_offsets, concat_ranges

MAX_CELLS_PER_BATCH = 2**16


class Match(NamedTuple):
    """A word span ``[start, end)`` in a text that has ``shared`` distinct tokens in common with a template."""

    text: int
    start: int
    end: int
    template: int
    shared: int


class TemplateIndex:
    """Index of templates as sets of token ranks, where rank 0 is the rarest token in the corpus.

    Each template is compared with sliding-window blocks that start at every word. The block width is the template
    length rounded up to a power of two and doubled. Matching is therefore independent of position and line breaks.
    """

    def __init__(
        self, templates: Sequence[Sequence[int]], vocabulary_size: int, percent: int
    ) -> None:
        self.unknown = vocabulary_size
        self.sets = [np.unique(ranks) for ranks in templates]
        self.sizes = np.array([len(tokens) for tokens in self.sets], np.int64)
        self.needed = -(-self.sizes * percent // 100)
        self.widths = np.array(
            [2 << (len(ranks) - 1).bit_length() for ranks in templates], np.int64
        )
        self.holds = np.zeros((len(templates), vocabulary_size + 1), bool)
        for template_id, tokens in enumerate(self.sets):
            self.holds[template_id, tokens] = True

    def matches(self, ranks: np.ndarray, offsets: np.ndarray) -> Iterator[Match]:
        """Yield every block that meets a template's containment threshold, trimmed to the matching span.

        Blocks that trim to the same span yield duplicates. Words that are in no template have the rank ``unknown``.
        """
        for width in np.unique(self.widths).tolist():
            postings = self._prefix_postings(width)
            posting_counts = np.bincount(postings[:, 0], minlength=self.unknown + 1)

            # Prefix filter: a block with none of a template's rarest tokens cannot reach the required overlap.
            positions = np.flatnonzero((posting_counts > 0)[ranks])
            min_starts = np.maximum(
                positions - width + 1,
                offsets[np.searchsorted(offsets, positions, side="right") - 1],
            )
            min_starts[1:] = np.maximum(min_starts[1:], positions[:-1] + 1)
            starts = concat_ranges(min_starts, positions - min_starts + 1)
            text_ids = np.searchsorted(offsets, starts, side="right") - 1

            for batch in slice_by_size(
                np.full(len(starts), width), MAX_CELLS_PER_BATCH
            ):
                blocks = ranks[
                    np.minimum(
                        starts[batch, None] + np.arange(width),
                        offsets[text_ids[batch, None] + 1] - 1,
                    )
                ]
                block_ids, template_ids, overlaps = self._join(
                    self._ordered_blocks(blocks), postings, posting_counts
                )
                span_starts, span_ends = self._trimmed(blocks[block_ids], template_ids)
                match_text_ids = text_ids[batch][block_ids]
                block_starts = starts[batch][block_ids] - offsets[match_text_ids]
                match_rows = np.column_stack(
                    [
                        match_text_ids,
                        block_starts + span_starts,
                        block_starts + span_ends,
                        template_ids,
                        overlaps,
                    ]
                )
                yield from map(Match._make, match_rows.tolist())

    def _prefix_postings(self, width: int) -> np.ndarray:
        """Return the (token, template id, position) prefix postings for templates of this width, sorted by token."""
        return np.array(
            sorted(
                (token, template_id, position)
                for template_id in np.flatnonzero(self.widths == width)
                for position, token in enumerate(self.sets[template_id])
                if position <= self.sizes[template_id] - self.needed[template_id]
            )
        )

    def _trimmed(
        self, blocks: np.ndarray, template_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's start and end after trimming trailing, then leading, words that add no template token."""
        width = blocks.shape[1]
        tokens = np.where(
            self.holds[template_ids[:, None], blocks], blocks, self.unknown
        )
        ends = self._reach(tokens)
        tokens[np.arange(width) >= ends[:, None]] = self.unknown
        return width - self._reach(tokens[:, ::-1]), ends

    def _reach(self, tokens: np.ndarray) -> np.ndarray:
        """Return the length of each row's shortest prefix that contains all of its distinct known tokens."""
        sort_indices = np.argsort(tokens, kind="stable")
        sorted_tokens = np.take_along_axis(tokens, sort_indices, axis=1)
        is_first_occurrence = (np.diff(sorted_tokens, prepend=-1) != 0) & (
            sorted_tokens != self.unknown
        )
        return (sort_indices * is_first_occurrence).max(axis=1) + 1

    def _ordered_blocks(self, blocks: np.ndarray) -> np.ndarray:
        """Return each block's distinct tokens sorted by rank and padded with ``unknown``."""
        blocks = np.sort(blocks)
        blocks[:, 1:][blocks[:, 1:] == blocks[:, :-1]] = self.unknown
        return np.sort(blocks)

    def _join(
        self, blocks: np.ndarray, postings: np.ndarray, posting_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        block_ids, block_pos = np.nonzero(posting_counts[blocks])
        tokens = blocks[block_ids, block_pos]
        _, template_ids, template_pos = postings[
            concat_ranges(
                lengths_to_offsets(posting_counts)[tokens], posting_counts[tokens]
            )
        ].T
        block_ids = np.repeat(block_ids, posting_counts[tokens])
        block_pos = np.repeat(block_pos, posting_counts[tokens])
        _, first_idx = np.unique(
            block_ids * len(self.sets) + template_ids, return_index=True
        )
        block_ids = block_ids[first_idx]
        block_pos = block_pos[first_idx]
        template_ids = template_ids[first_idx]
        template_pos = template_pos[first_idx]

        block_sizes = np.count_nonzero(blocks != self.unknown, axis=1)[block_ids]
        length_mask = block_sizes >= self.needed[template_ids]
        # Positional filter: only tokens at or after the first shared token can contribute to the overlap.
        position_mask = (
            np.minimum(block_sizes - block_pos, self.sizes[template_ids] - template_pos)
            >= self.needed[template_ids]
        )
        block_ids = block_ids[length_mask & position_mask]
        template_ids = template_ids[length_mask & position_mask]

        overlaps = np.count_nonzero(
            self.holds[template_ids[:, None], blocks[block_ids]], axis=1
        )
        is_match = overlaps >= self.needed[template_ids]
        return block_ids[is_match], template_ids[is_match], overlaps[is_match]
