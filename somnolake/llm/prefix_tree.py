"""A prefix tree over one block of sorted token sets, for batched set-similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from somnolake.llm.words import sorted_unique

MEMBERSHIP_BYTES = 2**25


@dataclass(slots=True)
class Node:
    """A trie node holding a token sequence shared by all sets in its subtree, and the bounds used for pruning."""

    label: np.ndarray
    longest_rest: int
    smallest_set: int
    member: int | None
    children: list["Node"] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie with one leaf per set.

    ``sizes`` may exceed the lengths of the token lists: the omitted tokens are known to occur in no other set.
    """

    def __init__(self, token_lists: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        self.tokens = sorted_unique(np.concatenate(token_lists))
        order = sorted(
            range(len(sizes)),
            key=lambda member: token_lists[member].astype(">i8").tobytes(),
        )
        paths = [np.searchsorted(self.tokens, token_lists[member]) for member in order]
        lengths = np.array([len(path) for path in paths])
        sizes = sizes[order]
        lcp_lengths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(paths)], np.int64
        )

        self.roots: list[Node] = []
        stack = [(self.roots, 0, len(paths), 0)]
        while stack:
            siblings, start, stop, depth = stack.pop()
            is_leaf = stop - start == 1
            end_depth = (
                lengths[start] if is_leaf else lcp_lengths[start : stop - 1].min()
            )
            max_remaining = lengths[start:stop].max() - end_depth
            min_size = sizes[start:stop].min()
            siblings.append(
                node := Node(
                    paths[start][depth:end_depth],
                    max_remaining,
                    min_size,
                    order[start] if is_leaf else None,
                )
            )
            if not is_leaf:
                splits = (
                    start
                    + 1
                    + np.flatnonzero(lcp_lengths[start : stop - 1] == end_depth)
                )
                stack += [
                    (node.children, *bounds, end_depth)
                    for bounds in pairwise([start, *splits.tolist(), stop])
                ]

    def similar(
        self, token_lists: Sequence[np.ndarray], sizes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (member index, probe indices) for the probe sets with Jaccard similarity of at least ``percent``."""
        batch_size = max(MEMBERSHIP_BYTES // len(self.tokens), 1)
        for start in range(0, len(sizes), batch_size):
            for member, probes in self._search(
                token_lists[start : start + batch_size],
                sizes[start : start + batch_size],
                percent,
            ):
                yield member, start + probes

    def _search(
        self, token_lists: Sequence[np.ndarray], sizes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie with a batch of probes, reusing the overlap counted at each node for its whole subtree."""
        vocab_size = len(self.tokens)
        all_probes = np.arange(len(sizes))
        tokens = np.concatenate(token_lists)
        ranks = np.minimum(np.searchsorted(self.tokens, tokens), vocab_size - 1)
        in_vocab = self.tokens[ranks] == tokens
        probe_ids = np.repeat(all_probes, [len(probe) for probe in token_lists])[
            in_vocab
        ]
        ranks = ranks[in_vocab]
        membership = np.zeros((vocab_size, len(sizes)), np.uint8)
        membership[ranks, probe_ids] = 1
        probe_token_keys = probe_ids * vocab_size + ranks
        probe_ends = np.searchsorted(probe_token_keys, (all_probes + 1) * vocab_size)

        stack = [
            (root, all_probes, np.zeros(len(sizes), np.int64)) for root in self.roots
        ]
        while stack:
            node, probes, overlap = stack.pop()
            max_remaining = node.longest_rest
            if len(node.label):
                overlap = (
                    overlap + membership[node.label].sum(axis=0, dtype=np.int32)[probes]
                )
                suffix_starts = np.searchsorted(
                    probe_token_keys, probes * vocab_size + node.label[-1], side="right"
                )
                max_remaining = np.minimum(
                    max_remaining, probe_ends[probes] - suffix_starts
                )
            # No tokens remain at a leaf, so this upper bound is exact there.
            is_candidate = (100 + percent) * (overlap + max_remaining) >= percent * (
                node.smallest_set + sizes[probes]
            )
            if is_candidate.any():
                probes, overlap = probes[is_candidate], overlap[is_candidate]
                stack += [(child, probes, overlap) for child in node.children]
                if node.member is not None:
                    yield node.member, probes


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
