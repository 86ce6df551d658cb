"""A trie over one task's sorted sets that computes a similarity self-join in a single traversal."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from shelfmill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_offsets,
)


class SetTrie:
    """A path-compressed trie that stores each set as a path of ascending tokens.

    Paths are sorted lexicographically, so a node is represented by a range of paths and their common prefix length.
    """

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, sizes: np.ndarray):
        """Build the trie from concatenated sets. `sizes` includes tokens omitted for being unique to one set."""
        _, ranks, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        is_shared = counts[ranks] > 1
        ranks = (np.cumsum(counts > 1) - 1)[ranks[is_shared]]
        paths = np.split(
            ranks, lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)[1:-1]]
        )

        self._sets = np.array(
            sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
        )
        self._paths = [paths[i] for i in self._sets]
        self._sizes = sizes[self._sets]
        self._lengths = np.array([len(path) for path in self._paths])
        self._forks = np.array(
            [_common_prefix_length(*pair) for pair in zip(self._paths, self._paths[1:])]
        )

        path_ids = lengths_to_segment_ids(self._lengths)
        flat_ranks = np.concatenate(self._paths)
        self._entries, self._path_ends = path_ids << 32 | flat_ranks, np.cumsum(
            self._lengths
        )
        self._bits = np.zeros(
            (len(paths), flat_ranks.max(initial=0) // 64 + 1), np.uint64
        )
        np.add.at(self._bits, (path_ids, flat_ranks // 64), _bit_mask(flat_ranks))

    def similar(
        self, threshold: Fraction, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set, matching sets, intersection sizes) for all pairs with Jaccard similarity >= `threshold`.

        All sets traverse the trie together as probes. A probe's overlap with an edge is computed once for the whole
        subtree, and the probe is pruned if too few tokens remain to reach the required overlap.
        Sets with equal `labels` aren't compared; the caller may merge labels between yields.
        """
        # i / (a + b - i) >= n / d if and only if i * (n + d) >= (a + b) * n.
        size_weight = threshold.numerator
        overlap_weight = threshold.numerator + threshold.denominator
        n_sets = len(self._paths)
        stack = [(0, n_sets, 0, np.arange(n_sets), np.zeros(n_sets, np.int64))]
        while stack:
            lo, hi, depth, probes, overlaps = stack.pop()
            is_leaf = hi - lo == 1
            branch_depth = (
                self._lengths[lo] if is_leaf else self._forks[lo : hi - 1].min()
            )
            edge = self._paths[lo][depth:branch_depth]

            required = size_weight * (self._sizes[probes] + self._sizes[lo:hi].min())
            max_remaining = self._lengths[lo:hi].max() - depth
            if len(edge):
                max_remaining = np.minimum(
                    max_remaining, self._remaining(probes, edge[0])
                )
            is_candidate = (probes < hi - 1) & (
                overlap_weight * (overlaps + max_remaining) >= required
            )
            if is_leaf:
                is_candidate &= labels[self._sets[probes]] != labels[self._sets[lo]]
            if not is_candidate.any():
                continue
            probes = probes[is_candidate]
            overlaps = overlaps[is_candidate] + self._overlaps(probes, edge)

            if not is_leaf:
                child_offsets = [
                    lo,
                    *(
                        lo
                        + 1
                        + np.flatnonzero(self._forks[lo : hi - 1] == branch_depth)
                    ),
                    hi,
                ]
                stack += reversed(
                    [
                        (start, end, branch_depth, probes, overlaps)
                        for start, end in zip(child_offsets, child_offsets[1:])
                    ]
                )
            elif (
                is_match := overlap_weight * overlaps >= required[is_candidate]
            ).any():
                yield self._sets[lo], self._sets[probes[is_match]], overlaps[is_match]

    def _remaining(self, probes: np.ndarray, token: int) -> np.ndarray:
        """Count the tokens in each probe that are greater than or equal to `token`."""
        return self._path_ends[probes] - np.searchsorted(
            self._entries, probes << 32 | token
        )

    def _overlaps(self, probes: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Count the tokens that each probe shares with `edge`."""
        block_starts = find_run_offsets(edge // 64)[:-1]
        common_bits = self._bits[
            probes[:, None], edge[block_starts] // 64
        ] & np.add.reduceat(_bit_mask(edge), block_starts)
        return np.bitwise_count(common_bits).sum(axis=1, dtype=np.int64)


def _bit_mask(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks % 64).astype(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix of two paths."""
    length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:length] != right[:length], True)))
