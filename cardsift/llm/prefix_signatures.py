"""Generate prefix-filter signatures such that any two sets with high Jaccard similarity share at least one.

Based on Wang, Xiao, Qin, Wang, Zhang and Ishikawa (2016). All sets use the same global token order, rarest
first. Each token is assigned to a class k by frequency and to a cell of that class by hash; every combination
of k tokens in a cell is a signature. A set that shares no signature with this one can contain at most k - 1 of
its tokens per cell, so the rest are mismatches. The prefix is extended until the mismatches rule out similarity.

Rare tokens are used as single-token signatures. Frequent tokens are only used in combination, since they
would otherwise pair up all documents containing a common phrase.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from cardsift.llm import arrays

# Minimum levels for classes 2 and 3. A token's level is ceil(log2(number of sets containing it)).
CLASS_LEVELS = (5, 9)
# Below this threshold, the prefix covers most of the set and leaves no room for extension.
_MIN_PERCENT_FOR_COMBINATIONS = 50


@dataclass(frozen=True)
class JaccardThreshold:
    """Jaccard similarity threshold. Two sets are similar if ``100 * |intersection| >= percent * |union|``."""

    percent: int

    def least_overlap(self, size):
        """Return the minimum overlap required for similarity, which is also the size of the smallest similar set."""
        return -(-self.percent * size // 100)

    def largest_partner(self, size, overlap):
        """Return the size of the largest set that meets the threshold with exactly this overlap."""
        return (100 + self.percent) * overlap // self.percent - size


def compute_signatures(
    tokens: np.ndarray, levels: np.ndarray, size: int, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and, for each, the maximum size of a similar set if it is their first shared one.

    ``tokens`` contains only the tokens that may also occur in other sets. The rest of the set's ``size`` tokens
    are unique to it and sort first in the global order.
    """
    order = np.lexsort((tokens, levels))
    tokens, classes = (
        tokens[order],
        np.searchsorted(CLASS_LEVELS, levels[order], "right") + 1,
    )
    # Two sets are matched using the cell count of the smaller one.
    min_bits, max_bits = (
        _cell_bits(other_size, threshold)
        for other_size in (threshold.least_overlap(size), size)
    )
    results = [
        _prefix_signatures(tokens, classes, threshold.least_overlap(size), bits)
        for bits in range(min_bits, max_bits + 1)
    ]
    signatures, overlaps = (np.concatenate(parts) for parts in zip(*results))
    signatures, first_idx = np.unique(signatures, return_index=True)
    return signatures, threshold.largest_partner(size, overlaps[first_idx])


def _cell_bits(size: int, threshold: JaccardThreshold) -> int:
    """Return log2 of the cell count per class, or -1 to use only single-token signatures (e.g. for very small sets).

    The cell count scales with the prefix length, so each cell holds a few tokens regardless of text length.
    It is capped so that the extended prefix fits within the set.
    """
    if threshold.percent < _MIN_PERCENT_FOR_COMBINATIONS:
        return -1
    min_overlap = threshold.least_overlap(size)
    extra_per_cell = math.comb(len(CLASS_LEVELS) + 1, 2)
    return (
        min(
            (size * (100 - threshold.percent) // 100 + 1) // 2,
            (min_overlap - 1) // extra_per_cell,
        ).bit_length()
        - 1
    )


def _prefix_signatures(
    tokens: np.ndarray, classes: np.ndarray, min_overlap: int, cell_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix signatures and, for each, the maximum possible overlap if no earlier signature is shared."""
    prefix_len = len(tokens) - min_overlap + 1
    if cell_bits < 0 or classes[prefix_len - 1] == 1:
        return tokens[:prefix_len], len(tokens) - np.arange(prefix_len)

    cells = classes << cell_bits | (tokens & (2**cell_bits - 1)).astype(np.int64)
    cell_order = np.argsort(cells, kind="stable")
    sorted_pos, rank_in_cell = np.zeros((2, len(tokens)), np.int64)
    sorted_pos[cell_order] = np.arange(len(tokens))
    rank_in_cell[cell_order] = np.arange(len(tokens)) - np.searchsorted(
        cells[cell_order], cells[cell_order]
    )
    # A class-k token completes signatures once k - 1 tokens precede it in its cell. Each such token adds one mismatch.
    end_idx = np.flatnonzero(rank_in_cell >= classes - 1)[:prefix_len]
    overlaps = len(tokens) - np.arange(prefix_len)

    is_single = classes[end_idx] == 1
    signatures = [tokens[end_idx[is_single]]]
    bounds = [overlaps[is_single]]
    for k, rank in set(
        zip(
            classes[end_idx[~is_single]].tolist(),
            rank_in_cell[end_idx[~is_single]].tolist(),
        )
    ):
        in_group = (classes[end_idx] == k) & (rank_in_cell[end_idx] == rank)
        back_offsets = np.array(
            [(0, *others) for others in combinations(range(1, rank + 1), k - 1)]
        )
        signature_tokens = tokens[
            cell_order[sorted_pos[end_idx[in_group], None, None] - back_offsets]
        ]
        signatures.append(
            arrays.mix64(signature_tokens.sum(axis=2).ravel() + cell_bits)
        )
        bounds.append(np.repeat(overlaps[in_group], len(back_offsets)))
    return np.concatenate(signatures), np.concatenate(bounds)
