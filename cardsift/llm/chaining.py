"""Chain and extend seed matches between two documents into aligned passages. Positions are word indices."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

# Stop extending an alignment after this many edits without a score improvement.
_MAX_STALLED_EDITS = 8


class Match(NamedTuple):
    """An exact match of ``length`` words, starting at ``at`` in the document and ``source_at`` in its source."""

    at: int
    source_at: int
    length: int

    @property
    def end(self) -> int:
        return self.at + self.length

    @property
    def source_end(self) -> int:
        return self.source_at + self.length


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def merge_matches(
    positions: np.ndarray, source_positions: np.ndarray, lengths: np.ndarray
) -> list[Match]:
    """Return sorted matches, merging overlapping or adjacent ones per diagonal via a packed (diagonal, position) key."""
    starts = ((source_positions - positions) << 32) + positions
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    is_boundary = np.concatenate([[True], starts[1:] > ends[:-1], [True]])
    spans = zip(starts[is_boundary[:-1]].tolist(), ends[is_boundary[1:]].tolist())
    return sorted(
        Match(start % 2**32, start % 2**32 + (start >> 32), end - start)
        for start, end in spans
    )


def find_best_chains(matches: Sequence[Match], gap_cost: float) -> list[list[Match]]:
    """Partition sorted matches into collinear chains, highest-scoring chain first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either document. The gap
    cost is separable into one term per match, so the best predecessor is a prefix maximum over the matches
    that have already ended. These are stored in a Fenwick tree indexed by source end position.
    """
    source_ends = sorted(match.source_end for match in matches)
    tree = _MaxFenwickTree(len(matches))
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    scores, predecessors = [], []
    for match in matches:
        while matches[pending[-1]].end <= match.at:
            ended_match = matches[index := pending.pop()]
            value = scores[index] + gap_cost * (
                ended_match.end + ended_match.source_end
            )
            tree.offer(
                bisect_right(source_ends, ended_match.source_end), (value, index)
            )
        value, index = tree.best_up_to(bisect_right(source_ends, match.source_at))
        prefix_score = value - gap_cost * (match.at + match.source_at)
        scores.append(match.length + max(prefix_score, 0.0))
        predecessors.append(index if prefix_score > 0 else None)

    chains, unassigned = [], set(range(len(matches)))
    for index in sorted(unassigned, key=lambda index: -scores[index]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


class _MaxFenwickTree:
    """Fenwick tree for prefix maximum queries over indices 1 to ``size``."""

    _NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self._best = [self._NOTHING] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        while index < len(self._best):
            self._best[index] = max(self._best[index], entry)
            index += index & -index

    def best_up_to(self, index: int) -> tuple[float, int]:
        best = self._NOTHING
        while index:
            best = max(best, self._best[index])
            index -= index & -index
        return best


def align_chain(
    chain: Sequence[Match],
    words: Sequence[int],
    source: Sequence[int],
    max_edit_ratio: float,
    max_extension: int,
    min_words: int = 0,
) -> Iterator[Alignment]:
    """Align the gaps in a chain and extend each end by up to ``max_extension`` words.

    An edit is a word substitution, insertion or deletion. The passage is split at any gap that is mostly
    unrelated text or would push the edits per word above ``max_edit_ratio``. Passages start and end on matching
    words. If the best extensions leave one shorter than ``min_words``, it is retried with the full edit budget.
    """
    # Measured in words. Extensions break even at twice the allowed edit ratio, so one at the limit is not trimmed.
    edit_penalty = 1 / max(2 * max_edit_ratio, 0.1)

    def right_context(pos: int, source_pos: int) -> tuple[Sequence[int], Sequence[int]]:
        return (
            words[pos : pos + max_extension],
            source[source_pos : source_pos + max_extension],
        )

    def reversed_left_context(
        pos: int, source_pos: int
    ) -> tuple[Sequence[int], Sequence[int]]:
        return (
            words[max(pos - max_extension, 0) : pos][::-1],
            source[max(source_pos - max_extension, 0) : source_pos][::-1],
        )

    def extend_alignment(core: Alignment) -> Alignment:
        contexts = reversed_left_context(core.start, core.source_start), right_context(
            core.end, core.source_end
        )
        window = words[max(core.start - max_extension, 0) : core.end + max_extension]
        source_window = source[
            max(core.source_start - max_extension, 0) : core.source_end + max_extension
        ]
        if core.end - core.start < min_words and not _may_align(
            window, source_window, min_words, max_edit_ratio
        ):
            return core
        edit_budget = int(max_edit_ratio * len(window)) - core.edits
        for max_stalled_edits, min_length in (
            (_MAX_STALLED_EDITS, 0),
            (edit_budget, min_words),
        ):
            extensions = (
                _find_extensions(*context, edit_penalty, max_stalled_edits, edit_budget)
                for context in contexts
            )
            candidates = []
            for (left, source_left, left_edits), (
                right,
                source_right,
                right_edits,
            ) in product(*extensions):
                start = core.start - left
                end = core.end + right
                edits = core.edits + left_edits + right_edits
                if end - start >= min_length and edits <= max_edit_ratio * (
                    end - start
                ):
                    source_span = (
                        core.source_start - source_left,
                        core.source_end + source_right,
                    )
                    candidates.append(Alignment(start, end, *source_span, edits))
            best = max(
                candidates,
                key=lambda candidate: candidate.end
                - candidate.start
                - edit_penalty * candidate.edits,
                default=core,
            )
            if best.end - best.start >= min_words:
                return best
        return core

    core = None
    for match in chain:
        if core and (match.end <= core.end or match.source_end <= core.source_end):
            continue
        extra_words = _common_prefix_length(
            *right_context(match.end, match.source_end), 0, 0
        )
        current = Alignment(
            match.at,
            match.end + extra_words,
            match.source_at,
            match.source_end + extra_words,
            0,
        )
        if core:
            overlap = max(core.end - match.at, core.source_end - match.source_at, 0)
            gap = (
                words[core.end : match.at + overlap],
                source[core.source_end : match.source_at + overlap],
            )
            total_budget, gap_budget = (
                int(max_edit_ratio * size)
                for size in (current.end - core.start, len(gap[0]))
            )
            max_edits = min(
                total_budget - core.edits,
                gap_budget + _MAX_STALLED_EDITS,
                max_extension,
            )
            if (edits := _edit_distance(*gap, max_edits)) is None:
                yield extend_alignment(core)
            else:
                current = current._replace(
                    start=core.start,
                    source_start=core.source_start,
                    edits=core.edits + edits,
                )
        core = current
    yield extend_alignment(core)


def min_shared_runs(min_words: int, max_edit_ratio: float) -> int:
    """Return a lower bound on the word trigrams a passage shares with its source. Each edit breaks at most three."""
    return int(min_words * (1 - 3 * max_edit_ratio)) - 2


def _edit_distance(
    words: Sequence[int], source: Sequence[int], max_edits: int
) -> int | None:
    for edits, wavefront in zip(range(max_edits + 1), _wavefronts(words, source)):
        if wavefront.get(len(source) - len(words)) == len(words):
            return edits
    return None


def _may_align(
    words: Sequence[int], source: Sequence[int], min_words: int, max_edit_ratio: float
) -> bool:
    """Check whether the sequences share enough trigrams to contain a passage. Has no false negatives."""
    source_trigrams = set(zip(source, source[1:], source[2:]))
    shared_count = sum(
        map(source_trigrams.__contains__, zip(words, words[1:], words[2:]))
    )
    return shared_count >= min_shared_runs(min_words, max_edit_ratio)


def _find_extensions(
    words: Sequence[int],
    source: Sequence[int],
    edit_penalty: float,
    max_stalled_edits: int,
    max_edits: int,
) -> list[tuple[int, int, int]]:
    """Return (length, source length, edits) for successively longer prefix alignments ending on a matching word."""
    extensions = [(0, 0, 0)]
    best_score = 0.0
    best_edits = 0
    for edits, wavefront in zip(range(max_edits + 1), _wavefronts(words, source)):
        ends = (
            (pos, pos + diagonal)
            for diagonal, pos in wavefront.items()
            if pos > extensions[-1][0] and pos + diagonal > 0
        )
        if furthest := max(
            (
                (pos, source_pos)
                for pos, source_pos in ends
                if words[pos - 1] == source[source_pos - 1]
            ),
            default=None,
        ):
            extensions.append((*furthest, edits))
            if (score := furthest[0] - edit_penalty * edits) >= best_score:
                best_score, best_edits = score, edits
        if edits - best_edits >= max_stalled_edits or extensions[-1][0] == len(words):
            break
    return extensions


def _wavefronts(
    words: Sequence[int], source: Sequence[int]
) -> Iterator[dict[int, int]]:
    """Yield the furthest-reaching position on each diagonal for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    wavefront = {0: _common_prefix_length(words, source, 0, 0)}
    while True:
        yield wavefront
        previous, wavefront = wavefront, {}
        for diagonal in range(
            max(min(previous) - 1, -len(words)), min(max(previous) + 1, len(source)) + 1
        ):
            pos = max(
                previous.get(diagonal, -1) + 1,
                previous.get(diagonal + 1, -1) + 1,
                previous.get(diagonal - 1, 0),
            )
            pos = min(pos, len(words), len(source) - diagonal)
            wavefront[diagonal] = pos + _common_prefix_length(
                words, source, pos, pos + diagonal
            )


def _common_prefix_length(
    words: Sequence[int], source: Sequence[int], start: int, source_start: int
) -> int:
    length = 0
    limit = min(len(words) - start, len(source) - source_start)
    while length < limit and words[start + length] == source[source_start + length]:
        length += 1
    return length
