"""Incremental token counts that can be updated after edits without re-encoding the whole text.

Each text gets a segment tree. A leaf stores the character and token counts of a run of pre-tokens, and each
internal node sums its children, so the root holds the totals. The character counts locate the leaves an
edit affects. Only those leaves are re-encoded, and their ancestors are updated.

Trees are plain integer arrays, so they can be stored alongside the texts and updated any number of times.
"""

from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from cardsift.llm import arrays, bpe

# Number of ``bpe`` segments (roughly words) per leaf.
LEAF_SEGMENTS = 32

_TREE_TYPE = pa.list_(pa.int32())
_COUNT_RESULT_TYPE = pa.struct({"n_tokens": pa.int64(), "tree": _TREE_TYPE})
_EDIT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "tree": _TREE_TYPE,
        "reencoded_chars": pa.int64(),
    }
)
_CHARS, _TOKENS = 0, 1
# A leaf boundary stays valid as long as this many characters after it are unchanged.
_BOUNDARY_CONTEXT = 2

Edit = tuple[int, int, str]


def count_tokens(text: Column | str, encoder: bpe.Encoder) -> Column:
    """Encode the full text and return a struct of ``n_tokens`` and ``tree``. Null or empty text has no tokens."""

    def count_batch(texts: pa.Array) -> pa.Array:
        results = []
        for _, chunk in arrays.iter_text_slices(texts, bpe.SLICE_BYTES):
            trees = [_Tree.over(leaves) for leaves in _build_leaves(chunk, encoder)]
            results.append(
                pa.array(
                    [(tree.n_tokens, tree.flat) for tree in trees], _COUNT_RESULT_TYPE
                )
            )
        return pa.concat_arrays(results)

    return arrow_udf(count_batch, from_arrow_type(_COUNT_RESULT_TYPE))(text)


def apply_edits(
    text: Column | str, tree: Column | str, edits: Column | str, encoder: bpe.Encoder
) -> Column:
    """Apply edits and return a struct of the new ``text``, ``n_tokens``, ``tree`` and the ``reencoded_chars`` count.

    ``edits`` is an array of structs, each replacing code points [``start``, ``end``) of the original text
    with ``replacement``. Edits are applied in position order, with ties broken by array order.
    Positions are clamped to the text bounds and to the end of the previous edit. A null edit or null start
    is a no-op, a null end inserts, and a null replacement deletes. Null text is treated as empty. The tree
    is rebuilt if it is null or its character count does not match the text length.
    """

    def edit_batch(texts: pa.Array, trees: pa.Array, edit_lists: pa.Array) -> pa.Array:
        chunks = arrays.iter_text_slices(texts)
        return pa.concat_arrays(
            [
                _apply_edit_batch(chunk, trees[rows], edit_lists[rows], encoder)
                for rows, chunk in chunks
            ]
        )

    return arrow_udf(edit_batch, from_arrow_type(_EDIT_RESULT_TYPE))(text, tree, edits)


class _Tree:
    """Segment tree of character and token counts in heap layout: node 1 is the root and leaves fill the second half."""

    def __init__(self, sums: np.ndarray):
        self._sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "_Tree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * capacity, 2), np.int32)
        sums[capacity : capacity + len(leaves)] = leaves
        tree = cls(sums)
        tree._update_above(capacity, 2 * capacity - 1)
        return tree

    @property
    def flat(self) -> np.ndarray:
        return self._sums.ravel()

    @property
    def n_chars(self) -> int:
        return int(self._sums[1, _CHARS])

    @property
    def n_tokens(self) -> int:
        return int(self._sums[1, _TOKENS])

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the leaf containing ``position`` (or the nearest leaf) and its start and end character offsets."""
        position = max(min(position, self.n_chars - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self._sums):
            left_chars = int(self._sums[2 * node, _CHARS])
            node, start = (
                (2 * node, start)
                if position < start + left_chars
                else (2 * node + 1, start + left_chars)
            )
        return node, start, start + int(self._sums[node, _CHARS])

    def replaced(self, changes: list[tuple[int, int, np.ndarray]]) -> "_Tree":
        """Return a copy with each leaf range [first, last] replaced, rebuilding only if the new leaves don't fit."""
        if all(len(leaves) <= last - first + 1 for first, last, leaves in changes):
            tree = _Tree(self._sums.copy())
            for first, last, leaves in changes:
                tree._sums[first : last + 1] = 0
                tree._sums[first : first + len(leaves)] = leaves
                tree._update_above(first, last)
            return tree
        parts, cursor = [], len(self._sums) // 2
        for first, last, leaves in changes:
            parts += [self._sums[cursor:first], leaves]
            cursor = last + 1
        leaves = np.concatenate([*parts, self._sums[cursor:]])
        return _Tree.over(leaves[leaves[:, _CHARS] > 0])

    def _update_above(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            children = self._sums[2 * first : 2 * last + 2]
            self._sums[first : last + 1] = children[::2] + children[1::2]


@dataclass
class _Region:
    """A contiguous range of leaves, with its character offsets and the edits it contains."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit] = field(default_factory=list)


def _build_leaves(texts: pa.Array, encoder: bpe.Encoder) -> list[np.ndarray]:
    """Return the per-leaf character and token counts for each text."""
    segments = encoder.encode(texts)
    n_leaves = -(-np.diff(segments.offsets) // LEAF_SEGMENTS)
    relative_offsets = LEAF_SEGMENTS * arrays.concat_ranges(
        np.zeros_like(n_leaves), n_leaves
    )
    leaf_offsets = np.append(
        np.repeat(segments.offsets[:-1], n_leaves) + relative_offsets,
        len(segments.counts),
    )
    char_counts = arrays.row_sums(
        arrays.is_utf8_start_byte(arrays.text_bytes(texts)[0]),
        segments.bounds[leaf_offsets],
    )
    leaves = np.column_stack(
        [char_counts, arrays.row_sums(segments.counts, leaf_offsets)]
    )
    return [
        leaves[start:end] for start, end in pairwise(arrays.counts_to_offsets(n_leaves))
    ]


def _apply_edit_batch(
    texts: pa.Array, stored_trees: pa.Array, edit_lists: pa.Array, encoder: bpe.Encoder
) -> pa.StructArray:
    plans, region_texts = [], []
    for row, (text, stored_tree, raw_edits) in enumerate(
        zip(texts.to_pylist(), stored_trees, edit_lists.to_pylist())
    ):
        tree = (
            _Tree(stored_tree.values.to_numpy().reshape(-1, 2))
            if stored_tree.is_valid and len(stored_tree)
            else None
        )
        if tree is None or tree.n_chars != len(text):
            tree = _Tree.over(*_build_leaves(texts[row : row + 1], encoder))
        edits = _sort_edits(raw_edits or [], len(text))
        regions = _find_edit_regions(tree, edits)
        plans.append((_splice_edits(text, 0, len(text), edits), tree, regions))
        region_texts += [
            _splice_edits(text, region.start, region.end, region.edits)
            for region in regions
        ]

    new_leaves = iter(
        _build_leaves(pa.array(region_texts, pa.string()), encoder)
        if region_texts
        else []
    )
    results = []
    for text, tree, regions in plans:
        changes = [(region.first, region.last, next(new_leaves)) for region in regions]
        tree = tree.replaced(changes)
        results.append(
            (
                text,
                tree.n_tokens,
                tree.flat,
                sum(int(leaves[:, _CHARS].sum()) for *_, leaves in changes),
            )
        )
    return pa.array(results, _EDIT_RESULT_TYPE)


def _sort_edits(raw_edits: list[dict | None], text_length: int) -> list[Edit]:
    valid_edits = [
        (
            edit["start"],
            edit["start"] if edit["end"] is None else edit["end"],
            edit["replacement"] or "",
        )
        for edit in raw_edits
        if edit and edit["start"] is not None
    ]
    edits, cursor = [], 0
    for start, end, replacement in sorted(valid_edits, key=lambda edit: edit[:2]):
        start = min(max(start, cursor), text_length)
        cursor = min(max(end, start), text_length)
        edits.append((start, cursor, replacement))
    return edits


def _find_edit_regions(tree: _Tree, edits: list[Edit]) -> list[_Region]:
    """Return the leaf ranges affected by the edits, extended to boundaries that remain valid."""
    regions: list[_Region] = []
    for edit in edits:
        first, start, _ = tree.leaf_at(edit[0] - _BOUNDARY_CONTEXT)
        last, _, end = tree.leaf_at(edit[1])
        if not regions or regions[-1].last < first:
            regions.append(_Region(first, last, start, end))
        regions[-1].last, regions[-1].end = last, end
        regions[-1].edits.append(edit)
    return regions


def _splice_edits(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])
