"""Words and their hashes, straight from the bytes of Arrow texts, for use inside tasks.

A word is a run of anything but ASCII white space. Ragged data is a flat array with ``offsets``: the
values of row ``i`` lie from ``offsets[i]`` up to ``offsets[i + 1]``.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this size, which bounds memory and stays in the processor's cache.
SLICE_BYTES = 2**17

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """The words of several texts: byte positions in the texts' common buffer, and 64-bit hashes."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binary values, without a copy, and their offsets."""
    _, offsets, data = texts.buffers()
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Runs of whole texts of about ``size`` bytes, each with the rows that it covers. Nulls become empty."""
    done = 0
    for chunk in filter(
        len, texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    ):
        chunk = chunk.fill_null("") if chunk.null_count else chunk
        cuts = np.flatnonzero(np.diff(text_bytes(chunk)[1][:-1] // size)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(chunk)]):
            yield slice(done + start, done + end), chunk[start:end]
        done += len(chunk)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes are the first of a code point."""
    return (data & 0xC0) != 0x80


def tokenize_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    inside = ~is_space(data)
    continues = np.concatenate([[False], inside]) & np.concatenate([inside, [False]])
    continues[offsets] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    ends = np.flatnonzero(inside & ~continues[1:]) + 1
    return Words(
        starts, ends, _hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
    )


def ngram_hashes(words: Words, size: int, at: np.ndarray) -> np.ndarray:
    """Hashes of the ``size`` words from each word number in ``at`` on; fewer where the text ends sooner."""
    left = count_remaining_words(words)[at]
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(at), np.uint64)
    for ahead in range(size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[ahead:][at] * (left > ahead)
    return mix64(hashes)


def count_remaining_words(words: Words) -> np.ndarray:
    """For each word, the words from it to the end of its text."""
    return np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        len(words.hashes)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    mixed = (mixed ^ (mixed >> 30)) * _MIX_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_2
    return mixed ^ (mixed >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes from there on as a little-endian integer; zeros follow the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` numbers from ``starts[i]`` on, for one ``i`` after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Spans are hashed in pieces of eight bytes: the first piece of each, then all further pieces at once."""
    eights = sliding_uint64(data)

    def hash_pieces(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(
            (eights[at] & _LOW_BYTE_MASKS.take(left, mode="clip"))
            + left.view(np.uint64) * _MIX_1
        )

    lengths = ends - starts
    hashes = hash_pieces(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) >> 3
    at = np.repeat(starts[long], further) + 8 * concat_ranges(
        np.ones_like(long), further
    )
    hashes[long] += np.add.reduceat(
        hash_pieces(at, np.repeat(ends[long], further) - at),
        counts_to_offsets(further)[:-1],
    )
    return hashes
