"""Batched byte-level BPE that encodes each distinct word only once.

Merges never cross pre-token boundaries, and whitespace directly followed by non-whitespace always
starts a pre-token. Text can therefore be split at these positions into segments that encode
independently, and detecting a boundary requires only the two characters after it.
"""

import json
import os
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from cardsift.llm import arrays

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Larger than the default slice size, because the fraction of distinct words drops as slices grow.
SLICE_BYTES = 4 * 2**20

# Pre-tokenization pattern for byte-level BPE.
_PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_NON_SPACE_BYTE = np.array(
    [byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)]
)
_MAX_WORD_BYTES = 4096


class Segments(NamedTuple):
    """A batch of encoded texts. Segment ``i`` has byte range ``bounds[i : i + 2]`` and ``counts[i]`` tokens."""

    bounds: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray
    pool: np.ndarray
    pool_starts: np.ndarray

    def ids(self, row: int) -> np.ndarray:
        """Return the token ids of the text at index ``row``."""
        row_segments = slice(self.offsets[row], self.offsets[row + 1])
        return self.pool[
            arrays.concat_ranges(
                self.pool_starts[row_segments], self.counts[row_segments]
            )
        ]


class Encoder:
    """Byte-level BPE encoder for a ``tokenizers`` file. Special token strings are encoded as ordinary text.

    The file is read on the driver, by default from the ``TOKENIZER_DIR`` directory, and its contents are
    serialized with the tasks.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        self._definition = Path(path).read_text(encoding="utf-8")
        self._engines: (
            tuple[tokenizers.Tokenizer, tiktoken.Encoding, np.ndarray] | None
        ) = None
        if not _is_plain_byte_bpe(json.loads(self._definition)):
            raise ValueError(
                f"Not a plain byte-level BPE with ids in the order of its merges: {path}"
            )

    def encode(self, texts: pa.Array) -> Segments:
        data, offsets = arrays.text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: max(len(data) - 1, 0)] = (
            arrays.is_space(data[:-1]) & _IS_NON_SPACE_BYTE[data[1:]]
        )
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        dict_encoded = segments.dictionary_encode()
        pool, starts, counts = self._encode_each(dict_encoded.dictionary)
        dict_indices = dict_encoded.indices.to_numpy()
        return Segments(
            bounds,
            np.searchsorted(bounds, offsets),
            counts[dict_indices],
            pool,
            starts[dict_indices],
        )

    def _encode_each(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with each segment's start offset and token count.

        Short segments that start at a whitespace boundary are concatenated and encoded in a single tiktoken
        call. The few others, mostly the first word of each text, fall back to the ``tokenizers`` tokenizer.
        """
        self._engines = self._engines or _load(self._definition)
        tokenizer, tiktoken_encoding, token_lengths = self._engines
        data, offsets = arrays.text_bytes(segments)
        sizes = np.diff(offsets)
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        is_word = (
            arrays.is_space(data[offsets[:-1]])
            & _IS_NON_SPACE_BYTE[second_bytes]
            & (sizes <= _MAX_WORD_BYTES)
        )

        word_ids = tiktoken_encoding.encode_to_numpy(
            data[np.repeat(is_word, sizes)].tobytes().decode()
        )
        word_offsets = np.searchsorted(
            arrays.counts_to_offsets(token_lengths[word_ids]),
            arrays.counts_to_offsets(sizes[is_word]),
        )
        fallback_segments = segments.filter(pa.array(~is_word)).to_pylist()
        fallback_ids = [
            tokenizer.encode(segment, add_special_tokens=False).ids
            for segment in fallback_segments
        ]
        fallback_offsets = len(word_ids) + arrays.counts_to_offsets(
            np.array([len(ids) for ids in fallback_ids])
        )

        starts, counts = np.zeros((2, len(segments)), np.int64)
        starts[is_word], counts[is_word] = word_offsets[:-1], np.diff(word_offsets)
        starts[~is_word], counts[~is_word] = fallback_offsets[:-1], np.diff(
            fallback_offsets
        )
        return (
            np.concatenate(
                [word_ids, np.fromiter(chain.from_iterable(fallback_ids), np.uint32)]
            ),
            starts,
            counts,
        )


def _is_plain_byte_bpe(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        definition["normalizer"]
        or not is_plain_byte_level
        or model["type"] != "BPE"
        or model.get("end_of_word_suffix")
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


def _load(
    definition: str,
) -> tuple[tokenizers.Tokenizer, tiktoken.Encoding, np.ndarray]:
    """Return the tokenizer, a tiktoken encoding with the same vocabulary, and the byte length of each token."""
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    # The file stores printable bytes as themselves and maps the rest to code points starting at 256.
    non_printable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    code_point_to_byte = dict(enumerate(non_printable, 256))
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_lengths[list(ranks.values())] = [len(token) for token in ranks]
    tiktoken_encoding = tiktoken.Encoding(
        "byte_bpe", pat_str=_PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
    )
    return tokenizer, tiktoken_encoding, token_lengths
