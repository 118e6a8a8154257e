"""A cheap prefilter, with no false negatives, that drops document pairs sharing only a few words by chance.

Chance matches on short word n-grams become more common as a corpus grows, and aligning a match requires its
context in both texts. A sketch with four hash bits per word is enough to reject pairs with too little overlap:
equal words have equal bits, so the sketches share at least as many trigrams as the texts do.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardsift.llm import arrays
from cardsift.llm.corpus import stored_result
from cardsift.sources.scratch import materialize

# Sketches pack two words per byte and are split into overlapping tiles to avoid joining a match to an entire long text.
_TILE_BYTES = 256
# Approximate shuffle write size per match.
_MATCH_BYTES = 128
_TRIGRAM_BITS = 12

_TILE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "tile": pa.int32(), "sketch": pa.binary()}
)
_PAIR_SCHEMA = pa.schema(dict.fromkeys(["doc_id", "source_doc_id"], pa.int64()))


@stored_result
def promising_pairs(
    matches: DataFrame, texts: DataFrame, reach: int, min_runs: int, turn_bytes: int
) -> DataFrame:
    """Return the candidate (``doc_id``, ``source_doc_id``) pairs that may share ``min_runs`` trigrams around a match.

    A match starts at word offsets ``at`` and ``source_at``, and its context extends ``reach`` words on either side
    of the matching words. ``matches`` is processed in passes that each shuffle about ``turn_bytes``.
    """
    # A match longer than min_runs + 1 words already contains enough shared trigrams.
    context_bytes = (2 * reach + min_runs + 1) // 2 + 1
    tiles = materialize(
        texts.mapInArrow(
            partial(_tile_batches, overlap=context_bytes),
            from_arrow_schema(_TILE_SCHEMA),
        )
    )
    n_passes = max(math.ceil(matches.count() * _MATCH_BYTES / turn_bytes), 1)

    def with_sketch(df: DataFrame, sketch_tiles: DataFrame, prefix: str) -> DataFrame:
        start = shiftright(greatest(col(f"{prefix}at") - reach, lit(0)), 1)
        keyed = df.withColumn("tile", (start / _TILE_BYTES).cast("int"))
        joined = keyed.join(
            sketch_tiles.withColumnRenamed("doc_id", f"{prefix}doc_id").hint("merge"),
            [f"{prefix}doc_id", "tile"],
        )
        context = substring("sketch", start % _TILE_BYTES + 1, context_bytes)
        return joined.select(
            *df.drop(f"{prefix}at").columns, context.alias(f"{prefix}around")
        )

    def find_candidates(pass_index: int) -> DataFrame:
        in_pass = pmod(xxhash64("doc_id"), n_passes) == pass_index
        pass_matches = matches.where(in_pass).select(
            *_PAIR_SCHEMA.names, "at", "source_at"
        )
        sketched = with_sketch(
            with_sketch(pass_matches, tiles, "source_"), tiles.where(in_pass), ""
        )
        return materialize(
            sketched.mapInArrow(
                partial(_pair_batches, min_runs=min_runs),
                from_arrow_schema(_PAIR_SCHEMA),
            )
        )

    return reduce(DataFrame.union, map(find_candidates, range(n_passes))).distinct()


def _tile_batches(
    batches: Iterator[pa.RecordBatch], overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = []
        for rows, texts in arrays.iter_text_slices(batch["text"]):
            words = arrays.tokenize_words(pc.ascii_lower(texts))
            nibbles = words.hashes.astype(np.uint8) & 15
            offsets = words.offsets.tolist()
            packed = nibbles << 4 | np.roll(nibbles, -1) * (
                arrays.count_remaining_words(words) > 1
            )
            for doc_id, doc_start, doc_end in zip(
                batch["doc_id"][rows].to_pylist(), offsets, offsets[1:]
            ):
                sketch = packed[doc_start:doc_end:2].tobytes()
                for tile, start in enumerate(range(0, len(sketch), _TILE_BYTES)):
                    tiles.append(
                        (doc_id, tile, sketch[start : start + _TILE_BYTES + overlap])
                    )
        yield pa.RecordBatch.from_struct_array(pa.array(tiles, pa.struct(_TILE_SCHEMA)))


def _pair_batches(
    batches: Iterator[pa.RecordBatch], min_runs: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_shared = np.zeros(len(batch), np.int64)
        for rows, sketches in arrays.iter_text_slices(batch["around"], 2**14):
            in_source = np.zeros(len(sketches) << _TRIGRAM_BITS, bool)
            in_source[_encode_trigrams(batch["source_around"][rows])] = True
            trigrams = _encode_trigrams(sketches)
            n_shared[rows] = np.bincount(
                trigrams[in_source[trigrams]] >> _TRIGRAM_BITS, minlength=len(sketches)
            )
        yield batch.select(_PAIR_SCHEMA.names).filter(pa.array(n_shared >= min_runs))


def _encode_trigrams(sketches: pa.Array) -> np.ndarray:
    """Encode each trigram as an integer: the row index in the high bits, followed by the three 4-bit word hashes."""
    data, offsets = arrays.text_bytes(sketches)
    nibbles = np.stack([data >> 4, data & 15], axis=1).ravel().astype(np.uint16)
    row_indices = arrays.offsets_to_row_indices(2 * offsets)
    trigrams = row_indices[2:] << _TRIGRAM_BITS | (
        nibbles[:-2] << 8 | nibbles[1:-1] << 4 | nibbles[2:]
    )
    return trigrams[row_indices[:-2] == row_indices[2:]]
