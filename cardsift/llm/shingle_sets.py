"""Per-document word shingle sets, pruned for a similarity join.

Shingle frequencies are computed over the whole corpus. Each block of documents sends its distinct shingles, as
packed arrays, to shards that aggregate the counts and return a one-byte frequency level for each. Most shingles
occur only once. These cannot be in any intersection, so a document with too many of them cannot match another.

Counts are keyed by the leading bits of the shingle hash. Collisions overestimate frequencies, which makes
pruning less effective but never drops a matching pair.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cardsift.llm import arrays
from cardsift.llm.corpus import estimate_block_count, assign_blocks
from cardsift.llm.prefix_signatures import JaccardThreshold, compute_signatures

# A task sorts one block's shingles at a time, using about 20 times the block's on-disk size in memory.
BLOCK_BYTES = 8 * 2**20

_COUNT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "sender": pa.int32(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_LEVEL_SCHEMA = pa.schema(
    {"shard": pa.int32(), "sender": pa.int32(), "levels": pa.binary()}
)
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
        "largest_partner": pa.list_(pa.int64()),
    }
)


def build_shingle_sets(
    texts: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and shingle set ``size``.

    Documents that could match another also get a ``digest`` of the set. Only the first document per block and
    digest gets the ``shared`` shingles and the ``signature`` and ``largest_partner`` arrays.
    """
    n_blocks = estimate_block_count(texts, BLOCK_BYTES)
    # Each shard receives about half a block's worth of shingles.
    shard_bits = n_blocks.bit_length() + 1

    def count_block_shingles(block: pa.Table) -> pa.Table:
        keys = _block_shingle_sets(block, shingle_words)[0]
        keys >>= 32 - shard_bits
        keys.sort()
        bounds = np.searchsorted(
            keys, np.arange(2**shard_bits + 1, dtype=np.uint64) << 32
        )
        rows = []
        for shard in np.flatnonzero(np.diff(bounds)):
            distinct_keys, counts = np.unique(
                keys[bounds[shard] : bounds[shard + 1]].astype(np.uint32),
                return_counts=True,
            )
            capped_counts = np.minimum(counts, 255).astype(np.uint8)
            rows.append(
                (
                    shard,
                    block["block"][0].as_py(),
                    distinct_keys.tobytes(),
                    capped_counts.tobytes(),
                )
            )
        return _to_arrow_table(rows, _COUNT_SCHEMA)

    def compute_frequency_levels(shard: pa.Table) -> pa.Table:
        keys = arrays.text_bytes(shard["keys"].combine_chunks())[0].view(np.uint32)
        counts, offsets = arrays.text_bytes(shard["counts"].combine_chunks())
        codes = _dense_ranks(keys)
        levels = np.ceil(np.log2(np.bincount(codes, counts))).astype(np.uint8)[codes]
        packed_levels = [
            levels[start:end].tobytes() for start, end in pairwise(offsets)
        ]
        return pa.table(
            [shard["shard"], shard["sender"], packed_levels], schema=_LEVEL_SCHEMA
        )

    def prune_sets(block: pa.Table, shard_levels: pa.Table) -> pa.Table:
        shingles, offsets = _block_shingle_sets(block, shingle_words)
        levels = np.frombuffer(
            b"".join(shard_levels.sort_by("shard")["levels"].to_pylist()), np.uint8
        )
        levels = levels[_dense_ranks(shingles >> 32 - shard_bits)]
        rows, seen_digests = [], set()
        for doc_id, (start, end) in sorted(
            zip(block["doc_id"].to_pylist(), pairwise(offsets.tolist()))
        ):
            size = end - start
            is_shared = levels[start:end] > 0
            digest, join_fields = None, (None, None, None)
            if size and np.count_nonzero(is_shared) >= threshold.least_overlap(size):
                digest = xxhash.xxh3_128_digest(shingles[start:end])
            if digest and digest not in seen_digests:
                seen_digests.add(digest)
                shared = shingles[start:end][is_shared]
                keys, max_partner_sizes = compute_signatures(
                    shared, levels[start:end][is_shared], size, threshold
                )
                join_fields = (
                    shared.view(np.int64),
                    keys.view(np.int64),
                    max_partner_sizes,
                )
            rows.append((doc_id, size, digest, *join_fields))
        return _to_arrow_table(rows, _SET_SCHEMA)

    blocks = assign_blocks(texts, n_blocks).groupBy("block")
    counts = blocks.applyInArrow(count_block_shingles, from_arrow_schema(_COUNT_SCHEMA))
    levels = counts.groupBy("shard").applyInArrow(
        compute_frequency_levels, from_arrow_schema(_LEVEL_SCHEMA)
    )
    return blocks.cogroup(levels.groupBy("sender")).applyInArrow(
        prune_sets, from_arrow_schema(_SET_SCHEMA)
    )


def _block_shingle_sets(
    block: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    sets = []
    for _, texts in arrays.iter_text_slices(block["text"]):
        words = arrays.tokenize_words(pc.ascii_lower(texts))
        n_words = np.diff(words.offsets)
        n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
        hashes = arrays.ngram_hashes(
            words, shingle_words, arrays.concat_ranges(words.offsets[:-1], n_shingles)
        )
        for start, end in pairwise(arrays.counts_to_offsets(n_shingles)):
            doc_hashes = np.sort(hashes[start:end])
            sets.append(doc_hashes[_differs_from_previous(doc_hashes)])
    return np.concatenate(sets), arrays.counts_to_offsets(
        np.array([len(doc_hashes) for doc_hashes in sets])
    )


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(_differs_from_previous(keys[order]), dtype=np.int32) - 1
    return ranks


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
