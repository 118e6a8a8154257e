"""Byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, and the bit prefix selects one of 255 trees. A node
at depth d counts the zeros and ones observed after one d-byte context. Its weighted probability is the
average of its Krichevsky-Trofimov (KT) estimate and the product over its children, so the root is a
mixture of all pruned trees. Texts are scored with the trained mixture; the model does not adapt
during scoring.

The counts depend only on the frequency of each n-gram (a byte plus its context). Subtrees below depth 2
are independent, so they are built and queried in shards keyed by the last two context bytes. The alphabet
bounds the size of each subtree regardless of context frequency, as well as the 65,535 nodes above them.

An n-gram is packed into an integer with the predicted byte highest and the oldest byte lowest. A node id
is a leading 1, the bit prefix and the context, in that order, so dropping its lowest byte gives its parent.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr, pmod, shiftright, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from cardsift.llm import arrays
from cardsift.llm.corpus import get_shuffle_partitions, stored_result
from cardsift.llm.token_tables import TokenBlocks
from cardsift.sources.scratch import materialize

SHARD_DEPTH, MAX_DEPTH = 2, 6
# Neither byte occurs in UTF-8. START pads the context before a text; END is predicted at its end.
START, END = b"\xfe", b"\xff"

# ``own_weight`` is the fraction of a node's weighted probability contributed by its own KT estimate.
_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["node", "zeros", "ones"], pa.int64()),
        "log_weighted": pa.float64(),
        "own_weight": pa.float64(),
    }
)


@stored_result
def score_texts(docs: DataFrame, training: Column, depth: int = 4) -> DataFrame:
    """Score each document, returning ``doc_id``, ``n_bytes``, ``score`` and ``bits_per_byte``.

    The model is trained on every byte of the documents matching the ``training`` predicate, with ASCII letters
    lowercased and up to ``depth`` bytes of context. ``score`` is the log10 probability of the whole text and its
    end marker. The marker counts as a byte, so ``n_bytes`` is 1 for null or empty text. With no training data,
    each byte costs eight bits.
    """
    if not SHARD_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from {SHARD_DEPTH} to {MAX_DEPTH} bytes")
    blocks = TokenBlocks(docs, training, partial(_extract_byte_ngrams, depth=depth))
    ngram_shards = _group_by_shard(
        blocks.counts(), shiftright("token", 8 * (depth - SHARD_DEPTH))
    )
    nodes_df = materialize(_build_lower_levels(ngram_shards, depth))
    top_levels = _build_top_levels(nodes_df)

    def score_ngrams(ngrams: pa.Table, subtrees: pa.Table) -> pa.Table:
        tree = pa.concat_tables(
            [top_levels, subtrees.select(_NODE_SCHEMA.names)]
        ).sort_by("node")
        tokens = np.sort(ngrams["token"].to_numpy())
        return pa.table(
            {"token": tokens, "score": _log10_probabilities(tokens, tree, depth)}
        )

    subtree_shards = _group_by_shard(
        nodes_df, expr(f"shiftright(node, 8 * (depth - {SHARD_DEPTH}))")
    )
    scores_df = materialize(
        ngram_shards.cogroup(subtree_shards).applyInArrow(
            score_ngrams, "token long, score double"
        )
    )
    bits_per_byte = -col("score") * math.log2(10) / col("n_tokens")
    return blocks.sum_by_document(scores_df).select(
        "doc_id",
        col("n_tokens").alias("n_bytes"),
        "score",
        bits_per_byte.alias("bits_per_byte"),
    )


def _build_lower_levels(shards: GroupedData, depth: int) -> DataFrame:
    """Build the nodes at ``SHARD_DEPTH`` and deeper, with a ``depth`` column."""

    def build_subtrees(ngrams: pa.Table) -> pa.Table:
        training_ngrams = ngrams.filter(pc.greater(ngrams["n"], 0))
        leaves, bits = _decisions(training_ngrams["token"].to_numpy(), depth)
        counts = training_ngrams["n"].to_numpy()
        levels = [
            _compute_node_weights(
                leaves.ravel(), (counts * (1 - bits)).ravel(), (counts * bits).ravel()
            )
        ]
        while len(levels) <= depth - SHARD_DEPTH:
            levels.append(_build_parent_level(levels[-1]))
        depths = np.repeat(
            np.arange(depth, SHARD_DEPTH - 1, -1, np.int32),
            [len(level) for level in levels],
        )
        return pa.concat_tables(levels).append_column("depth", pa.array(depths))

    return shards.applyInArrow(
        build_subtrees, from_arrow_schema(_NODE_SCHEMA).add("depth", "integer")
    )


def _build_top_levels(nodes_df: DataFrame) -> pa.Table:
    child_sums = (
        nodes_df.where(col("depth") == SHARD_DEPTH)
        .groupBy(shiftright("node", 8))
        .sum("zeros", "ones", "log_weighted")
        .toArrow()
    )
    root_children = _compute_node_weights(
        *(column.to_numpy() for column in child_sums.columns)
    )
    return pa.concat_tables([_build_parent_level(root_children), root_children])


def _group_by_shard(df: DataFrame, context_bytes: Column) -> GroupedData:
    """Group rows by a hash of the two lowest bytes of ``context_bytes``. Each shard holds multiple contexts."""
    shard = pmod(
        xxhash64(context_bytes.bitwiseAND(0xFFFF)), 4 * get_shuffle_partitions(df)
    )
    return df.withColumn("shard", shard).groupBy("shard")


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    padded = pc.binary_join_element_wise(
        START * depth, pc.ascii_lower(texts).cast(pa.binary()), END, b""
    )
    data, offsets = arrays.text_bytes(padded)
    is_ngram_start = np.ones(len(data), bool)
    is_ngram_start[offsets[1:, None] - np.arange(1, depth + 1)] = False
    ngrams = (arrays.sliding_uint64(data) & (256 ** (depth + 1) - 1))[is_ngram_start]
    return ngrams.view(np.int64), offsets - depth * np.arange(len(offsets))


def _decisions(ngrams: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf ids and bits of each n-gram's eight binary decisions, both of shape ``(8, len(ngrams))``."""
    byte, context = np.divmod(ngrams, 256**depth)
    bit_prefixes = (byte | 256) >> np.arange(8)[:, None]
    return (bit_prefixes >> 1) << (8 * depth) | context, bit_prefixes & 1


def _build_parent_level(level: pa.Table) -> pa.Table:
    node_ids, zeros, ones, log_weighted = (
        column.to_numpy() for column in level.columns[:4]
    )
    return _compute_node_weights(node_ids >> 8, zeros, ones, log_weighted)


def _compute_node_weights(
    node_ids: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None = None,
) -> pa.Table:
    """Aggregate entries by node id and compute each node's weights. ``log_children`` is None for leaves."""
    order = np.argsort(node_ids, kind="stable")
    group_starts = np.flatnonzero(np.diff(node_ids[order], prepend=0))
    zeros, ones = (
        np.add.reduceat(counts[order], group_starts) for counts in (zeros, ones)
    )
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    if log_children is None:
        log_weighted = log_kt
        own_weight = np.ones(len(group_starts))
    else:
        log_total = np.logaddexp(
            log_kt, np.add.reduceat(log_children[order], group_starts)
        )
        log_weighted = log_total - math.log(2)
        own_weight = np.exp(log_kt - log_total)
    return pa.table(
        [node_ids[order][group_starts], zeros, ones, log_weighted, own_weight],
        schema=_NODE_SCHEMA,
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values), float)[inverse]


def _log10_probabilities(ngrams: np.ndarray, nodes: pa.Table, depth: int) -> np.ndarray:
    """Return each n-gram's log10 probability, mixing bit estimates from leaf to root. Unseen contexts predict 0.5."""
    node_ids, zeros, ones, _, own_weight = (
        np.append(column.to_numpy(), 0) for column in nodes.columns
    )
    log10_probs = np.zeros(len(ngrams))
    for leaves, bits in zip(*_decisions(ngrams, depth)):
        probability = np.full(len(ngrams), 0.5)
        for dropped_bytes in range(depth + 1):
            path_ids = leaves >> 8 * dropped_bytes
            indices = np.searchsorted(node_ids[:-1], path_ids)
            estimate = (np.where(bits, ones[indices], zeros[indices]) + 0.5) / (
                zeros[indices] + ones[indices] + 1
            )
            probability += np.where(
                node_ids[indices] == path_ids, own_weight[indices], 0.0
            ) * (estimate - probability)
        log10_probs += np.log10(probability)
    return log10_probs
