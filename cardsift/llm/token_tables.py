"""Corpus-wide token counts and per-document sums of values from a token lookup table.

Lookup tables grow with the corpus, so they are never broadcast. To avoid shuffling a row per token
occurrence, each block of documents looks up its distinct tokens once, and the results are cogrouped with
the block's texts. Even the most frequent token therefore produces only one row per block.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from cardsift.llm import arrays
from cardsift.llm.corpus import (
    estimate_block_count,
    assign_blocks,
    deduplicate_documents,
)
from cardsift.sources.scratch import materialize

# Maps texts to a flat array of 64-bit integer tokens (-1 is reserved) and per-text offsets.
Tokenizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Larger blocks need fewer lookups overall, but a task must hold one block's texts and tokens in memory.
BLOCK_BYTES = 12 * 2**20

_TOKEN_REQUEST_SCHEMA = pa.schema(
    {"asker": pa.int32(), "token": pa.int64(), "n": pa.int64()}
)
_EMPTY_SLOT = -1


class TokenBlocks:
    """Deduplicated documents grouped into blocks, with a materialized table of each block's distinct tokens.

    ``is_training`` is a predicate that selects the training rows of ``docs``; null is treated as false.
    """

    def __init__(self, docs: DataFrame, is_training: Column, tokenize: Tokenizer):
        def count_block_tokens(block: pa.Table) -> pa.Table:
            counter = _HashTable(1)
            weights = block["trains"].to_numpy().astype(float)
            for rows, chunk in arrays.iter_text_slices(block["text"]):
                tokens, offsets = tokenize(chunk)
                slots = counter.slots(tokens)
                np.add.at(
                    counter.values[0], slots, np.repeat(weights[rows], np.diff(offsets))
                )
            tokens, (counts,) = counter.entries()
            return pa.table(
                [
                    pa.repeat(block["block"][0], len(tokens)),
                    tokens,
                    counts.astype(np.int64),
                ],
                schema=_TOKEN_REQUEST_SCHEMA,
            )

        training_flag = coalesce(is_training, lit(False)).alias("trains")
        texts = deduplicate_documents(
            docs.select(col("doc_id").cast("long"), "text", training_flag)
        )
        self._blocks = assign_blocks(
            texts, estimate_block_count(texts, BLOCK_BYTES)
        ).groupBy("block")
        self._tokenize = tokenize
        self._asked = materialize(
            self._blocks.applyInArrow(
                count_block_tokens, from_arrow_schema(_TOKEN_REQUEST_SCHEMA)
            )
        )

    def counts(self) -> DataFrame:
        """Return every ``token`` in the corpus with its count ``n`` in the training documents, which may be 0."""
        return materialize(self._asked.groupBy("token").agg(F.sum("n").alias("n")))

    def sum_by_document(self, values: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_tokens`` and the sum of each ``values`` column over its tokens.

        ``values`` must have one row per ``token`` and double-typed value columns. Missing tokens contribute 0.
        """
        value_cols = [name for name in values.columns if name != "token"]
        tokenize = self._tokenize
        output_schema = pa.schema(
            {
                "doc_id": pa.int64(),
                "n_tokens": pa.int64(),
                **dict.fromkeys(value_cols, pa.float64()),
            }
        )

        def sum_token_values(block: pa.Table, block_values: pa.Table) -> pa.Table:
            lookup = _HashTable(len(value_cols))
            slots = lookup.slots(block_values["token"].to_numpy())
            lookup.values[:, slots] = [
                block_values[name].to_numpy() for name in value_cols
            ]
            n_tokens = np.zeros(len(block), np.int64)
            sums = np.zeros((len(value_cols), len(block)))
            for rows, chunk in arrays.iter_text_slices(block["text"]):
                tokens, offsets = tokenize(chunk)
                slots, n_tokens[rows] = lookup.slots(tokens), np.diff(offsets)
                sums[:, rows] = [
                    arrays.row_sums(column.take(slots), offsets)
                    for column in lookup.values
                ]
            return pa.table([block["doc_id"], n_tokens, *sums], schema=output_schema)

        block_values = self._asked.drop("n").join(values.hint("shuffle_hash"), "token")
        return self._blocks.cogroup(block_values.groupBy("asker")).applyInArrow(
            sum_token_values, from_arrow_schema(output_schema)
        )


class _HashTable:
    """Vectorized linear-probing hash table keyed by token. Unlike Arrow's kernels, it keeps state across slices."""

    def __init__(self, columns: int):
        self._tokens = np.full(1, _EMPTY_SLOT)
        self._size = 0
        self.values = np.zeros((columns, 1))

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        occupied = np.flatnonzero(self._tokens != _EMPTY_SLOT)
        return self._tokens[occupied], self.values[:, occupied]

    def slots(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index in ``values``, valid until the next call. Insert new tokens with zero values."""
        if (min_capacity := 2 * (self._size + len(tokens))) > len(self._tokens):
            self._grow(1 << min_capacity.bit_length())
        bits = len(self._tokens).bit_length() - 1
        slots = (tokens.view(np.uint64) * arrays.GOLDEN_RATIO_64 >> (64 - bits)).view(
            np.int64
        )
        pending = np.flatnonzero(self._tokens.take(slots) != tokens)
        while len(pending):
            probe_slots = slots[pending]
            pending_tokens = tokens[pending]
            candidates = np.flatnonzero(self._tokens[probe_slots] == _EMPTY_SLOT)
            # When several tokens collide on an empty slot, the last write wins.
            self._tokens[probe_slots[candidates]] = candidates
            inserted = candidates[self._tokens[probe_slots[candidates]] == candidates]
            self._tokens[probe_slots[inserted]] = pending_tokens[inserted]
            self._size += len(inserted)
            pending = pending[self._tokens[probe_slots] != pending_tokens]
            slots[pending] = (slots[pending] + 1) & (2**bits - 1)
        return slots

    def _grow(self, capacity: int) -> None:
        tokens, values = self.entries()
        self._tokens, self._size, self.values = (
            np.full(capacity, _EMPTY_SLOT),
            0,
            np.zeros((len(values), capacity)),
        )
        self.values[:, self.slots(tokens)] = values
