"""Packing tokenized documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. ``cutting_stock`` builds packing patterns from
a histogram of piece lengths. Pieces are then ranked within each length and assigned to the pattern slots
of that length. Only the histogram is collected to the driver.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from cardsift.llm import arrays, bpe
from cardsift.llm.corpus import (
    get_shuffle_partitions,
    stored_result,
    select_unique_texts,
)
from cardsift.llm.cutting_stock import Pattern, plan_patterns
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import from_records

SEQUENCE_LENGTH = 1024
# Token ids are serialized to binary columns as little-endian uint32.
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64()),
        "ids": pa.binary(),
    }
)
_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_documents(
    docs: DataFrame,
    encoder: bpe.Encoder,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into training sequences with ``sequence_id``, ``n_tokens``, padded ``ids`` and ``pieces``.

    Each entry of ``pieces`` has ``offset``, ``doc_id``, ``start`` and ``length``, which can be used to build
    attention masks.
    """
    placed_pieces = place_pieces(
        split_into_pieces(docs, encoder, sequence_length, end_id), sequence_length
    )
    piece = struct("offset", "doc_id", "start", "length", "ids")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(piece)).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(token_ids, sequence_length * ID_TYPE.itemsize, padding).alias("ids"),
        transform("pieces", lambda entry: entry.dropFields("ids")).alias("pieces"),
    )


def split_into_pieces(
    docs: DataFrame,
    encoder: bpe.Encoder,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of ``sequence_length`` tokens.

    The last piece may be shorter. Output columns are ``doc_id``, ``start`` (the token offset in the document),
    ``length``, ``doc_tokens`` and ``ids``. A null or empty text produces one piece containing only ``end_id``.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in arrays.iter_text_slices(batch["text"], bpe.SLICE_BYTES):
                segments, pieces = encoder.encode(texts), []
                for row_index, doc_id in enumerate(batch["doc_id"][rows].to_pylist()):
                    token_ids = np.append(segments.ids(row_index), end_id).astype(
                        ID_TYPE
                    )
                    for start in range(0, len(token_ids), sequence_length):
                        piece = token_ids[start : start + sequence_length]
                        pieces.append(
                            (doc_id, start, len(piece), len(token_ids), piece.tobytes())
                        )
                yield pa.record_batch(list(zip(*pieces)), _PIECE_SCHEMA)

    return select_unique_texts(docs).mapInArrow(
        tokenize_and_split, from_arrow_schema(_PIECE_SCHEMA)
    )


@stored_result
def place_pieces(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``; other columns are passed through. Pieces of equal
    length are interchangeable and are assigned in order of hash bucket of (``doc_id``, ``start``), then by that key.
    """
    input_pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        input_pieces.select("doc_id", "start", "length", struct("*").alias("piece"))
    )
    histogram = dict(materialized.groupBy("length").count().head(sequence_length + 1))
    if not all(length and 0 < length <= sequence_length for length in histogram):
        raise ValueError(f"Every piece must have 1 to {sequence_length} tokens")
    schema = StructType([StructField(name, LongType()) for name in _PLACEMENT_COLUMNS])
    # Safe to broadcast: with at most a few patterns per length, the table size is bounded by the sequence length.
    placements = broadcast(
        from_records(
            pieces.sparkSession,
            _iter_placements(plan_patterns(histogram, sequence_length)),
            schema,
        )
    )

    relative_rank = col("rank") - col("first_rank")
    return (
        _rank_within_length(materialized)
        .join(placements, "length")
        .where((relative_rank >= 0) & (col("rank") < col("end_rank")))
        .select(
            "piece.*",
            (
                col("first_sequence")
                + call_function("div", relative_rank, col("per_sequence"))
            ).alias("sequence_id"),
            (
                col("first_offset")
                + relative_rank % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length. Hash buckets avoid skew, since half of all pieces may be full-length."""
    bucketed = pieces.withColumn(
        "bucket", pmod(xxhash64("doc_id", "start"), 4 * get_shuffle_partitions(pieces))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    )
    bucket_counts = bucketed.groupBy("length", "bucket").count()
    bucket_offsets = bucket_counts.select(
        "length", "bucket", (cumulative_count - col("count")).alias("before")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("doc_id", "start")
    )
    return bucketed.join(bucket_offsets, ["length", "bucket"]).withColumn(
        "rank", col("before") + rank_in_bucket - 1
    )


def _iter_placements(plan: Mapping[Pattern, int]) -> Iterator[dict[str, int]]:
    """Yield the assigned rank range and its starting sequence and offset for each piece length in each pattern."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan.items():
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            end_rank = next_rank[length] + n_sequences * per_sequence
            yield dict(
                zip(
                    _PLACEMENT_COLUMNS,
                    (
                        length,
                        next_rank[length],
                        end_rank,
                        per_sequence,
                        first_sequence,
                        offset,
                    ),
                )
            )
            next_rank[length] = end_rank
            offset += per_sequence * length
        first_sequence += n_sequences
