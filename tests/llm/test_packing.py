"""Test that sequence packing preserves every token and adds little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardsift.llm import bpe, queries
from cardsift.llm.cutting_stock import plan_patterns
from cardsift.llm.packing import pack_documents, place_pieces
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    deduplicate_documents,
)
from tests.support import values


@pytest.mark.parametrize("seed", range(30))
def test_patterns_cover_length_histogram_exactly(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 200])
    histogram = {
        rng.randint(1, capacity): rng.randint(1, 10 ** rng.randrange(12))
        for _ in range(seed * 3)
    }
    packed_counts = Counter()
    for pattern, count in plan_patterns(histogram, capacity).items():
        assert sum(pattern) <= capacity and count > 0
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == histogram


def test_column_generation_outperforms_greedy_packing():
    # Worst case for first-fit decreasing: it uses 11/9 of the optimal number of sequences.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert plan_patterns(histogram, 100) == {(51, 26, 23): 6000, (27, 27, 23, 23): 3000}
    assert sum(plan_patterns(histogram, 100, max_pricings=0).values()) == 11_000


def test_documents_round_trip_through_packing(spark, plain_ids):
    rows = [
        *make_edge_case_rows(5000),
        *((n, generate_text(n % 40, n)) for n in range(200)),
        *((n, "same") for n in range(200, 400)),
    ]
    sequences = pack_documents(
        make_documents_df(spark, rows), bpe.Encoder(), 64, end_id=50256, pad_id=7
    ).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    pieces_by_doc = defaultdict(dict)
    for row in sequences:
        token_ids = np.frombuffer(row.ids, "<u4").tolist()
        offset = 0
        for piece in row.pieces:
            assert piece.offset == offset
            offset += piece.length
            pieces_by_doc[piece.doc_id][piece.start] = token_ids[piece.offset : offset]
        assert (offset, token_ids[offset:]) == (row.n_tokens, [7] * (64 - offset))
    reconstructed = {
        doc_id: [token_id for start in sorted(pieces) for token_id in pieces[start]]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reconstructed == {
        doc_id: [*plain_ids(text), 50256]
        for doc_id, text in deduplicate_documents(rows).items()
    }


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_documents(make_documents_df(spark, []), bpe.Encoder()).isEmpty()
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        place_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), 8)


def test_packing_query_preserves_all_tokens_with_little_padding(
    spark, data_dir, plain_ids
):
    texts = values(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    token_ids_by_doc = {
        doc_id: np.array([*plain_ids(text), 0], "<u4") for doc_id, text in texts
    }
    sequence_lengths = Counter()
    doc_lengths = Counter()
    for piece in queries.packed_pieces(spark, data_dir).orderBy("offset").collect():
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)
