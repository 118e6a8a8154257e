"""Test the unigram and context tree weighting (CTW) models against their definitions and on held-out text."""

import math
import random
import zlib
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from cardsift.llm import queries
from cardsift.llm.context_tree import END, START, score_texts
from cardsift.llm.unigram import score_unigrams
from tests.llm.support import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    deduplicate_documents,
    split_words,
)
from tests.support import assert_same_rows, collect_by_key, values


def get_bit_contexts(text: str, depth: int) -> list[tuple[str, bytes, int]]:
    """Return (preceding bits in the byte, context bytes in reverse order, bit value) for each bit of the text."""
    data = START * depth + ascii_lower(text).encode() + END
    return [
        (f"{data[i]:08b}"[:k], data[i - depth : i][::-1], int(f"{data[i]:08b}"[k]))
        for i in range(depth, len(data))
        for k in range(8)
    ]


def weighted(events: list[tuple[bytes, int]]) -> Fraction:
    """Return a CTW node's weighted probability given its (remaining context, bit) observations."""
    kt_estimate, bit_counts = Fraction(1), [0, 0]
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return kt_estimate
    children = (
        [(c[1:], bit) for c, bit in events if c[0] == byte]
        for byte in {c[0] for c, _ in events}
    )
    return (kt_estimate + math.prod(map(weighted, children))) / 2


def test_scores_match_reference_ctw(spark):
    train_texts = ["Abracadabra cadabra", "abra é abra", "", "cab cab"]
    eval_texts = ["abracab", "É new", "", "cab cab"]
    train_events = [
        event for text in train_texts for event in get_bit_contexts(text, 3)
    ]

    def compute_log10_prob(text: str) -> float:
        total = 0.0
        for bit_prefix, context, bit in get_bit_contexts(text, 3):
            events = [(c, b) for p, c, b in train_events if p == bit_prefix]
            total += math.log10(weighted([*events, (context, bit)]) / weighted(events))
        return total

    rows = list(enumerate(train_texts + eval_texts))
    scores_df = score_texts(
        make_documents_df(spark, rows), col("doc_id") < len(train_texts), depth=3
    )
    expected = [
        (doc_id, len(text.encode()) + 1, compute_log10_prob(text))
        for doc_id, text in rows
    ]
    assert_same_rows(values(scores_df, "doc_id", "n_bytes", "score"), expected)


def test_handles_no_training_data_empty_input_and_invalid_depth(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "two words")])
    null_predicate = lit(None)
    assert_same_rows(
        values(score_texts(docs_df, null_predicate), "n_bytes", "bits_per_byte"),
        [(10, 8.0)],
    )
    assert values(score_unigrams(docs_df, null_predicate)) == [(1, 3, 0, 0, 0.0)]
    assert (
        score_texts(empty_df, lit(True)).isEmpty()
        and score_unigrams(empty_df, lit(True)).isEmpty()
    )
    with pytest.raises(ValueError, match="depth"):
        score_texts(docs_df, null_predicate, depth=7)


def test_scores_query_holds_out_20_percent_and_ranks_prose_above_noise(spark, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 1

    prose_id, shuffled_id = [n for n in range(1000, 1100) if is_held_out(n)][:2]
    text = generate_text(200, "unseen")
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(150, n).title() + " END") for n in range(60)),
    ]
    rows += [
        (prose_id, text),
        (shuffled_id, "".join(random.Random(0).sample(text, len(text)))),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_key(
        queries.language_model_scores(spark, str(tmp_path)), "doc_id"
    )

    tokens_by_doc = {
        doc_id: [*split_words(ascii_lower(text)), None]
        for doc_id, text in deduplicate_documents(rows).items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id)
        for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, tokens in tokens_by_doc.items():
        score = math.fsum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                score,
            )
        )
    assert_same_rows([row[:6] for row in actual.values()], expected)
    assert (
        actual[prose_id].bits_per_byte < 2.5 and actual[shuffled_id].bits_per_byte > 6
    )
