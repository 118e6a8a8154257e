"""Test that incremental token counts match a full re-encoding of the edited text."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from cardsift.llm import bpe, queries
from cardsift.llm.token_counts import apply_edits, count_tokens
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import assert_same_rows, values

EDGE_CASE_FRAGMENTS = [
    *"ab1.'sé日😀 \n\t\r\x1c\x85  　’",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]
EDITS_SCHEMA = "array<struct<start: int, end: int, replacement: string>>"


@pytest.fixture(scope="module")
def local_encoder() -> bpe.Encoder:
    return bpe.Encoder()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_segmented_encoding_matches_full_text_encoding(local_encoder, plain_ids, texts):
    segments = local_encoder.encode(pa.array(["cut off", *texts])[1:])
    assert [segments.ids(row).tolist() for row in range(len(texts))] == list(
        map(plain_ids, texts)
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="Not a plain byte-level BPE"):
        bpe.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_counts_tokens_in_edge_case_rows(spark, plain_ids):
    rows = [*make_edge_case_rows(), (1, "a" + " " * 200_000 + "b")]
    n_tokens_col = count_tokens("text", bpe.Encoder())["n_tokens"]
    actual = make_documents_df(spark, rows).select("doc_id", n_tokens_col).collect()
    assert_same_rows(actual, [(doc_id, len(plain_ids(text))) for doc_id, text in rows])
    assert make_documents_df(spark, []).select(n_tokens_col).collect() == []


def test_token_count_trees_stay_correct_after_two_edit_batches(spark, plain_ids):
    rng, encoder = random.Random(4), bpe.Encoder()

    def generate_random_edits(text: str) -> tuple[list[tuple], str]:
        starts = sorted(
            rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randrange(6)))
        )
        edits = []
        for start, limit in zip(starts, [*starts[1:], len(text)]):
            end = min(start + rng.choice([0, 1, 2, 5, 900]), limit)
            edits.append(
                (
                    start,
                    end,
                    "".join(
                        rng.choices(
                            EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 400])
                        )
                    ),
                )
            )
        for start, end, replacement in reversed(edits):
            text = text[:start] + replacement + text[end:]
        return rng.sample(edits, len(edits)), text

    rows, expected = [], []
    for doc_id in range(600):
        text = "".join(
            rng.choices([*EDGE_CASE_FRAGMENTS, " a", " b"], k=rng.choice([0, 3, 500]))
        )
        first_edits, intermediate_text = generate_random_edits(text)
        second_edits, final_text = generate_random_edits(intermediate_text)
        rows.append((doc_id, text, first_edits, second_edits))
        expected.append((doc_id, final_text, len(plain_ids(final_text))))
    edited_df = (
        table(
            spark,
            rows,
            StructType.fromDDL(
                f"doc_id long, text string, first {EDITS_SCHEMA}, second {EDITS_SCHEMA}"
            ),
        )
        .withColumn(
            "once",
            apply_edits(
                "text", count_tokens("text", encoder)["tree"], "first", encoder
            ),
        )
        .withColumn("twice", apply_edits("once.text", "once.tree", "second", encoder))
    )
    assert values(edited_df, "doc_id", "twice.text", "twice.n_tokens") == expected


def test_handles_malformed_edits_and_reencodes_small_edits_incrementally(
    spark, plain_ids
):
    long_text = generate_text(20_000, 1)
    cases = [
        (None, None, None, ""),
        (None, [], [(5, 9, "new")], "new"),
        ("abcdef", [0, 0, 99, 99], [(-3, 1, None), (4, 99, "!")], "bcd!"),
        (
            "abcdef",
            None,
            [None, (None, 2, "x"), (2, None, "1"), (2, 2, "0"), (5, 3, "-")],
            "ab10cde-f",
        ),
        ("abcdef", None, [(1, 4, "X"), (2, 3, "Y"), (3, 5, "Z")], "aXYZf"),
        (
            long_text,
            None,
            [(60_000, 60_003, " new ")],
            f"{long_text[:60_000]} new {long_text[60_003:]}",
        ),
    ]
    schema = StructType.fromDDL(f"text string, tree array<int>, edits {EDITS_SCHEMA}")
    actual = (
        table(spark, cases, schema)
        .select(apply_edits("text", "tree", "edits", bpe.Encoder()))
        .collect()
    )
    assert [(row.text, row.n_tokens) for (row,) in actual] == [
        (text, len(plain_ids(text))) for *_, text in cases
    ]
    assert 0 < actual[-1][0].reencoded_chars < 700


def test_redacted_token_counts_query_covers_every_document(spark, data_dir, plain_ids):
    actual = queries.redacted_token_counts(spark, data_dir).collect()
    texts = values(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert_same_rows(
        [row[:2] for row in actual],
        [(doc_id, len(plain_ids(text))) for doc_id, text in texts],
    )
    assert all(
        row.n_edits or (row.n_tokens_redacted, row.reencoded_chars) == (row.n_tokens, 0)
        for row in actual
    )
    assert any(row.n_tokens_redacted < row.n_tokens for row in actual)
