"""Test SimHash against a bit-counting reference and benchmark matching against injected synthetic items."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardsift.llm import decontamination, queries, simhash
from cardsift.llm.decontamination import benchmark_matches, drop_contaminated
from cardsift.schemas import BIGINT, STRING, build_schema
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import values


def make_benchmark_df(spark, items):
    return table(spark, items, build_schema(item_id=BIGINT, text=STRING))


@pytest.mark.parametrize("n_features", [1, 8, 31, simhash.MAX_FEATURES])
def test_fingerprint_is_bitwise_majority_vote(spark, n_features):
    rng = random.Random(n_features)
    hashes = [
        rng.choice([-1, rng.getrandbits(64) - 2**63]) | 1 << 62
        for _ in range(n_features)
    ]
    votes_df = table(spark, zip(hashes), build_schema(value=BIGINT)).select(
        simhash.votes([col("value")])
    )
    (fingerprint,) = votes_df.agg(
        simhash.fingerprint(
            [F.sum(name) for name in simhash.VOTE_COLUMNS], lit(n_features)
        )
    ).first()
    majority = [
        2 * sum(value >> bit & 1 for value in hashes) > n_features for bit in range(64)
    ]
    assert [bool(fingerprint >> bit & 1) for bit in range(64)] == majority


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_fingerprints_within_hamming_radius_match_on_a_block_key(spark, radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(2000)]
    pairs = [
        (
            fp - 2**63,
            (fp ^ sum(1 << bit for bit in rng.sample(range(64), radius))) - 2**63,
        )
        for fp in fingerprints
    ]
    keys = [simhash.block_keys(col(side), lit(5)) for side in ("one", "other")]
    flip_masks = set(simhash.block_flip_masks(radius))
    for left_keys, right_keys in (
        table(spark, pairs, build_schema(one=BIGINT, other=BIGINT))
        .select(keys)
        .collect()
    ):
        assert any(a ^ b in flip_masks for a, b in zip(left_keys, right_keys))


def test_detects_injected_items_using_only_builtin_functions(spark, written_plans):
    template = generate_text(40, "template")
    items = {
        size: generate_text(size, ("item", size))
        for size in (8, 11, 12, 19, 37, 60, 250)
    }
    templated_items = {
        1000 + n: f"{template} {generate_text(6, ('question', n))}" for n in range(30)
    }
    edge_case_items = [(None, items[11]), (8, items[8]), (1, None), (2, ""), (3, "one")]
    rows, expected = make_edge_case_rows(), set()
    for size, item in items.items():
        for offset in range(5):
            doc_id = 10 * size + offset
            variant = item.upper().replace(" ", "!! \n") if offset == 4 else item
            rows.append(
                (
                    doc_id,
                    f"{generate_text(offset, doc_id)} {variant} {generate_text(offset % 2 * 30, -doc_id)}",
                )
            )
            expected |= (
                {(doc_id, size), (doc_id, None)} if size == 11 else {(doc_id, size)}
            )
    for doc_id in range(3000, 3040):
        size, n_edits = (60, 1) if doc_id % 2 else (250, 5)
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id % 50, doc_id)} {apply_random_edits(items[size], n_edits, doc_id)} more",
            )
        )
        expected.add((doc_id, size))
    words = items[60].split()
    rows += [
        (1, f"{generate_text(30_000, 1)} {items[19]} {items[19]}"),
        (2, " ".join(words[:49])),
        (3, " ".join(words[:48])),
        (4, " ".join(reversed(words))),
        (5, f"{template} {generate_text(6, 'another question')}"),
        (6, templated_items[1007]),
    ]
    matches_df = benchmark_matches(
        make_documents_df(spark, rows),
        make_benchmark_df(
            spark, [*(items | templated_items).items(), *edge_case_items]
        ),
    )
    matches = {(row.doc_id, row.item_id): row for row in matches_df.collect()}
    assert set(matches) == expected | {
        (1, 19),
        (2, 60),
        (6, 1007),
    } and matches_df.count() == len(matches)
    assert matches[1, 19][2:] == (30_000, 1.0, 0)
    assert math.isclose(matches[2, 60].similarity, 45 / 56, abs_tol=1e-9)
    assert written_plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_matches_short_item_when_index_exceeds_broadcast_limit(
    spark, oversized, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
    item = generate_text(5, "item")
    docs_df = make_documents_df(
        spark,
        [
            *((n, f"{generate_text(n, n)} {item}") for n in range(4)),
            (4, None),
            (5, generate_text(50, 5)),
        ],
    )
    assert values(
        drop_contaminated(docs_df, make_benchmark_df(spark, [(1, item)]))
    ) == values(docs_df.where("doc_id > 3"))


def test_handles_empty_documents_or_benchmark(spark):
    assert benchmark_matches(
        make_documents_df(spark, []),
        make_benchmark_df(spark, [(1, generate_text(9, 1))]),
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, generate_text(9, 1))]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_benchmark_leaks_query_matches_substring_search(spark, data_dir):
    def read_normalized_texts(table_name: str, id_col: str) -> list[tuple]:
        rows = values(queries.read_table(spark, data_dir, table_name), id_col, "text")
        return [
            (row_id, re.sub(r"[\W_]+", " ", f" {text.lower()} "))
            for row_id, text in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents", "doc_id")
        for item_id, item in items
        if item in text
    ]
    assert (
        expected
        and values(queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id")
        == expected
    )
