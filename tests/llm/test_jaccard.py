"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from cardsift.llm import jaccard, queries
from cardsift.llm.arrays import mix64
from cardsift.llm.prefix_signatures import JaccardThreshold, compute_signatures
from tests.llm.support import (
    ascii_lower,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    deduplicate_documents,
    split_words,
)
from tests.support import session_settings, values


def brute_force_clusters(
    texts: dict[int, str], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            left
            and right_id not in clusters[left_id]
            and 100 * min(len(left), len(right))
            >= threshold_percent * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap):
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]))
        for doc_id in sorted(shingles)
    ]


@pytest.mark.parametrize("percent", [10, 50, 80, 85, 100])
def test_sets_at_threshold_share_a_signature_within_size_bounds(percent):
    rng = random.Random(percent)
    threshold = JaccardThreshold(percent)
    for _ in range(200):
        overlap = rng.choice([1, 3, 17, 40, 170, 600])
        n_unshared = 100 * overlap // percent - overlap
        n_left_only = rng.randint(0, n_unshared)
        tokens = mix64(np.arange(overlap + n_unshared) + rng.randrange(10**9))
        levels = np.array(
            rng.choices(rng.choice([[1], [6], [10], [1, 6, 10]]), k=len(tokens))
        )
        if rng.random() < 0.5:
            # Worst case for prefix filtering: all unshared tokens sort first.
            order = np.lexsort((tokens, levels))[::-1]
            tokens, levels = tokens[order], levels[order]
        set_indices = [
            np.r_[: overlap + n_left_only],
            np.r_[:overlap, overlap + n_left_only : len(tokens)],
        ]
        left, right = (
            dict(
                zip(*compute_signatures(tokens[idx], levels[idx], len(idx), threshold))
            )
            for idx in set_indices
        )
        assert any(
            left[key] >= len(set_indices[1]) and right[key] >= len(set_indices[0])
            for key in left.keys() & right.keys()
        )


def test_frequent_tokens_yield_a_bounded_number_of_composite_signatures():
    tokens = mix64(np.arange(20_000))
    rare, frequent = (
        compute_signatures(
            tokens, np.full(20_000, level), 20_000, JaccardThreshold(80)
        )[0]
        for level in (1, 10)
    )
    assert len(rare) == 4001 and np.isin(rare, tokens).all()
    assert len(frequent) < 15 * len(rare) and not np.isin(frequent, tokens).any()


def test_clusters_match_brute_force(spark, oversized, monkeypatch):
    base = generate_text(120, "base")
    boilerplate = generate_text(60, "boilerplate")
    chain = generate_text(400, "chain").split()
    texts = [
        *[base] * 30,
        *(apply_random_edits(base, 1 + n % 5, n) for n in range(300)),
        *(f"{boilerplate} {generate_text(n % 12, n)}" for n in range(60)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *[
            "a b c d e f g h",
            "A B\nc d e f g h i",
            "a b c d e f g h j k",
            "two words",
            "TWO  words",
            "two",
            "",
            None,
        ],
    ]
    random.Random(1).shuffle(texts)
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts),
        (-1, apply_random_edits(generate_text(30_000, "long"), 100, 1)),
    ]
    monkeypatch.setattr(jaccard, "_TILE_ROWS", 16)
    assert values(
        jaccard.similar_groups(make_documents_df(spark, rows))
    ) == brute_force_clusters(deduplicate_documents(rows), 5, 80)


def test_deduplicates_large_cluster_with_linear_comparison_count(spark, monkeypatch):
    comparison_counts = []
    original_components = jaccard._ComponentBuilder.components

    def components_spy(builder, postings):
        components = original_components(builder, postings)
        comparison_counts.append(builder._tested.count())
        return components

    monkeypatch.setattr(jaccard._ComponentBuilder, "components", components_spy)
    docs_df = make_documents_df(
        spark,
        [(n, apply_random_edits(generate_text(200, "base"), 1, n)) for n in range(600)]
        + [(600, None), (601, None)],
    )
    assert values(jaccard.keep_one_per_group(docs_df.union(docs_df))) == values(
        docs_df.filter("doc_id IN (0, 600, 601)")
    )
    assert comparison_counts[0] < 10 * 600


def test_handles_empty_input(spark):
    assert jaccard.keep_one_per_group(make_documents_df(spark, [])).isEmpty()


def test_near_duplicate_query_matches_brute_force(spark, data_dir):
    texts = dict(
        values(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert values(
            queries.near_duplicate_groups(spark, data_dir)
        ) == brute_force_clusters(texts, 4, 85)
