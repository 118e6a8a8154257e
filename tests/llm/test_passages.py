"""Test chaining and alignment against quadratic references, and passage detection against injected duplicates."""

import random
from collections import Counter

import numpy as np
import pytest

from cardsift.llm import queries
from cardsift.llm.chaining import Match, align_chain, find_best_chains, merge_matches
from cardsift.llm.passages import (
    PassageRules,
    _matches_by_pair,
    remove_passages,
    repeated_passages,
)
from cardsift.llm.screening import promising_pairs
from tests.llm.support import (
    ascii_lower,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    deduplicate_documents,
    split_words,
)
from tests.support import collect_by_key, values


def edit_distance(words: list, source_words: list) -> int:
    row = list(range(len(source_words) + 1))
    for i, word in enumerate(words, 1):
        prev_row, row = row, [i]
        for j, source_word in enumerate(source_words):
            row.append(
                min(
                    prev_row[j] + (word != source_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_has_optimal_score(seed):
    rng = np.random.default_rng(seed)
    matches = merge_matches(
        *rng.integers(150, size=(2, 50)), rng.integers(3, 15, size=50)
    )

    def score_gap(prev: Match, match: Match) -> float:
        gaps = match.at - prev.end, match.source_at - prev.source_end
        return -0.2 * sum(gaps) if min(gaps) >= 0 else float("-inf")

    best_scores = {}
    for match in matches:
        best_scores[match] = match.length + max(
            [
                0,
                *(
                    score + score_gap(prev, match)
                    for prev, score in best_scores.items()
                ),
            ]
        )
    first_chain, *other_chains = find_best_chains(matches, 0.2)
    assert sum(m.length for m in first_chain) + sum(
        map(score_gap, first_chain, first_chain[1:])
    ) == pytest.approx(max(best_scores.values()))
    assert (
        sorted(match for chain in [first_chain, *other_chains] for match in chain)
        == matches
    )


@pytest.mark.parametrize("seed", range(40))
def test_alignment_edit_count_is_between_edit_distance_and_limit(seed):
    source = random.Random(seed).choices("ab" if seed % 4 == 0 else "abcdefghij", k=120)
    words = apply_random_edits(" ".join(source), seed, seed).split()
    positions = [
        (i, j)
        for i in range(len(words))
        for j in range(115)
        if words[i : i + 6] == source[j : j + 6]
    ]
    for chain in find_best_chains(
        merge_matches(*np.array(positions).T, np.full(len(positions), 6)), 0.2
    )[:3]:
        for start, end, source_start, source_end, edits in align_chain(
            chain, words, source, 0.2, 60
        ):
            assert (
                edit_distance(words[start:end], source[source_start:source_end])
                <= edits
                <= 0.2001 * (end - start)
            )


def test_detects_and_removes_duplicate_passages(spark, oversized):
    passage = generate_text(90, "passage")
    short_passage = generate_text(40, "short")
    fragmented_words = generate_text(60, "pieced").split()
    rows = [
        *make_edge_case_rows(),
        (
            1,
            f"{generate_text(100, 1)} {passage} {generate_text(100, -1)} {short_passage}",
        ),
        (2, f"Ünï 😀 {passage.replace(' ', '  ').replace('b', 'B')}\nthe end"),
        (
            3,
            f"{generate_text(100, 3)} {apply_random_edits(passage, 6, 3)} {generate_text(100, -3)}",
        ),
        (4, f"{generate_text(100, 4)} {short_passage} {generate_text(100, -4)}"),
        (5, f"{generate_text(70, 5)} and again {generate_text(70, 5)}"),
        # Every seed n-gram of this passage first occurs in a fragment too short to count as a duplicate.
        *((10 + i, " ".join(fragmented_words[i : i + 16])) for i in range(45)),
        *(
            (
                n,
                f"{generate_text(30, n)} {' '.join(fragmented_words)} {generate_text(30, -n)}",
            )
            for n in (60, 61)
        ),
        *((n, "spam " * 300) for n in (70, 71)),
        *(
            (n, f"{passage} {n} {generate_text(20, n)} {n} {passage}")
            for n in range(100, 300)
        ),
        (9999, apply_random_edits(generate_text(30_000, "long"), 300, 1)),
    ]
    docs_df = make_documents_df(spark, rows)
    texts = deduplicate_documents(rows)
    passages_df = repeated_passages(docs_df)
    expected_sources = {
        2: 1,
        3: 1,
        61: 60,
        71: 70,
        9999: 9004,
        **dict.fromkeys(range(100, 300), 1),
    }
    assert set(values(passages_df, "doc_id", "source_doc_id")) == set(
        expected_sources.items()
    )
    actual = collect_by_key(passages_df, "doc_id")
    assert (
        actual[2].first_word,
        actual[2].n_words,
        actual[2].source_first_word,
        actual[2].edits,
    ) == (2, 90, 100, 0)
    assert actual[3].n_words >= 80 and 0 < actual[3].edits <= 6

    deduped_df = remove_passages(docs_df, passages_df)
    assert deduped_df.columns == docs_df.columns
    deduped_texts = dict(values(deduped_df, "doc_id", "text"))
    assert (deduped_texts[2], deduped_texts[71], deduped_texts[9000]) == (
        "Ünï 😀 \nthe end",
        " ",
        None,
    )
    assert deduped_texts[100] == f" 100 {generate_text(20, 100)} 100 "
    assert len(deduped_texts[9999]) < 100
    assert all(
        (deduped_texts[doc_id] or "") == text
        for doc_id, text in texts.items()
        if doc_id not in expected_sources
    )


def test_detects_short_passages_with_up_to_20_percent_edits(spark):
    rng, passage_pairs = random.Random(1), []
    for size in (51, 60, 80, 100):
        for step in (10, 7, 5):
            n_edits = (size - 1) // step
            for _ in range(10):
                evenly_spaced = range(step - 1, size - 1, step)
                scattered = rng.sample(range(1, size - 1), n_edits)
                for edit_positions in (
                    evenly_spaced,
                    scattered,
                    range(size // 3, size // 3 + n_edits),
                ):
                    words = generate_text(size, len(passage_pairs)).split()
                    passage_pairs.append(
                        (
                            words,
                            [
                                f"new{i}" if i in edit_positions else word
                                for i, word in enumerate(words)
                            ],
                        )
                    )
                first, *middle, last = words = generate_text(
                    size, len(passage_pairs)
                ).split()
                passage_pairs.append(
                    (
                        [
                            first,
                            *apply_random_edits(
                                " ".join(middle), n_edits, len(passage_pairs)
                            ).split(),
                            last,
                        ],
                        words,
                    )
                )
    texts = (" ".join(words) for pair in passage_pairs for words in pair)
    rows = [
        (
            n,
            f"{generate_text(70, ('before', n))} {text} {generate_text(70, ('after', n))}",
        )
        for n, text in enumerate(texts)
    ]

    detected_positions = {2 * n + 1: set() for n in range(len(passage_pairs))}
    for row in repeated_passages(make_documents_df(spark, rows)).collect():
        assert (
            row.source_doc_id == row.doc_id - 1
            and row.n_words >= 50
            and row.edits <= row.n_words / 5
        )
        detected_positions[row.doc_id].update(
            range(row.first_word, row.first_word + row.n_words)
        )
    assert sum(map(bool, detected_positions.values())) == len(passage_pairs)
    comparisons = [
        (detected_positions[2 * n + 1], set(range(70, 70 + len(duplicate))))
        for n, (_, duplicate) in enumerate(passage_pairs)
    ]
    assert sum(
        len(actual & expected) for actual, expected in comparisons
    ) >= 0.98 * sum(len(expected) for _, expected in comparisons)
    assert all(len(actual - expected) <= 5 for actual, expected in comparisons)


def test_detects_passage_from_single_seed_match(spark):
    words = generate_text(51, "passage").split()
    near_duplicate = " ".join(
        "new" if i % 5 == 4 else word for i, word in enumerate(words)
    )
    # Every 4-gram except the first also occurs in an earlier document.
    rows = [
        *((i, " ".join(words[i : i + 4])) for i in range(1, 48)),
        (100, " ".join(words)),
        (101, near_duplicate),
    ]
    actual = values(
        repeated_passages(make_documents_df(spark, rows)),
        "doc_id",
        "source_doc_id",
        "n_words",
        "edits",
    )
    assert actual == [(101, 100, 51, 10)]


def test_pairs_that_share_only_scattered_phrases_are_not_aligned(spark):
    phrase_a = generate_text(4, "one")
    phrase_b = generate_text(6, "other")
    passage = generate_text(60, "passage")
    rows = [
        (
            n,
            f"{generate_text(30, ('a', n))} {phrase_a} {generate_text(70, ('b', n))} {phrase_b} {generate_text(30, ('c', n))}",
        )
        for n in range(100)
    ]
    rows += [(100, passage), (101, passage)]
    pairs_df = _matches_by_pair(make_documents_df(spark, rows), PassageRules())
    assert values(pairs_df, "doc_id", "source_doc_id") == [(101, 100)]


def test_screening_includes_window_boundaries_at_any_offset(spark):
    rules, rows, matches = PassageRules(), [], []
    for start in (0, 1, 54, 55, 56, 57, 511, 512, 565, 566, 567, 568, 1078, 1079):
        for length in (4, rules.min_runs, rules.min_runs + 1):
            source_id = len(rows)
            source_start = start + 101
            end = start + length + rules.reach
            words = generate_text(end, ("copy", source_id)).split()
            source = generate_text(end + 200, ("source", source_id)).split()
            # Share just enough n-grams, placing those outside the match at the edges of the screening window.
            leading_positions = (
                range(start - rules.reach, start - rules.reach + 3)
                if start >= rules.reach and length == 4
                else []
            )
            n_missing = rules.min_runs - (length - 2) - bool(leading_positions)
            for i in (
                *leading_positions,
                *range(start, start + length),
                *range(end - n_missing - 2, end),
            ):
                words[i] = source[i + 101]
            rows += [
                (source_id, " ".join(source)),
                (source_id + 1, " ".join(words)),
                (source_id + 2, generate_text(end, ("unrelated", source_id))),
            ]
            matches += [
                (source_id + 1, source_id, start, source_start),
                (source_id + 2, source_id, start, source_start),
            ]
    matches_df = spark.createDataFrame(
        matches, "doc_id long, source_doc_id long, at int, source_at int"
    )
    candidates_df = promising_pairs(
        matches_df,
        make_documents_df(spark, rows),
        rules.reach,
        rules.min_runs,
        turn_bytes=4000,
    )
    assert sorted(values(candidates_df, "doc_id", "source_doc_id")) == [
        match[:2] for match in matches[::2]
    ]


def test_handles_empty_input(spark):
    assert repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_passages_query_covers_all_exact_50_word_duplicates(spark, data_dir):
    words_by_doc = {}
    first_doc_by_hash = {}
    duplicate_positions = set()
    for doc_id, text in values(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        words = words_by_doc[doc_id] = split_words(ascii_lower(text))
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                duplicate_positions.update(
                    (doc_id, i) for i in range(start, start + 50)
                )
    passages = queries.copied_passages(spark, data_dir).collect()
    detected_positions = {
        (row.doc_id, row.first_word + offset)
        for row in passages
        for offset in range(row.n_words)
    }
    assert duplicate_positions and duplicate_positions <= detected_positions
    for row in passages:
        passage_counts = Counter(
            words_by_doc[row.doc_id][row.first_word :][: row.n_words]
        )
        source_counts = Counter(
            words_by_doc[row.source_doc_id][row.source_first_word :][
                : row.n_words + row.edits
            ]
        )
        assert (passage_counts - source_counts).total() <= row.edits <= row.n_words / 5
