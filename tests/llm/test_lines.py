"""Test suffix array construction and line deduplication against brute-force references."""

import os
import random
import re

import pytest

from cardsift.llm.lines import LineDedupRules, remove_lines, repeated_lines
from cardsift.llm.suffix_array import build_suffix_array
from cardsift.schemas import BIGINT, INT, build_schema
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    deduplicate_documents,
)
from tests.support import values


def common_prefix_length(left: tuple, right: tuple) -> int:
    return len(os.path.commonprefix([left, right]))


def test_suffix_order_and_lcp_match_naive_sort(spark):
    rng = random.Random(2)
    shared = rng.choices(range(4), k=23)
    sequences = [
        [0] * 19,
        [0, 1] * 9,
        shared,
        shared,
        [*shared[:21], 9],
        [3, *shared[:14]],
        [7],
    ]
    # Two sequences go into each document, with a gap between them.
    rows = [
        (n // 2, 40 * (n % 2) + i, symbol)
        for n, sequence in enumerate(sequences)
        for i, symbol in enumerate(sequence)
    ]
    suffix_array = build_suffix_array(
        table(spark, rows, build_schema(doc_id=BIGINT, position=INT, symbol=BIGINT))
    )

    occurrences = {}
    for n, sequence in enumerate(sequences):
        for i in range(len(sequence)):
            occurrences.setdefault(tuple(sequence[i:]), []).append(
                (n // 2, 40 * (n % 2) + i)
            )
    suffixes = sorted(occurrences)
    expected = [
        (occurrences[s][0], len(occurrences[s]), len(s), common_prefix_length(s, prev))
        for prev, s in zip([(), *suffixes], suffixes)
    ]
    assert (
        suffix_array.entries.orderBy("order")
        .select("first", "copies", "length", "lcp")
        .collect()
        == expected
    )


def brute_force_line_deletions(
    texts: dict[int, str], rules: LineDedupRules
) -> list[tuple]:
    suffixes = []
    for doc_id, text in texts.items():
        lines = {
            n: line.strip(" \t\r\v\f")
            for n, line in enumerate(text.split("\n"))
            if line.strip(" \t\r\v\f")
        }
        suffixes += [
            (doc_id, list(lines)[i:], tuple(lines.values())[i:])
            for i in range(len(lines))
        ]
    results = {}
    for index, (doc_id, line_numbers, suffix) in enumerate(suffixes):
        lcps = [
            common_prefix_length(suffix, other) if other[0] == suffix[0] else 0
            for *_, other in suffixes
        ]
        match_length, lcps[index] = max(lcps[:index], default=0), 0
        meets_threshold = (
            match_length >= rules.min_lines
            or len("".join(suffix[:match_length])) >= rules.min_chars
        )
        deleted_lines, max_lcp = results.get(doc_id, (set(), 0))
        results[doc_id] = deleted_lines.union(
            line_numbers[: match_length * meets_threshold]
        ), max(max_lcp, *lcps)
    return [
        (doc_id, sorted(deleted_lines), max_lcp)
        for doc_id, (deleted_lines, max_lcp) in results.items()
        if max_lcp
    ]


@pytest.mark.parametrize(
    ("rules", "remains"),
    [
        (LineDedupRules(), ["other\n", "no more", "loop\n", ""]),
        (
            LineDedupRules(min_lines=3),
            ["Title\nother\n", "one\ntwo\nno more", "loop\n", ""],
        ),
    ],
)
def test_removes_duplicate_lines_using_only_builtin_functions(
    spark, oversized, written_plans, rules, remains
):
    rng = random.Random(1)
    line_pool = [
        "a",
        "a",
        "a",
        "b",
        " b\r",
        "c",
        "",
        "  ",
        "é" * 49,
        "é" * 50,
        "x" * 25,
        "y" * 24,
        generate_text(20, 1),
    ]
    rows = [
        *make_edge_case_rows(),
        (-3, "Title\none\ntwo\nthree\nown"),
        (-2, "Title\nother\none\n\n  two\nthree"),
        (-1, "one\ntwo\nno more"),
        (0, "loop\n" * 9),
        *(
            (n, "\n".join(rng.choices([*line_pool, f"only {n}"], k=rng.randrange(9))))
            for n in range(1, 150)
        ),
        (9999, "x" * 100_000),
    ]
    docs_df = make_documents_df(spark, rows)
    texts = deduplicate_documents(rows)
    duplicates_df = repeated_lines(docs_df, rules)
    expected = brute_force_line_deletions(texts, rules)
    assert values(duplicates_df) == expected
    assert written_plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )

    deduped_df = remove_lines(docs_df, duplicates_df)
    assert deduped_df.columns == docs_df.columns
    for doc_id, deleted_lines, _ in expected:
        texts[doc_id] = "\n".join(
            line
            for n, line in enumerate(texts[doc_id].split("\n"))
            if n not in deleted_lines
        )
    deduped_texts = dict(values(deduped_df, "doc_id", "text"))
    assert deduped_texts == {**texts, 9000: None}
    assert [deduped_texts[doc_id] for doc_id in (-2, -1, 0, 9999)] == remains


def test_keeps_only_first_occurrence_of_short_footer(spark):
    footers = ["All rights kept by the author."] * 60 + ["Shared by two"] * 2
    rows = [
        (n, f"{generate_text(20, n)}\n{footer}") for n, footer in enumerate(footers)
    ]
    docs_df = make_documents_df(spark, rows)
    actual = values(remove_lines(docs_df, repeated_lines(docs_df)), "doc_id", "text")
    assert actual == [
        (n, text if n in (0, 60) else generate_text(20, n)) for n, text in rows
    ]


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert remove_lines(docs_df, repeated_lines(docs_df)).isEmpty()
