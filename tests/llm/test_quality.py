"""Test quality counts against a pure Python reference and compression ratio bands against synthetic junk text."""

import base64
import random
import string
from collections import Counter

from cardsift.llm import queries
from cardsift.llm.quality import filter_by_quality, measure_quality
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, values

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_quality_metrics(spark, rows):
    return (
        make_documents_df(spark, rows)
        .select("doc_id", measure_quality("text").alias("found"))
        .select("doc_id", "found.*")
    )


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_base64_text(n_bytes: int) -> str:
    return base64.encodebytes(random.Random(n_bytes).randbytes(n_bytes)).decode()


def test_counts_match_reference_on_edge_cases(spark):
    texts = [
        "a a a a",
        "a b c",
        "a b c",
        "x\n\nx\n \n \nx\r\nx",
        "<b>#1 & 50%</b>",
        generate_text(49, 1),
        generate_text(50, 1),
    ]
    boundary_text = (
        f"{generate_text(25, 2)} {generate_text(50, 3)} {generate_text(25, 2)}"
    )
    rows = [
        *make_edge_case_rows(120_000),
        *enumerate([*texts, boundary_text, f"{boundary_text} {generate_text(1, 3)}"]),
    ]
    assert_same_rows(
        values(compute_quality_metrics(spark, rows), "doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows],
    )


def test_compression_bands_reject_junk_that_passes_word_count_checks(spark):
    template = " ".join(
        f"buy-cheap-watches-online-today-{n % 9}{n}" for n in range(400)
    )
    cases = [
        (generate_text(60, 1), None),
        (generate_text(20_000, 2), None),
        (f"{generate_text(3000, 3)} {generate_base64_text(1500)}", None),
        (template, "repetitive"),
        (generate_base64_text(9000), "incompressible"),
        (f"{template} {generate_base64_text(9000)}", "bad_chunks"),
        ("same three words " * 30, "repeated_words"),
        (None, "too_short"),
    ]
    actual = values(
        compute_quality_metrics(spark, enumerate(text for text, _ in cases)),
        "doc_id",
        "reason",
        "kept",
        "ratio",
    )
    assert [row[1:3] for row in actual] == [
        (reason, reason is None) for _, reason in cases
    ]
    assert actual[-1][-1] is None


def test_learned_bands_reject_spam_menus_and_noise_and_keep_prose(spark):
    rng = random.Random(1)
    clean_texts = [
        generate_text(int(60 * 2 ** rng.uniform(0, 5)), n) for n in range(500)
    ]
    to_cyrillic = str.maketrans(string.ascii_lowercase, "абцдефгхийклмнопярстувшжыз")
    clean_texts += [
        generate_text(20_000, "long"),
        generate_text(600, "other script").translate(to_cyrillic),
    ]

    # All junk text below is synthetic.
    def generate_spam(n_words: int, seed: int) -> str:
        return " ".join(
            word + 3 * rng.choice("#*$%&")
            for word in generate_text(n_words, seed).split()
        )

    def generate_noise(n_words: int) -> str:
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(n_words)
        )

    def generate_menu(n_lines: int, seed: int) -> str:
        return "\n".join(
            f"Home | {generate_text(2, (seed, n)).replace(' ', ' | ')} | {n}"
            for n in range(n_lines)
        )

    junk_texts = [
        generate_menu(200, -1),
        generate_noise(300),
        generate_noise(1000),
        generate_spam(1200, 1),
        f"{generate_spam(700, 2)} {generate_noise(450)}",
    ]
    # Neither exact duplicates nor a template that dominates its length bucket should determine a band.
    junk_texts += [generate_spam(800, 3)] * 600 + [
        generate_menu(130, n) for n in range(70)
    ]
    filtered_df = filter_by_quality(
        make_documents_df(spark, enumerate([*clean_texts, *junk_texts]))
    )
    assert values(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(len(clean_texts))
    ]


def test_valid_rows_pass_through_unchanged(spark):
    valid_df = make_documents_df(
        spark, [(None, generate_text(80, 1)), *[(1, generate_text(80, 2))] * 2]
    )
    assert values(
        filter_by_quality(
            valid_df.union(make_documents_df(spark, [(2, None), (3, "short")]))
        )
    ) == values(valid_df)
    assert filter_by_quality(make_documents_df(spark, [])).isEmpty()


def test_quality_query_matches_reference_counts_and_keeps_prose(spark, data_dir):
    actual = queries.quality_verdicts(spark, data_dir).collect()
    texts = values(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert_same_rows(
        [row[:7] for row in actual],
        [(doc_id, *reference_quality_counts(text)) for doc_id, text in texts],
    )

    labels = dict(
        values(queries.read_table(spark, data_dir, "labels"), "doc_id", "quality")
    )
    long_doc_ids = {doc_id for doc_id, text in texts if len(text.encode()) > 2_048}
    clean_rows, junk_rows = (
        [
            row
            for row in actual
            if not row.base_failed and labels.get(row.doc_id) == label
        ]
        for label in (1, 0)
    )
    assert clean_rows and sum(row.kept for row in clean_rows) >= 0.99 * len(clean_rows)
    long_junk_kept_flags = [row.kept for row in junk_rows if row.doc_id in long_doc_ids]
    assert long_junk_kept_flags and sum(long_junk_kept_flags) <= 0.2 * len(
        long_junk_kept_flags
    )
