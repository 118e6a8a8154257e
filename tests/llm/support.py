"""Helpers for building small test corpora. Synthetic text is generated from random syllables."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsift.schemas import BIGINT, STRING, build_schema
from cardsift.sources.tables import from_records

# Added to every test table to catch name collisions with the operators' internal and output columns.
CONFLICTING_COLUMN_NAMES = [
    "block",
    "change",
    "row",
    "rows",
    "size",
    "start",
    "token",
    "words",
    "kept",
    "count",
]

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ba de ki lo mu ne pa ri so tu vé wa zo sch ing ar en ül".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(n_words: int, seed: object) -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Return ``text`` with words randomly replaced, inserted or deleted."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"new{seed}x{i}"], [words[pos], f"new{seed}x{i}"], []]
        )
    return " ".join(words)


def make_edge_case_rows(long_text_words: int = 30_000) -> Rows:
    """Return rows with null, empty and very long texts, and null and duplicate IDs. IDs start at 9000."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t\r\n"),
        (9003, "one"),
        (9004, generate_text(long_text_words, "long")),
        (9005, "x" * 100_000),
        (9006, "Ünï code 😀 日本語\x00 tab\tsplit"),
        (None, generate_text(70, "no id")),
        *[(9007, generate_text(70, "twice"))] * 2,
        (9008, "a first version"),
        (9008, "the greater version"),
        (9008, None),
    ]


def deduplicate_documents(rows: Rows) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, in ID order. Null text counts as empty."""
    return {
        doc_id: max(text or "" for row_id, text in rows if row_id == doc_id)
        for doc_id in sorted({row_id for row_id, _ in rows} - {None})
    }


def table(spark: SparkSession, rows: Iterable[tuple], schema: StructType) -> DataFrame:
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
    records = [{**dict(zip(schema.names, row)), **extra_columns} for row in rows]
    return from_records(
        spark,
        records,
        StructType(
            [*schema, *build_schema(**dict.fromkeys(CONFLICTING_COLUMN_NAMES, STRING))]
        ),
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, build_schema(doc_id=BIGINT, text=STRING))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)
