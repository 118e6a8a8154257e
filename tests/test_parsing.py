"""Fuzz tests comparing the CSV and JSON parsers with the standard library on valid and malformed input."""

import csv
import io
import json
import random

from cardsift.schemas import BIGINT, STRING, build_schema
from cardsift.sources.csv_delivery import split_fields
from cardsift.sources.responses import parse_responses
from cardsift.sources.tables import from_records

TEXTS_SCHEMA = build_schema(number=BIGINT, text=STRING)

JSON_NUMBERS = [
    "0",
    "1",
    "1.0",
    "-0.0",
    "1e0",
    "2",
    "-1",
    "0.25",
    "1E-7",
    "0.12345678901234567890123",
    "1e999",
]
JSON_OTHERS = [
    "null",
    "true",
    '""',
    '"fraud"',
    '"NaN"',
    '"1d"',
    '"0x1"',
    "[1]",
    '{"1": 1}',
    '"\\u0031"',
]
JSON_IN_STRINGS = ['"[0, 1]"', '"\\u005b0, 1]"', '"{\\"1\\": 1}"']
JSON_VALUES = [
    *JSON_NUMBERS * 2,
    *(f'"{number}"' for number in JSON_NUMBERS),
    *JSON_OTHERS,
    *JSON_IN_STRINGS,
]


def make_numbered_texts_df(spark, texts: list[str]):
    return from_records(
        spark,
        [{"number": number, "text": text} for number, text in enumerate(texts)],
        TEXTS_SCHEMA,
    )


def test_csv_fields_round_trip(spark):
    rng = random.Random(0)
    fragments = ["a", " ", ",", '"', '""', "\\", "\t", "é", "🙂", "\0", "x" * 3000]
    widths = [rng.randrange(1, 6) for _ in range(2000)]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(width)]
        for width in widths
    ]

    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        return buffer.getvalue()

    lines = make_numbered_texts_df(spark, [to_csv_line(fields) for fields in rows])
    assert dict(lines.select("number", split_fields("text")).collect()) == dict(
        enumerate(rows)
    )


def generate_random_response(rng: random.Random) -> str:
    def format_json_object(*pairs: tuple[str, str]) -> str:
        space = rng.choice(["", " ", "\n\t"])
        return (
            "{"
            + ",".join(f'{space}"{key}"{space}:{space}{value}' for key, value in pairs)
            + "}"
        )

    def generate_value(field: str) -> str:
        if field != "probability" or rng.random() < 0.1:
            return rng.choice(JSON_VALUES)
        if rng.random() < 0.5:
            return format_json_object(
                *(
                    (key, rng.choice(JSON_VALUES))
                    for key in rng.choices("0112", k=rng.randrange(4))
                )
            )
        return f"[{', '.join(rng.choices(JSON_VALUES, k=rng.randrange(4)))}]"

    keys = rng.choices(
        ["class", "prediction", "probability", "probability", "Class", "extra"],
        k=rng.randrange(5),
    )
    text = format_json_object(*((key, generate_value(key)) for key in keys))
    malformed = [
        text[: rng.randrange(len(text))],
        f"[{text}]",
        f"{text},{text}",
        f"{text}]",
        text.replace('"', "'"),
    ]
    return rng.choice([text] * 12 + [f" {text}\n", f"{text} and more", *malformed])


def reference_parse_response(text: str) -> tuple[float | None, float | None]:
    def to_float(value) -> float:
        try:
            return float(None if isinstance(value, bool) else value)
        except (TypeError, ValueError):
            return float("nan")

    try:
        response = json.loads(text)
    except ValueError:
        return None, None
    if not isinstance(response, dict):
        return None, None
    predicted_class = to_float(
        response.get("prediction")
        if response.get("class") is None
        else response["class"]
    )
    match response.get("probability"):
        case {"1": value} | [_, value, *_]:
            probability = to_float(value)
        case _:
            probability = to_float(None)
    return predicted_class if predicted_class in (0, 1) else None, (
        probability if 0 <= probability <= 1 else None
    )


def test_responses_are_parsed_as_strict_json(spark):
    rng = random.Random(0)
    responses = make_numbered_texts_df(
        spark, [generate_random_response(rng) for _ in range(20_000)]
    )
    rows = parse_responses(responses, "text").collect()
    assert sum(row.parsed for row in rows) > 100
    assert [
        row
        for row in rows
        if (row.predicted_fraud, row.fraud_probability)
        != reference_parse_response(row.text)
    ][:5] == []
