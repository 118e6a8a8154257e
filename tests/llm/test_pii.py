"""Test PII detection. All addresses, numbers and tokens here are synthetic."""

import hashlib
import random
import re

from cardsift.llm import queries
from cardsift.llm.pii import detect_pii
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import assert_same_rows, values


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(map(int, str(int(d) * (1 + i % 2))))
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts: list[str | None]) -> list[list]:
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", detect_pii("text"))
        .collect()
    )
    return [spans for _, spans in sorted(rows)]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    fragments = [
        *"a_@@...  -+(0125é😀",
        "4111 1111 1111 1111",
        "10.0.0.256",
        "0010.0.0.1",
        "+1 (202) 555-0100",
        "x@y.z",
    ]
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)),
    ]
    actual = [
        [span[:3] for span in spans if span.base]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [reference_pii_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_validates_additional_pii_types_by_checksum_and_context(spark):
    cases = {
        "send it to DE89 3704 0044 0532 0130 00 today": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "send it to DE89 3704 0044 0532 0130 01 today": [],
        "my visa 4111 1111 1111 1111 12 2030": [
            ("payment_card", "4111 1111 1111 1111")
        ],
        "counted 4111 1111 1111 1111 12 2030": [],
        "routing 123456780": [("routing_number", "123456780")],
        "routing 123456781, population 123456780 or so"
        + " far" * 20
        + " 123456780": [("routing_number", "123456780")],
        "filed as 123-45-6789": [("ssn", "123-45-6789")],
        "order 123-45-6789": [],
        "ssn 666-45-6789": [],
        "call (202) 555-0100": [("national_phone", "(202) 555-0100")],
        "call +1 (202) 555-0100": [("phone", "+1 (202) 555-0100")],
        "from 2001:db8::8a2e:370:7334 at 12:30:45": [
            ("ipv6", "2001:db8::8a2e:370:7334")
        ],
        'token = "0123456789abcdef0123456789"': [
            ("secret", "0123456789abcdef0123456789")
        ],
        "commit 0123456789abcdef0123456789": [],
    }
    actual = collect_pii_spans(spark, list(cases))
    assert {
        text: [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in zip(cases, actual)
    } == cases


def test_context_adjusts_base_span_score_without_dropping_span(spark):
    actual = collect_pii_spans(
        spark, ["version 1.2.3.4", "see 1.2.3.4", "Server 1.2.3.4"]
    )
    assert [span.score for (span,) in actual] == [0.25, 0.6, 0.95]


def test_detects_no_pii_in_edge_case_or_adversarial_input(spark):
    adversarial_texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "9" * 5000 + ".1.1.1",
        "+1" + "-" * 300_000,
        "1 " * 100_000,
    ]
    assert not any(
        collect_pii_spans(
            spark, [*(text for _, text in make_edge_case_rows()), *adversarial_texts]
        )
    )
    assert collect_pii_spans(spark, []) == []


def test_pii_query_returns_span_counts_and_digest_per_document(spark, data_dir):
    expected = []
    for doc_id, text in values(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        spans = reference_pii_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(
        queries.personal_data_spans(spark, data_dir).drop("spans").collect(), expected
    )
