"""Detect PII: regexes find candidate spans, validators confirm them, and context keywords adjust the score."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, format_string, struct, transform, upper
from pyspark.sql.pandas.types import from_arrow_type

from cardsift.llm import arrays

# Size of the context window around a span, in characters, and the score adjustment for keywords found in it.
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
CONTEXT_WEIGHT = 0.35

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
            "base": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    base: bool


def passes_luhn(digits: Sequence[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_card(text: str) -> bool:
    return 14 <= len(digits := _digits(text)) <= 19 and passes_luhn(digits)


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_routing_number(text: str) -> bool:
    return (
        sum(weight * digit for weight, digit in zip((3, 7, 1) * 3, _digits(text))) % 10
        == 0
    )


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_like_secret(text: str) -> bool:
    return len(set(text)) >= 10 and 3 <= len(_digits(text)) < len(text)


@dataclass(frozen=True)
class Recognizer:
    """A pattern-based detector for one kind of PII.

    ``hint`` is an RE2 prefilter that must match every text containing a match; texts that match no hint are
    never processed in Python. Each match of ``pattern`` that passes ``is_valid`` starts at ``score``, which is
    raised by a nearby ``supporting`` keyword and lowered by an ``opposing`` one. Spans from a ``base``
    recognizer are kept regardless of score.
    """

    kind: str
    pattern: str
    hint: str
    is_valid: Callable[[str], bool]
    score: float
    supporting: str
    opposing: str = ""
    base: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.is_valid(match[0]):
                start, end = match.span()
                context = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
                context_words = set(regex.findall(r"\p{L}+", context.lower()))
                polarity = context_words.isdisjoint(
                    self.opposing.split()
                ) - context_words.isdisjoint(self.supporting.split())
                score = min(max(self.score + CONTEXT_WEIGHT * polarity, 0.0), 1.0)
                yield Span(self.kind, start, end, round(score, 2), self.base)


# Context keywords in English, German, French and Spanish.
_EMAIL_WORDS = "email mail mailto contact kontakt courriel correo"
_IP_WORDS = "ip ipv address host server client adresse dirección"
_CARD_WORDS = (
    "card credit debit visa mastercard amex cvv kreditkarte karte carte tarjeta"
)
_PHONE_WORDS = "phone telephone tel call mobile cell fax telefon handy téléphone portable teléfono móvil"
_BANK_WORDS = "iban bank account transfer konto compte virement cuenta"
_SECRET_WORDS = "token secret key apikey password bearer credential passwort contraseña"
_COMMERCE_WORDS = "order invoice isbn sku serial tracking"

# The lookbehinds in the first two patterns do not affect the matches. They keep the search linear on long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        hint="@",
        is_valid=bool,
        score=0.8,
        supporting=_EMAIL_WORDS,
        base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]+\.[0-9]",
        is_valid=_is_ipv4,
        score=0.6,
        supporting=_IP_WORDS,
        opposing="version release build section",
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint=r"[0-9](?:[ -]?[0-9]){3}",
        is_valid=_is_card,
        score=0.7,
        supporting=_CARD_WORDS,
        opposing=_COMMERCE_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        is_valid=lambda text: 10 <= len(_digits(text)) <= 15,
        score=0.6,
        supporting=_PHONE_WORDS,
        base=True,
    ),
    # Catches a card number followed by an expiry date or security code, where the full digit run fails validation.
    Recognizer(
        "payment_card",
        r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        hint="[0-9]{4}",
        is_valid=_is_card,
        score=0.4,
        supporting=_CARD_WORDS,
        opposing=_COMMERCE_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        hint="[A-Z]{2}[0-9]{2}",
        is_valid=_is_iban,
        score=0.8,
        supporting=_BANK_WORDS,
        opposing=_COMMERCE_WORDS,
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        hint="[0-9]{4}",
        is_valid=_is_routing_number,
        score=0.2,
        supporting="routing aba",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="[0-9]{4}",
        is_valid=_is_social_security_number,
        score=0.5,
        supporting="ssn social security taxpayer",
        opposing=_COMMERCE_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
        hint=r"[0-9]{2}[ ./)-]+[0-9]{2}",
        is_valid=lambda text: 9 <= len(_digits(text)) <= 12,
        score=0.3,
        supporting=_PHONE_WORDS,
        opposing=_COMMERCE_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        hint="[0-9A-Fa-f]{4}:",
        is_valid=_is_ipv6,
        score=0.6,
        supporting=_IP_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])[A-Za-z0-9_-]{20,200}+(?![\w-])",
        hint="[0-9][A-Za-z0-9_-]{2}",
        is_valid=_looks_like_secret,
        score=0.2,
        supporting=_SECRET_WORDS,
        opposing="commit checksum sha hash",
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


def detect_pii(
    text: Column | str,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return an array column of all PII spans in the text: ``kind``, ``start``, ``end``, ``score`` and ``base``.

    Offsets are zero-based code points, end exclusive. Each recognizer finds its leftmost non-overlapping
    matches, and substrings of a match that fails validation are not retried. Base spans are always included;
    other spans must score at least ``min_score`` and not be contained in another span. Spans are sorted by
    start, then by recognizer order. Null or empty text produces an empty array.
    """
    prefilter_pattern = "|".join(
        dict.fromkeys(recognizer.hint for recognizer in recognizers)
    )

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row: list[list[Span]] = [[]] * len(texts)
        for rows, text_slice in arrays.iter_text_slices(texts):
            for row in pc.indices_nonzero(
                pc.match_substring_regex(text_slice, prefilter_pattern)
            ).to_pylist():
                spans_by_row[rows.start + row] = _detect_spans(
                    text_slice[row].as_py(), recognizers, min_score
                )
        return pa.array(spans_by_row, _SPANS_TYPE)

    return arrow_udf(detect_batch, from_arrow_type(_SPANS_TYPE))(text)


def build_redaction_edits(spans: Column | str) -> Column:
    """Build edits for ``token_counts.apply_edits`` that replace each span with a placeholder such as ``[EMAIL]``."""
    return transform(
        spans,
        lambda span: struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            format_string("[%s]", upper(span["kind"])).alias("replacement"),
        ),
    )


def _detect_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    candidates = [span for recognizer in recognizers for span in recognizer.spans(text)]
    candidates = [span for span in candidates if span.base or span.score >= min_score]
    outermost, max_end = set(), 0
    for span in sorted(candidates, key=lambda span: (span.start, -span.end)):
        if span.end > max_end:
            outermost.add(span)
            max_end = span.end
    return sorted(
        (span for span in candidates if span.base or span in outermost),
        key=lambda span: span.start,
    )
