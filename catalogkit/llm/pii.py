"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

Null and empty texts have no matches. Texts are scanned in full, in linear time. Rows are processed independently
without a shuffle, so duplicate rows and null ids pass through unchanged.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from catalogkit.llm.deobfuscation import DeobfuscatedText

SpanFinder = Callable[[str], Iterator[tuple[int, int]]]

LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind prevents retrying the match at every position in a long run of digits.
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
)


class Span(NamedTuple):
    """A code point range in the source text, end exclusive. ``disguised`` spans match only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Find emails by scanning outwards from each "@", since matching the local part first would try every letter."""
    prev_end = prev_at_index = 0
    for match in EMAIL_DOMAIN_PATTERN.finditer(text):
        lower_bound = max(prev_end, prev_at_index)
        prev_at_index = match.start()
        start = lower_bound + len(
            text[lower_bound : match.start()].rstrip(LOCAL_PART_CHARACTERS)
        )
        if start < match.start():
            prev_end = match.end()
            yield start, prev_end


def _extract_digits(written: str) -> str:
    return "".join(filter(str.isdigit, written))


def _is_ip(written: str) -> bool:
    octets = [octet.lstrip("0") for octet in written.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(written: str) -> bool:
    digits = _extract_digits(written)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(written: str) -> bool:
    return 10 <= len(_extract_digits(written)) <= 15


def _make_finder(pattern: re.Pattern, is_valid: Callable[[str], bool]) -> SpanFinder:
    """Build a finder for leftmost non-overlapping matches. Invalid matches are dropped without trying shorter ones."""
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


FINDERS: dict[str, SpanFinder] = {
    "email": _find_emails,
    "ip": _make_finder(IP_PATTERN, _is_ip),
    "card": _make_finder(CARD_PATTERN, _is_card),
    "phone": _make_finder(PHONE_PATTERN, _is_phone),
}


def find_pii_spans(text: str) -> list[Span]:
    """Return PII spans in the raw text, plus any that deobfuscation adds or extends, ordered by start, then kind."""
    deobfuscated, spans = DeobfuscatedText(text), []
    for kind, finder in FINDERS.items():
        plain_spans = list(finder(text))
        spans += (Span(kind, start, end, False) for start, end in plain_spans)
        for match_span in (
            finder(deobfuscated.text) if deobfuscated.text != text else ()
        ):
            start, end = deobfuscated.source_span(*match_span)
            n_preceding = bisect_right(plain_spans, (start, len(text)))
            if not n_preceding or plain_spans[n_preceding - 1][1] < end:
                spans.append(Span(kind, start, end, True))
    return sorted(spans, key=lambda span: span.start)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += (text[cursor : span.start], f"<{span.kind.upper()}>")
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return one row per document: doc_id and its PII ``spans``, each with the fields of ``Span``."""
    span_type = pa.struct(
        zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.bool_()))
    )

    def detect_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [find_pii_spans(text.as_py() or "") for text in batch["text"]]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(spans, pa.list_(span_type))],
                ["doc_id", "spans"],
            )

    texts_df = docs.select(col("doc_id").cast("bigint"), make_valid_utf8("text")).toDF(
        "doc_id", "text"
    )
    return texts_df.mapInArrow(detect_spans, f"doc_id bigint, spans {SPANS_TYPE}")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each group of overlapping PII spans with a placeholder such as ``<EMAIL>``. Nulls are preserved."""

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        raw_texts = (text.as_py() for text in texts)
        return pa.array(
            [text and _redact_spans(text, find_pii_spans(text)) for text in raw_texts],
            pa.string(),
        )

    return docs.withColumn("text", redact(make_valid_utf8("text")))
