"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text, and again after transducers have normalised any
obfuscation. Matches from the second pass are mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.llm.batches import map_texts
from tillhouse.llm.disguises import NormalisedText, Transducer, standard_transducers

PII_KINDS = ("email", "ip", "card", "phone")

LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"

# These patterns avoid catastrophic backtracking, so matching takes linear time on any input.
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class PiiSpan(NamedTuple):
    """The location of a PII match in a text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] | None = None
) -> DataFrame:
    """Return `doc_id` and the PII `spans` for every row, without a shuffle.

    A span has a `kind`, a `start` and an `end`, and is `disguised` if it was found only in the
    normalised text. Spans are sorted by start, then in `PII_KINDS` order, then by end, and may
    overlap. Texts are never truncated; null and empty texts have no spans. Null and duplicate ids
    pass through, other columns are ignored, and empty input yields empty output.
    """
    active_transducers = standard_transducers() if transducers is None else transducers
    detections = map_texts(
        lambda texts: [
            [find_pii_spans(text, active_transducers) for text in texts.to_pylist()]
        ],
        "spans array<struct<kind: string, start: int, end: int, disguised: boolean>>",
    )
    return docs.select("doc_id", detections["spans"].alias("spans"))


def mask_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] | None = None
) -> DataFrame:
    """Replace each PII match in `text` with a placeholder for its kind, such as `<email>`.

    Overlapping spans are merged into one placeholder, using the first span's kind. A null text
    becomes an empty string.
    """
    active_transducers = standard_transducers() if transducers is None else transducers
    masked = map_texts(
        lambda texts: [
            [
                _mask_spans(text, find_pii_spans(text, active_transducers))
                for text in texts.to_pylist()
            ]
        ],
        "text string",
    )
    return docs.withColumn("text", masked["text"])


def find_pii_spans(text: str, transducers: Sequence[Transducer]) -> list[PiiSpan]:
    """Return the plain and obfuscated PII spans in a single text."""
    is_obfuscated = dict.fromkeys(_detect_pii(text), False)
    normalised = NormalisedText(text, transducers)
    if normalised.text != text:
        for kind, start, end in _detect_pii(normalised.text):
            # A deobfuscated email must have an alphabetic TLD, to exclude prices like "5 @ 3.50".
            if (
                kind != "email"
                or normalised.text[start:end].rpartition(".")[2].isalpha()
            ):
                is_obfuscated.setdefault(
                    (kind, *normalised.source_span(start, end)), True
                )
    spans = [
        PiiSpan(*detection, obfuscated)
        for detection, obfuscated in is_obfuscated.items()
    ]
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _detect_pii(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each PII kind's leftmost non-overlapping matches, skipping any that fail validation."""
    yield from _find_emails(text)
    detectors: list[tuple[str, re.Pattern[str], Callable[[str], bool]]] = [
        ("ip", _IP_PATTERN, _is_ip_address),
        ("card", _CARD_PATTERN, _is_card_number),
        ("phone", _PHONE_PATTERN, _is_phone_number),
    ]
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Find emails by scanning outward from each `@`; a full regex would retry at every letter."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = match.replace(" ", "").replace("-", "")
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _mask_spans(text: str, spans: list[PiiSpan]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
