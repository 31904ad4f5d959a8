"""Transducers that normalise obfuscated identifiers and track offsets into the original text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

# Maps Cyrillic and Greek letters, and punctuation, to visually similar ASCII characters.
HOMOGLYPHS = {
    "АВЕКМНОРСТУХ": "ABEKMHOPCTYX",
    "аеорсух": "aeopcyx",
    "ЅІЈ": "SIJ",
    "ѕіјһԁԛԝ": "sijhdqw",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "αικνορυ": "aikvopu",
    "−。": "-.",
}

# Soft hyphens, zero-width characters and direction marks.
INVISIBLE_CHAR_PATTERN = r"[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]"

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

_DIGIT_WORD_PATTERN = rf"(?ai:{'|'.join(DIGIT_WORDS)})\b"
_BRACKETED_TEMPLATE = r"(?: [\[({{<]|[\[({{<]) ?(?ai:{}) ?[\])}}>] ?"
_OBFUSCATED_DOT_PATTERN = _BRACKETED_TEMPLATE.format(r"dot|\.") + r"| (?ai:dot) (?=\w)"
_DOMAIN_LABEL_PATTERN = r"[A-Za-z0-9-]++"

# Protocol limits on the number of labels in a domain name and the length of an email local part.
_MAX_DOMAIN_LABELS = 127
_MAX_LOCAL_PART_LENGTH = 64


class Edit(NamedTuple):
    """A length-changing replacement that maps an output span to its input span."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of `pattern` with `output(match)`, leaving other text unchanged."""

    pattern: re.Pattern[str]
    output: Callable[[re.Match[str]], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def replace(match: re.Match[str]) -> str:
            replacement = self.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


class NormalisedText:
    """Text normalised by a sequence of transducers, with spans that map back to the original."""

    def __init__(self, text: str, transducers: Sequence[Transducer]) -> None:
        self._edits = []
        for transducer in transducers:
            text, edits = transducer.apply(text)
            self._edits.append(edits)
        self.text = text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the shortest span of the original text that produced `text[start:end]`."""
        for edits in reversed(self._edits):
            start = _get_source_span(start, edits)[0]
            end = _get_source_span(end - 1, edits)[1]
        return start, end


def standard_transducers() -> list[Transducer]:
    """Build the default transducers.

    They handle invisible characters, homoglyphs, spelled-out digits and obfuscated `+`, `@` and `.`.
    """
    ascii_mapping = _build_ascii_mapping()
    # Enumerated character classes are only fast within the Basic Multilingual Plane, so match
    # higher code points as a range.
    foldable = (
        "".join(chr(code) for code in ascii_mapping if code < 0x10000)
        + "\U00010000-\U0001ffff"
    )
    labels = rf"{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN}){{0,{_MAX_DOMAIN_LABELS}}}"
    rules = {
        f"{INVISIBLE_CHAR_PATTERN}+": lambda _: "",
        f"[{foldable}]+": lambda match: match[0].translate(ascii_mapping),
        rf"\b({_DIGIT_WORD_PATTERN})(?:[ -](?={_DIGIT_WORD_PATTERN}))?": _replace_digit_word,
        r"[Pp](?<!\w.)(?ai:lus) ?(?=[0-9])": lambda _: "+",
        _BRACKETED_TEMPLATE.format("at|@") + "| @ ": lambda _: "@",
        rf" (?ai:at) (?={labels}(?:({_OBFUSCATED_DOT_PATTERN})|\.[A-Za-z]{{2,}}+(?![\w@])))": _replace_bare_at,
        _OBFUSCATED_DOT_PATTERN: lambda _: ".",
    }
    return [
        Transducer(re.compile(pattern), output) for pattern, output in rules.items()
    ]


def _build_ascii_mapping() -> dict[int, str]:
    """Map Unicode variants (full-width, bold, circled or from another script) to ASCII."""
    ascii_mapping = {}
    for code in range(0x80, 0x20000):
        character = chr(code)
        category = unicodedata.category(character)
        normalised = unicodedata.normalize("NFKC", character)
        if category == "Nd":
            ascii_mapping[code] = str(unicodedata.digit(character))
        elif category == "Pd":
            ascii_mapping[code] = "-"
        elif len(normalised) == 1 and normalised.isascii():
            ascii_mapping[code] = normalised
    for homoglyphs, ascii_chars in HOMOGLYPHS.items():
        ascii_mapping.update(zip(map(ord, homoglyphs), ascii_chars, strict=True))
    return ascii_mapping


def _replace_digit_word(match: re.Match[str]) -> str:
    return str(DIGIT_WORDS.index(match[1].lower()))


def _replace_bare_at(match: re.Match[str]) -> str:
    """Replace a bare "at" only if the domain is also obfuscated or a likely local part precedes it."""
    preceding_text = match.string[
        max(match.start() - _MAX_LOCAL_PART_LENGTH, 0) : match.start()
    ]
    local_part_match = re.search(
        r"(?:^|\s)[A-Za-z]+[._0-9][\w.]*(?<!\.)\Z", preceding_text
    )
    return "@" if match[1] or local_part_match else match[0]


def _get_source_span(position: int, edits: list[Edit]) -> tuple[int, int]:
    """Return the input span that produced the output character at `position`."""
    num_prior_edits = bisect_right(edits, position, key=attrgetter("start"))
    if num_prior_edits:
        edit = edits[num_prior_edits - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1
