"""Detect license notices by aligning texts with templates.

A template's *coverage* is the fraction of its words that are aligned with words in the text.
Templates are aligned against overlapping windows, so words scattered across a long document do not
produce a match, and repeated notices are each detected.

A match is *stretched* if it needs a window more than twice the template's length, as with
"under the terms of the MIT license". Such short templates are prone to false positives, so a
stretched match must lie within one sentence, keep the words of the license name close together, and
contain no other notice before that name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts, lengths_to_offsets
from tillhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tillhouse.llm.patience import align

# Matches runs of letters or runs of digits, ignoring punctuation, comment markers and line breaks.
_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+")

# Matches a blank line, or terminal punctuation followed by whitespace. Punctuation before a digit,
# as in "v. 2.0", is treated as an abbreviation.
_SENTENCE_END_PATTERN = re.compile(r"""\n\s*\n|[.!?]["')]*\s++(?!\d)""")

# Number of extra words always allowed in a notice, regardless of template length.
MIN_SLACK = 20


class LicenseNotice(NamedTuple):
    """A detected license and its span in the text, in code points with an exclusive end."""

    license: str
    coverage: float
    start: int
    end: int


class _Alignment(NamedTuple):
    """A candidate match. Sorts best first: by missing minus aligned words, then by span length."""

    deficit: int
    length: int
    first_word: int
    license: str
    coverage: float
    name_start: int
    is_stretched: bool


class _CompiledTemplate:
    """A template tokenized for alignment."""

    def __init__(self, template: LicenseTemplate, least_coverage: float) -> None:
        self.license = template.license
        self.words = _tokenize(template.text)
        self.counts = Counter(self.words)
        self.naming = set(_tokenize(template.naming))
        self.needed = max(math.ceil(least_coverage * len(self.words)), 1)

    def may_be_among(self, words: set[str]) -> bool:
        if not self.naming <= words:
            return False
        return (
            sum(self.counts[word] for word in words.intersection(self.counts))
            >= self.needed
        )

    def alignments(self, words: list[str]) -> Iterator[_Alignment]:
        template_length = len(self.words)
        for start, end in self._windows(words):
            pairs = align(words[start:end], self.words)
            if len(pairs) >= self.needed and self.naming <= {
                self.words[j] for _, j in pairs
            }:
                positions = [start + i for i, _ in pairs]
                first_word = positions[0]
                length = positions[-1] - positions[0] + 1
                name_positions = [
                    i for i in positions if not self.naming or words[i] in self.naming
                ]
                if name_positions[-1] - name_positions[0] < 2 * template_length:
                    sort_key = (
                        template_length - 2 * len(pairs),
                        length,
                        first_word,
                        self.license,
                    )
                    yield _Alignment(
                        *sort_key,
                        len(pairs) / template_length,
                        name_positions[0],
                        end - start > 2 * template_length,
                    )

    def _windows(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield windows that contain enough template words to reach the minimum coverage.

        Any notice up to 1.5 times the template's length, or `MIN_SLACK` words longer than it, fits
        entirely in one window. Short templates use both narrow and wide windows, because a window
        yields only one alignment but may contain several notices.
        """
        template_length = len(self.words)
        stride = max(template_length // 2, 1)
        cumulative_hits = lengths_to_offsets(
            np.fromiter(map(self.counts.__contains__, words), bool, len(words))
        )
        starts = np.arange(0, len(words), stride)
        for width in {
            2 * template_length,
            max(2 * template_length, template_length + MIN_SLACK + stride - 1),
        }:
            ends = np.minimum(starts + width, len(words))
            has_enough_hits = (
                cumulative_hits[ends] - cumulative_hits[starts] >= self.needed
            )
            for start, end in zip(
                starts[has_enough_hits].tolist(), ends[has_enough_hits].tolist()
            ):
                if self.may_be_among(set(words[start:end])):
                    yield start, end


class LicenseScanner:
    """Detects license notices in a single text."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        least_coverage: float = 0.75,
    ) -> None:
        self._wordings = [
            _CompiledTemplate(template, least_coverage) for template in templates
        ]

    def notices_in(self, text: str) -> list[LicenseNotice]:
        """Return the best non-overlapping notices, ordered best first."""
        words = _tokenize(text)
        unique_words = set(words)
        candidates = [
            template
            for template in self._wordings
            if template.may_be_among(unique_words)
        ]
        alignments = sorted(
            {
                alignment
                for template in candidates
                for alignment in template.alignments(words)
            }
        )
        if not alignments:
            return []
        spans = np.fromiter(
            map(re.Match.span, _WORD_PATTERN.finditer(text)), (int, 2), len(words)
        )
        min_end_by_start = np.full(len(words), len(words))
        for _, length, first_word, *_ in alignments:
            min_end_by_start[first_word] = min(
                min_end_by_start[first_word], first_word + length
            )

        is_matched = np.zeros(len(words), bool)
        notices = []
        for (
            _,
            length,
            first_word,
            license,
            coverage,
            name_start,
            is_stretched,
        ) in alignments:
            start = int(spans[first_word, 0])
            end = int(spans[first_word + length - 1, 1])
            if is_stretched:
                has_nested_notice = (
                    min_end_by_start[first_word:name_start] <= name_start
                ).any()
                if has_nested_notice or _SENTENCE_END_PATTERN.search(text, start, end):
                    continue
            span_mask = is_matched[first_word : first_word + length]
            if not span_mask.any():
                span_mask[:] = True
                notices.append(LicenseNotice(license, coverage, start, end))
        return notices


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    least_coverage: float = 0.75,
) -> DataFrame:
    """Return `doc_id`, the best `license` with its `coverage`, and all `notices` for every row.

    Each notice has a `license`, `coverage`, `start` and `end`. The best notice maximises aligned
    minus missing words, with ties broken by shortest span, earliest position, then license name.
    Texts are never truncated, and no shuffle is needed. A text that is null, empty or has no notice
    gets a null license, coverage 0 and an empty `notices` array. Null and duplicate ids pass
    through, other columns are ignored, and empty input produces empty output.
    """
    scanner = LicenseScanner(templates, least_coverage)
    scan_result = map_texts(
        lambda texts: [list(map(scanner.notices_in, texts.to_pylist()))],
        "notices array<struct<license: string, coverage: double, start: int, end: int>>",
    )
    best_notice = F.get("notices", 0)
    return docs.select("doc_id", scan_result["notices"].alias("notices")).select(
        "doc_id",
        best_notice["license"].alias("license"),
        F.coalesce(best_notice["coverage"], F.lit(0.0)).alias("coverage"),
        "notices",
    )


def _tokenize(text: str) -> list[str]:
    """Split text into lowercase words, normalising "licence" and preserving the word count."""
    # The dotted capital I is the only letter whose lowercase form would split a word.
    return _WORD_PATTERN.findall(
        text.replace("İ", "i").lower().replace("licence", "license")
    )
