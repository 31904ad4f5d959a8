"""Tests for patience alignment and license notice detection."""

import random
import textwrap
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text
from tillhouse.llm.license_templates import (
    MIT,
    LICENSE_NAMES,
    TEMPLATES,
    LicenseTemplate,
)
from tillhouse.llm.licenses import LicenseScanner, scan_licenses
from tillhouse.llm.patience import align, longest_increasing_subsequence

SCANNER = LicenseScanner()
FILLER_TEXT = generate_text(random.Random(1), 300)


@given(st.permutations(range(8)))
@settings(deadline=None, database=None)
def test_longest_increasing_subsequence_is_optimal(numbers):
    subsequence = [
        number for _, number in longest_increasing_subsequence(list(enumerate(numbers)))
    ]
    assert subsequence == sorted(subsequence) and tuple(subsequence) in combinations(
        numbers, len(subsequence)
    )
    assert all(
        list(longer) != sorted(longer)
        for longer in combinations(numbers, len(subsequence) + 1)
    )


@given(st.text("abcde", max_size=25), st.text("abcde", max_size=25))
@settings(max_examples=500, deadline=None, database=None)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(align(text, text)) == len(text)


def test_alignment_prefers_unique_words_as_anchors():
    assert align("aaaX", "Xaaa") == [(3, 0)]


def test_gaps_are_aligned_on_locally_unique_words():
    assert align("-a-X-a-", "+a+X+a+") == [(1, 1), (3, 3), (5, 5)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_detects_each_template_without_matching_similar_licenses(template):
    text = f"İ🛒 {FILLER_TEXT}\n{template.text}\n{FILLER_TEXT}"
    (notice,) = SCANNER.notices_in(text)
    assert (notice.license, notice.coverage) == (template.license, 1)
    assert text[notice.start : notice.end] == template.text.rstrip("./")


@pytest.mark.parametrize("license", LICENSE_NAMES)
@pytest.mark.parametrize(
    "terms", ["the terms of the", "the terms and\nconditions of the"]
)
def test_detects_short_notice_with_terms_phrase(license, terms):
    for name in LICENSE_NAMES[license]:
        for word_offset in range(5):
            text = f"{'so ' * word_offset}under {terms} {name}. {FILLER_TEXT}"
            (notice,) = SCANNER.notices_in(text)
            assert (notice.license, notice.coverage) == (license, 1)
            assert text[notice.start : notice.end] == f"under {terms} {name}"


@pytest.mark.parametrize(
    "text, licenses",
    [
        ("Under the terms of the MIT license. " * 3, ["MIT"] * 3),
        (
            "Under the terms of the GPLv3 or under the terms of the ISC license",
            ["GPL-3.0", "ISC"],
        ),
        (
            "Under MIT License or, if you like, the Apache License Version 2.0",
            ["Apache-2.0", "MIT"],
        ),
        ("It is under review by the staff. The MIT license office is shut.", []),
        (
            "She studied under him at MIT and some years later got her pilot license.",
            [],
        ),
        ("All members have voting rights and their seats are reserved.", []),
    ],
)
def test_gapped_match_does_not_consume_adjacent_text(text, licenses):
    assert sorted(notice.license for notice in SCANNER.notices_in(text)) == licenses


def test_rewrapped_and_edited_notice_has_partial_coverage():
    edited = MIT.replace("free of charge", "gratis").replace(
        "any person", "any natural person"
    )
    (notice,) = SCANNER.notices_in(
        textwrap.indent(textwrap.fill(edited.upper(), 40), " * ")
    )
    assert notice.license == "MIT" and 0.9 < notice.coverage < 1


def test_returns_repeated_and_distinct_notices_best_match_first():
    text = f"All rights reserved. All rights reserved.\n{MIT} {MIT} Images under CC BY-NC 4.0."
    all_rights_reserved = ["LicenseRef-All-Rights-Reserved"] * 2
    detected_licenses = [notice.license for notice in SCANNER.notices_in(text)]
    assert detected_licenses == ["MIT", "MIT", "CC-BY-NC-4.0", *all_rights_reserved]


@pytest.mark.parametrize(
    "text",
    [
        f" {FILLER_TEXT[:80]} ".join(MIT.split()),
        " ".join(random.Random(2).sample(MIT.split(), len(MIT.split()))),
        "Released under the Plonk License. She studied at MIT.",
        "All seats are reserved, with no rights to a refund.",
    ],
    ids=["scattered", "shuffled", "another name", "another order"],
)
def test_ignores_scattered_or_reordered_template_words(text):
    assert SCANNER.notices_in(text) == []


def test_detects_notice_at_end_of_long_text_and_breaks_ties(spark):
    long_text = generate_text(random.Random(3), 200_000)
    templates = [
        LicenseTemplate("Second", "Use it freely"),
        LicenseTemplate("First", "use it freely"),
    ]
    result_df = scan_licenses(
        documents(spark, [(1, f"{long_text} Use it freely."), (2, long_text)]),
        templates,
    )
    assert_rows_equal(result_df.drop("notices"), [(1, "First", 1.0), (2, None, 0.0)])
