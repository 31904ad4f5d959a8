"""Test detection and masking of plain and obfuscated PII. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, write_corpus
from tillhouse.llm import queries
from tillhouse.llm.disguises import NormalisedText, standard_transducers
from tillhouse.llm.personal_data import mask_personal_data, find_pii_spans

TRANSDUCERS = standard_transducers()


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    doubled = (digit * (1 + index % 2) for index, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"@.-+ _()aé",
    "b.c",
    "0",
    "25",
    "256",
    "1.1.",
    "4111",
    "000000",
    " at ",
    " dot ",
    "one",
]
TEXT_FRAGMENTS += [
    "[at]",
    "\N{ZERO WIDTH SPACE}",
    "\N{FULLWIDTH DIGIT ONE}",
    "🛒",
    "plus ",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@given(TEXT_STRATEGY)
@settings(max_examples=2000, deadline=None, database=None)
def test_plain_spans_match_reference_detectors(text):
    expected = {
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }
    assert {
        span[:3] for span in find_pii_spans(text, TRANSDUCERS) if not span.disguised
    } == expected


@given(TEXT_STRATEGY, TEXT_STRATEGY)
@settings(max_examples=500, deadline=None, database=None)
def test_unchanged_characters_map_to_source_offsets(prefix, suffix):
    normalised = NormalisedText(f"{prefix}§§{suffix}", TRANSDUCERS)
    start = normalised.text.index("§§")
    assert normalised.source_span(start, start + 2) == (len(prefix), len(prefix) + 2)


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "ann [at] example [dot] com"),
        ("email", "ann(AT)example(.)org"),
        ("email", "ann dot lee at mail dot example dot com"),
        ("email", "ann.lee at example.com"),
        ("email", "ann @ example.com"),
        (
            "email",
            "ann\N{FULLWIDTH COMMERCIAL AT}ex\N{CYRILLIC SMALL LETTER A}mple.com",
        ),
        ("email", "ann\N{ZERO WIDTH SPACE}@example\N{SOFT HYPHEN}.com"),
        ("ip", "one nine two dot zero dot two dot Seven"),
        ("ip", "192[.]0[.]2[.]7"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "𝟒𝟏𝟏𝟏 ١١١١ １１１１ 1111"),
        ("phone", "plus one five five five zero one zero zero one nine nine"),
        ("phone", "+1\N{NO-BREAK SPACE}555\N{EN DASH}010\N{EN DASH}0199"),
    ],
)
def test_obfuscated_pii_is_detected_at_source_offsets(kind, disguised):
    text = f"🛒 nine [dot] words, then: {disguised}; the end"
    (span,) = find_pii_spans(text, TRANSDUCERS)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguised,
        True,
    )


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon. One or two left.",
        "Sold at example.com",
        "5 @ 3.50",
        "a polka dot dress",
    ],
)
def test_prose_has_no_false_positives(text):
    assert find_pii_spans(text, TRANSDUCERS) == []


def test_overlapping_plain_and_obfuscated_spans_are_both_reported():
    text = "j\N{CYRILLIC SMALL LETTER O}hn@example.com"
    assert find_pii_spans(text, TRANSDUCERS) == [
        ("email", 0, 16, True),
        ("email", 2, 16, False),
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "@a.b", "+1(", " at a.", "one ", "[ "]
)
def test_long_repetitive_input_takes_linear_time(unit):
    start_time = time.process_time()
    spans = find_pii_spans(unit * 100_000 + "; ann@example.com", TRANSDUCERS)
    assert spans[-1].kind == "email" and time.process_time() - start_time < 10


def test_masks_plain_and_obfuscated_spans(spark):
    docs = documents(spark, [(1, "🛒 192.0.2.7 or ann [at] example.com."), (2, None)])
    assert_rows_equal(
        mask_personal_data(docs).select("text"), [("🛒 <ip> or <email>.",), ("",)]
    )


def test_report_counts_plain_spans_and_lists_all_spans(spark, tmp_path):
    corpus = write_corpus(
        tmp_path, [(1, "🛒 10.0.0.1@example.com, bo [at] example.com")]
    )
    report = queries.personal_data_spans(spark, corpus)
    expected = (1, 1, 1, 0, 0, "email:2:22,ip:2:10,email:24:43", 1)
    assert_rows_equal(report.drop("base_sha256"), [expected])
    assert not report.filter("base_sha256 = sha2('email:2:22,ip:2:10', 256)").isEmpty()
