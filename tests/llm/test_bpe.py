"""Tests for byte-level BPE: parity with `tiktoken` and encode/decode round trips."""

import hashlib
import pickle
import random
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus
from tillhouse.llm import queries
from tillhouse.llm.bpe import CachingEncoder, decode_to_text

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *" \n\t'sA1.é東🛒",
    "  ",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "the",
    "\x1c",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def bpe():
    return queries.load_standard_bpe()


@pytest.fixture(scope="module")
def encode(bpe):
    ranks = {token: rank for rank, token in enumerate(bpe.token_bytes.to_pylist())}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_vocabulary_is_loaded_in_rank_order(bpe):
    ids, _, _ = CachingEncoder(bpe)(pa.array(["Hello world"]))
    assert ids.to_pylist() == [[15496, 995]] and len(bpe.token_bytes) == 50_256


@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
@settings(max_examples=500, deadline=None, database=None)
def test_batch_ids_and_offsets_match_per_text_encoding(bpe, encode, texts):
    encoder = CachingEncoder(bpe)
    encoder(pa.array(texts[-1:]))
    ids, starts, ends = (
        column.to_pylist() for column in encoder(pa.array(["x", *texts])[1:])
    )
    assert ids == list(map(encode, texts))
    offsets = [list(zip(*bounds)) for bounds in zip(starts, ends)]
    assert offsets == [bpe.tokenizer.encode(text).offsets for text in texts]


def test_encoding_matches_tiktoken_across_unicode_code_points(bpe, encode):
    characters = map(chr, range(0x20000))
    text = "".join(
        f"{char}'s " for char in characters if unicodedata.category(char) != "Cs"
    )
    assert CachingEncoder(bpe)(pa.array([text]))[0].to_pylist() == [encode(text)]


def test_round_trip_digests_cover_full_texts(spark, tmp_path, encode):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 200_000, "de"),
        "ab" * 10_000,
        " " * 5_000,
    ]
    expected = [
        (
            doc_id,
            len(ids := encode(text or "")),
            digest(" ".join(map(str, ids))),
            digest(text or ""),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        queries.token_round_trip(spark, write_corpus(tmp_path, enumerate(texts))),
        expected,
    )


def test_decoding_joins_multi_token_characters_and_replaces_invalid_ones(
    spark, bpe, encode
):
    emoji_ids, (letter_id,) = encode("🛒"), encode("a")
    assert len(emoji_ids) > 1
    id_arrays = [
        emoji_ids,
        [letter_id, *emoji_ids[:-1]],
        [letter_id, -1, None, 10**6],
        [],
        None,
    ]
    ids_df = spark.createDataFrame([(array,) for array in id_arrays], "ids array<int>")
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    expected = ["🛒", f"a{replacement_char}", f"a{replacement_char * 3}", "", None]
    assert [
        text for (text,) in ids_df.select(decode_to_text("ids", bpe)).collect()
    ] == expected


def test_tasks_on_same_worker_share_tokenizer():
    original = queries.load_standard_bpe()
    first, second = (pickle.loads(pickle.dumps(original)) for _ in range(2))
    assert first is second and first.token_bytes == original.token_bytes
    assert first.tokenizer.to_str() == original.tokenizer.to_str()
    assert b"tokenizers" not in pickle.dumps(CachingEncoder(original))
