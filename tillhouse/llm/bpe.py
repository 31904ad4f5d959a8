"""Byte-level BPE encoding and decoding over Arrow batches, using the `tokenizers` library.

The library works on characters, so the *byte table* maps each byte of a token to one printable
character (Radford et al., "Language Models are Unsupervised Multitask Learners", 2019). A token may
contain only part of a multi-byte character. Decoding therefore concatenates the bytes before
interpreting them as UTF-8, and a character split across tokens is included in each token's offsets.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tillhouse.llm.batches import (
    map_texts,
    lengths_to_offsets,
    iter_with_memory_release,
    iter_slices,
)

ENCODE_SLICE_BYTES = 2 << 20
DECODE_SLICE_TOKENS = 1 << 20
CHUNKS_PER_CALL = 1_024

# Each task caches token ids for up to this many bytes of distinct chunks. It keeps the first chunks
# it sees, which tend to be the most frequent.
MAX_CACHE_BYTES = 8 << 20

TOKENS_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"


def build_byte_table() -> str:
    """Map each byte to its Latin-1 character if visible, or else to one from U+0100 onward."""
    fallback_chars = map(chr, range(0x100, 0x200))
    latin1_chars = map(chr, range(0x100))
    return "".join(
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in latin1_chars
    )


@dataclass(frozen=True, eq=False)
class ByteBpe:
    """A tokenizer with contiguous ids starting at 0, and an id-to-bytes lookup table."""

    tokenizer: Tokenizer
    token_bytes: pa.BinaryArray

    @classmethod
    def from_rank_file(cls, path: str) -> "ByteBpe":
        """Load a `.tiktoken` file, which has a Base64-encoded token and its rank on each line.

        Executors do not need access to the file.
        """
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls.from_tokens(
            [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]
        )

    @classmethod
    def from_tokens(cls, tokens: Sequence[bytes]) -> "ByteBpe":
        """Build a tokenizer from a rank-ordered vocabulary, which must include all 256 bytes.

        Any two tokens whose concatenation is also a token merge at that token's rank. There are no
        special tokens.
        """
        byte_table = build_byte_table()
        vocab = {
            token.decode("latin-1").translate(byte_table): rank
            for rank, token in enumerate(tokens)
        }
        merges = [
            (token[:split], token[split:])
            for token in vocab
            for split in range(1, len(token))
            if token[:split] in vocab and token[split:] in vocab
        ]
        tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer, _reverse_byte_table(tokenizer))

    def __reduce__(self) -> tuple:
        return _load_cached_tokenizer, (self.tokenizer.to_str(),)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. See `decode_to_bytes` for null and unknown ids."""
        unknown_id = len(self.token_bytes)
        replacement = pa.array(["\N{REPLACEMENT CHARACTER}".encode()])
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        indices = np.where(
            (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
        )
        tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
            pa.concat_arrays([self.token_bytes, replacement]).take(indices),
            mask=ids.is_null(),
        )
        return pc.binary_join(tokens, b"")


class CachingEncoder:
    """An encoder that caches token ids across batches, since most text repeats the same words."""

    def __init__(self, bpe: ByteBpe) -> None:
        self._bpe = bpe
        self._token_lengths = pc.binary_length(bpe.token_bytes)
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.int32()))

    def __call__(self, texts: pa.StringArray) -> list[pa.ListArray]:
        """Return each text's token ids and their start and end offsets in code points."""
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data = np.frombuffer(b"".join(text.as_buffer() for text in texts), np.uint8)
        ids = self._ids_of(_split_into_chunks(data, text_offsets))

        token_offsets = self._byte_bounds(ids)
        list_offsets = np.searchsorted(token_offsets, text_offsets).astype(np.int32)
        cumulative_chars = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())[:-1].astype(
            np.int32
        )
        base_offsets = np.repeat(text_starts, np.diff(list_offsets))
        starts = cumulative_chars[token_offsets[:-1]] - 1 - base_offsets
        ends = cumulative_chars[token_offsets[1:] - 1] - base_offsets
        return [
            pa.ListArray.from_arrays(list_offsets, values)
            for values in (ids, starts, ends)
        ]

    def _ids_of(self, chunks: pa.LargeStringArray) -> pa.Int32Array:
        # Dictionary encoding preserves first-seen order, so cached chunks keep their indices.
        num_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        new_ids = self._encode_each(dict_array.dictionary[num_cached:])
        all_ids = pa.concat_arrays([self._known_ids, new_ids])
        if dict_array.dictionary.nbytes < MAX_CACHE_BYTES:
            self._known, self._known_ids = dict_array.dictionary, all_ids
        return all_ids.take(dict_array.indices[num_cached:]).flatten()

    def _encode_each(self, chunks: pa.LargeStringArray) -> pa.LargeListArray:
        id_batches = [np.empty(0, np.int32)]
        for start in range(0, len(chunks), CHUNKS_PER_CALL):
            batch = chunks[start : start + CHUNKS_PER_CALL].to_pylist()
            (encoding,) = self._bpe.tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = pa.array(np.concatenate(id_batches))
        chunk_offsets = lengths_to_offsets(pc.binary_length(chunks).to_numpy())
        list_offsets = np.searchsorted(self._byte_bounds(ids), chunk_offsets)
        return pa.LargeListArray.from_arrays(list_offsets, ids)

    def _byte_bounds(self, ids: pa.Int32Array) -> np.ndarray:
        return lengths_to_offsets(self._token_lengths.take(ids).to_numpy())


def encode_texts(
    docs_df: DataFrame, bpe: ByteBpe, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document into `doc_id`, `ids`, `starts` and `ends`, without a shuffle.

    Offsets are in code points and end-exclusive. Texts are never truncated; null and empty texts
    have no tokens. Null and duplicate `doc_id` values pass through, other columns are ignored, and
    an empty input produces an empty result.

    If `round_trip` is set, a `decoded` column holds the ids decoded back to bytes. This is
    equivalent to `decode_to_bytes`, but avoids a second Python worker per task.
    """
    encoder = CachingEncoder(bpe)

    def kernel(texts: pa.StringArray) -> list[pa.Array]:
        ids, *offsets = encoder(texts)
        return [ids, *offsets, bpe.decode(ids)] if round_trip else [ids, *offsets]

    schema_ddl = f"{TOKENS_SCHEMA}, decoded binary" if round_trip else TOKENS_SCHEMA
    tokens = map_texts(
        kernel,
        schema_ddl,
        slice_bytes=ENCODE_SLICE_BYTES,
        slice_rows=ENCODE_SLICE_BYTES,
    )
    return docs_df.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


def decode_to_bytes(ids: Column | str, bpe: ByteBpe) -> Column:
    """Decode an array of token ids to bytes.

    A null array returns null. A null or out-of-vocabulary id decodes to U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            lengths = pc.list_value_length(batch).fill_null(0)
            yield from map(bpe.decode, iter_slices(batch, lengths, DECODE_SLICE_TOKENS))

    return F.arrow_udf(decode, "binary")(ids)


def decode_to_text(ids: Column | str, bpe: ByteBpe) -> Column:
    """Like `decode_to_bytes`, but return text. A partial character at either end becomes U+FFFD."""
    return F.make_valid_utf8(decode_to_bytes(ids, bpe).cast("string"))


@lru_cache(maxsize=2)
def _load_cached_tokenizer(description: str) -> ByteBpe:
    """Deserialize a tokenizer once per Python worker and reuse it across tasks.

    The library does not free all of a tokenizer's memory after use, so building one per task would
    leak memory in the worker.
    """
    tokenizer = Tokenizer.from_str(description)
    # Parsing allocates several times more memory than the tokenizer retains.
    pa.system_memory_pool().release_unused()
    return ByteBpe(tokenizer, _reverse_byte_table(tokenizer))


def _reverse_byte_table(tokenizer: Tokenizer) -> pa.BinaryArray:
    char_to_byte = {ord(char): byte for byte, char in enumerate(build_byte_table())}
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return pa.array(
        [token.translate(char_to_byte).encode("latin-1") for token in tokens]
    )


def _split_into_chunks(
    data: np.ndarray, text_offsets: np.ndarray
) -> pa.LargeStringArray:
    """Split UTF-8 texts into chunks that can be encoded independently without changing the tokens.

    Splits occur before each space adjacent to a visible ASCII character. The pre-tokenizer's regex
    always starts a new pre-token there, and BPE merges never cross pre-token boundaries.
    """
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), True)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
