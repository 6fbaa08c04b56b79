"""Byte-level BPE encoding by backtracking, and decoding from an offset table.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
compatible, meaning that the pair's bytes alone would be encoded as those two tokens. The encoder
therefore never applies merges. It takes the longest matching token that is compatible with the
previous one, and backtracks if there is none.

Token ids match the `tokenizers` library without added special tokens, truncation or padding.
These are column functions: each row is processed independently and in full, regardless of length
or duplicates. No other column is read or modified, and an empty table stays empty.
"""

from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from orderlake.llm.batches import (
    Kernel,
    from_byte_buffers,
    map_slices,
    lengths_to_offsets,
    to_byte_buffers,
    sanitize_utf8,
)
from orderlake.llm.pretokens import Splitter, get_splitter
from orderlake.llm.vocabulary import BYTE_SYMBOLS, Vocabulary

# Per-task limits: entries in each of the pair and pre-token caches, and bytes per cached pre-token.
_CACHE_ENTRIES = 1 << 18
_MAX_CACHED_LENGTH = 32


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of token ids. Null or empty text produces an empty array."""
    splitter = get_splitter(vocabulary.special)
    return map_slices(
        sanitize_utf8(text), lambda: Encoder(vocabulary, splitter).encode, "array<int>"
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    becomes U+FFFD.
    """
    return map_slices(ids, lambda: Decoder(vocabulary).decode, "string")


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Run `encode` and `decode` in one pass, to verify that token files decode to their source.

    Returns a struct of `packed_ids` (little-endian unsigned 32-bit integers) and `decoded`.
    """
    splitter = get_splitter(vocabulary.special)

    def create_kernel() -> Kernel:
        encoder = Encoder(vocabulary, splitter)
        decoder = Decoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            packed = from_byte_buffers(
                ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
            )
            fields = [packed.cast(pa.binary()), decoder.decode(ids)]
            return pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

        return encode_and_decode

    return map_slices(
        sanitize_utf8(text), create_kernel, "packed_ids binary, decoded string"
    )


class Encoder:
    """BPE encoder using an Aho-Corasick token automaton and a pair compatibility cache."""

    def __init__(self, vocabulary: Vocabulary, splitter: Splitter) -> None:
        self._splitter = splitter
        self._special = vocabulary.special
        self._ids = vocabulary.ids.tolist()
        self._parts = dict(
            enumerate(map(tuple, vocabulary.merges.tolist()), BYTE_SYMBOLS)
        )
        self._merged = {pair: symbol for symbol, pair in self._parts.items()}
        self._sizes = [len(vocabulary.spellings[token_id]) for token_id in self._ids]
        self._compatible = lru_cache(_CACHE_ENTRIES)(self._stay_apart)
        self._known_piece = lru_cache(_CACHE_ENTRIES)(self._encode_piece)

        # A token is unreachable if BPE would merge its own bytes differently.
        reachable = set(range(BYTE_SYMBOLS))
        for symbol, pair in self._parts.items():
            if reachable.issuperset(pair) and self._stay_apart(*pair, before=symbol):
                reachable.add(symbol)
        self._tokens = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for symbol in reachable:
            self._tokens.add_word(
                vocabulary.spellings[self._ids[symbol]].decode("latin-1"), symbol
            )
        self._tokens.make_automaton()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct pre-token once per batch."""
        pretokens = self._splitter.split(texts)
        encoded = [
            (
                self._known_piece(pretoken)
                if len(pretoken) <= _MAX_CACHED_LENGTH
                else self._encode_piece(pretoken)
            )
            for pretoken in pretokens.distinct.to_numpy(zero_copy_only=False)
        ]
        data, offsets = to_byte_buffers(
            pa.array(encoded, pa.large_binary()).take(pretokens.sequence)
        )
        text_offsets = pa.array(offsets[pretokens.offsets] // 4, pa.int32())
        return pa.ListArray.from_arrays(text_offsets, data.view(np.int32))

    def _encode_piece(self, pretoken: bytes) -> bytes:
        """Encode one pre-token and return its ids as the bytes of an int32 array.

        Each prefix has only one valid encoding, so no position is reached twice and every match
        is tried at most once. The running time is therefore linear in the input length.
        """
        if pretoken in self._special:
            return array("i", [self._special[pretoken]]).tobytes()
        sizes = self._sizes
        is_compatible = self._compatible
        candidates: list[list[int]] = [[] for _ in pretoken]
        for last_index, symbol in self._tokens.iter(pretoken.decode("latin-1")):
            candidates[last_index + 1 - sizes[symbol]].append(symbol)

        symbols, position, end = [], 0, len(pretoken)
        while position < end:
            if matches := candidates[position]:
                longest = matches.pop()
                if not symbols or is_compatible(symbols[-1], longest):
                    symbols.append(longest)
                    position += sizes[longest]
            else:
                position -= sizes[symbols.pop()]
        return array("i", [self._ids[symbol] for symbol in symbols]).tobytes()

    def _stay_apart(self, left: int, right: int, before: float = np.inf) -> bool:
        """Check whether BPE builds both tokens without an earlier merge across their boundary.

        Merges are undone in reverse order to check each pair that spans the boundary.
        """
        while self._merged.get((left, right), before) >= before:
            if left < BYTE_SYMBOLS and right < BYTE_SYMBOLS:
                return True
            if left > right:
                before, left = left, self._parts[left][1]
            else:
                # Equal-rank merges apply left to right, so one across the boundary comes first.
                before, right = right + 1, self._parts[right][0]
        return False


class Decoder:
    """BPE decoder using a single buffer of token bytes and an offset table indexed by id."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        data = np.frombuffer(b"".join(vocabulary.spellings), np.uint8)
        self._unknown = len(vocabulary.spellings)
        self._table = from_byte_buffers(
            data, lengths_to_offsets(np.array([*map(len, vocabulary.spellings), 0]))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._unknown), flat_ids, self._unknown
        )
        data, offsets = to_byte_buffers(self._table.take(lookup_ids))
        token_counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        texts = from_byte_buffers(
            data, offsets[lengths_to_offsets(token_counts)]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
