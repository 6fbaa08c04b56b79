"""Compute exact BPE token counts with vectorized, rank-ordered merges.

A batch's distinct pre-tokens are concatenated into one symbol array. Each iteration applies the
lowest-ranked merge of every sequence at once and drops the sequences with no merges left. Only
the number of remaining symbols is tracked; token id lists are never built.

Sequences are split at any boundary that no later merge can cross. A very long pre-token therefore
breaks into short sequences quickly, instead of needing one pass per distinct merge rank.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from orderlake.llm.batches import (
    map_slices,
    lengths_to_offsets,
    to_byte_buffers,
    sanitize_utf8,
)
from orderlake.llm.pretokens import Splitter, get_splitter
from orderlake.llm.vocabulary import BYTE_SYMBOLS, Vocabulary

_NO_MERGE = np.iinfo(np.int32).max


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Count a text's tokens as the `tokenizers` library does, without adding special tokens.

    Null and empty texts count as 0, and a special token within a text as 1. Rows are counted
    independently, regardless of length or duplicates. No other column is read, and empty input
    returns no rows.
    """
    splitter = get_splitter(vocabulary.special)
    return map_slices(
        sanitize_utf8(text), lambda: TokenCounter(vocabulary, splitter).count, "long"
    )


class TokenCounter:
    """Counts BPE tokens for batches of texts."""

    def __init__(self, vocabulary: Vocabulary, splitter: Splitter) -> None:
        self._splitter = splitter
        self._symbol_count = len(vocabulary.ids)
        self._joinable = pd.Index(self._joinable_pairs(vocabulary.merges))
        # A failed pair lookup returns index -1, which selects the trailing _NO_MERGE sentinel.
        self._results = np.full(len(self._joinable) + 1, _NO_MERGE, np.int32)
        self._results[: len(vocabulary.merges)] = np.arange(
            BYTE_SYMBOLS, self._symbol_count
        )
        self._special = pa.array(vocabulary.special.keys(), pa.large_binary())

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pretokens = self._splitter.split(texts)
        counts = self._survivors(*to_byte_buffers(pretokens.distinct))
        counts[np.asarray(pc.is_in(pretokens.distinct, self._special))] = 1
        return pa.array(
            np.diff(lengths_to_offsets(counts[pretokens.sequence])[pretokens.offsets])
        )

    def _survivors(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the symbols remaining in each byte sequence after all merges."""
        symbols = data.astype(np.int32)
        counts = np.diff(offsets)
        seq_ids = np.arange(len(counts), dtype=np.int32).repeat(counts)
        is_last = np.zeros(len(symbols), bool)
        is_last[offsets[1:] - 1] = True
        while len(symbols):
            pair_ids = self._joinable.get_indexer(
                self._pair_keys(symbols, np.roll(symbols, -1))
            )
            is_last |= pair_ids < 0
            merged_ids = np.where(is_last, _NO_MERGE, self._results[pair_ids])

            ends = np.flatnonzero(is_last) + 1
            lengths = np.diff(ends, prepend=0)
            min_ids = np.minimum.reduceat(merged_ids, ends - lengths).repeat(lengths)
            is_active = min_ids != _NO_MERGE
            positions = _without_overlaps(
                np.flatnonzero(is_active & (merged_ids == min_ids))
            )
            symbols[positions + 1] = merged_ids[positions]
            is_active[positions] = False

            np.subtract.at(counts, seq_ids[positions], 1)
            symbols = symbols[is_active]
            seq_ids = seq_ids[is_active]
            is_last = is_last[is_active]
        return counts

    def _joinable_pairs(self, merges: np.ndarray) -> np.ndarray:
        """Return keys for the merges by rank, then for pairs whose boundary a later merge can cross.

        The latter are found by repeatedly decomposing each merge's operands, higher symbol id first.
        """
        left, right = merges.T
        keys = [self._pair_keys(left, right)]
        while (is_composite := np.maximum(left, right) >= BYTE_SYMBOLS).any():
            left = left[is_composite]
            right = right[is_composite]
            first, second = merges[np.maximum(left, right) - BYTE_SYMBOLS].T
            left, right = np.where(left > right, [second, right], [left, first])
            keys.append(self._pair_keys(left, right))
        return pd.unique(np.concatenate(keys))

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._symbol_count + right


def _without_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping merges, as in "aaaa", keeping the first, third, etc. position of each run."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]
