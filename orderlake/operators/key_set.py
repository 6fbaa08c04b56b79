"""Filter a large table by a set of keys without shuffling the whole table.

The strategy depends on the measured size of the set: a pushed-down filter for a few keys, a
broadcast join for larger sets, and a size-bounded Bloom filter for sets too large to broadcast.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize_with_metrics
from orderlake.operators.skew import isin_null_safe, join_null_safe
from orderlake.session import get_broadcast_threshold

MAX_LISTED_KEYS = 100
# Maximum number of Bloom filter rows (two 64-bit integers each), regardless of the key count.
MAX_FILTER_WORDS = 2**21
# The false positive rate is about 0.5% at 4 keys per word and over 50% at 32.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32
_BITS_PER_KEY = 4
_ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class KeySet:
    """The materialized distinct values of one column, including null, with size metrics."""

    key: str
    keys: DataFrame
    count: int
    fits_broadcast: bool
    listed: list[Any] | None

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> Self:
        keys, metrics = materialize_with_metrics(
            rows.select(key).distinct(),
            count=F.count("*"),
            text_bytes=F.sum(F.octet_length(F.col(key).cast("string"))),
        )
        count = metrics["count"]
        text_bytes = metrics["text_bytes"] or 0
        fits_broadcast = (
            _ROW_OVERHEAD_BYTES * count + text_bytes
            <= get_broadcast_threshold(rows.sparkSession)
        )
        key_values = (
            [row[key] for row in keys.collect()]
            if fits_broadcast and count <= MAX_LISTED_KEYS
            else None
        )
        return cls(key, keys, count, fits_broadcast, key_values)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. Expects few rows per key."""
        return self.confirmed(self.candidates(rows))

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set. Expects few rows per key.

        Only the `candidates` are shuffled. This scans `rows` twice, so pass materialized data.
        """
        if self.fits_broadcast:
            return self.ruled_out(rows)
        return self.ruled_out(rows).union(
            self._join(self.candidates(rows), "left_anti")
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all `matching` rows, possibly with false positives, without shuffling `rows`.

        Each key sets a few bits of one Bloom filter word. No rows are filtered out if the set
        would saturate the largest filter or if broadcasts are disabled for the session.
        """
        if self.listed is not None:
            return rows.filter(isin_null_safe(F.col(self.key), self.listed))
        if self.fits_broadcast:
            return self._join(rows, "left_semi")
        return self._sift(rows, "left_semi") if self._has_filter(rows) else rows

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the exact complement of `candidates`, also without shuffling `rows`."""
        if self.listed is not None:
            return rows.filter(~isin_null_safe(F.col(self.key), self.listed))
        if self.fits_broadcast:
            return self._join(rows, "left_anti")
        return (
            self._sift(rows, "left_anti") if self._has_filter(rows) else rows.limit(0)
        )

    def confirmed(self, candidates: DataFrame) -> DataFrame:
        """Remove false positives from `candidates` or from their per-key aggregates."""
        return (
            candidates if self.fits_broadcast else self._join(candidates, "left_semi")
        )

    def _has_filter(self, rows: DataFrame) -> bool:
        broadcast_enabled = get_broadcast_threshold(rows.sparkSession) >= 0
        return (
            broadcast_enabled and self.count <= MAX_FILTER_WORDS * _MOST_KEYS_PER_WORD
        )

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        num_words = min(
            MAX_FILTER_WORDS, math.ceil(max(self.count, 1) / _KEYS_PER_WORD)
        )
        word_index, mask = _bloom_word_and_mask(F.xxhash64(self.key), num_words)
        bloom_filter = self.keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        may_match = (word_index == F.col("_word")) & (
            F.bitwise_not("_bits").bitwiseAND(mask) == 0
        )
        return rows.join(F.broadcast(bloom_filter), may_match, how)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        keys = F.broadcast(self.keys) if self.fits_broadcast else self.keys
        return join_null_safe(rows, keys, [self.key], how)


def _bloom_word_and_mask(key_hash: Column, words: int) -> tuple[Column, Column]:
    """Derive the word index from a hash's high bits and the bit mask from its low 6-bit groups."""
    positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), words)
    return word_index, reduce(lambda a, b: a.bitwiseOR(b), masks)
