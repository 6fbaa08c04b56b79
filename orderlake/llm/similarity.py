"""The similarity criterion for near-duplicate texts, and the column functions built on it."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.alignment import within_edit_distance
from orderlake.llm.batches import map_slices, sanitize_utf8, iter_slices
from orderlake.llm.order_minhash import occurrence_hashes, shingle_hashes, signatures

# Hashing is fastest on arrays that fit in the CPU cache.
_SLICE_BYTES = 1 << 19
# Absorbs floating-point error, so that 15 * (1 - 0.8) is not rounded down to 2.
_EPSILON = 1e-6

Amount = TypeVar("Amount", float, np.ndarray, Column)


@dataclass(frozen=True)
class Similarity:
    """Defines near-duplicates as texts whose shingle sequences have edit similarity >= `threshold`.

    Edit similarity is 1 - edit distance / length of the longer sequence. A shingle is
    `shingle_words` consecutive lowercased words. Texts form a candidate pair if they share one of
    their `signatures`, each built from `picks` shingles. With the defaults, the false negative rate
    for long texts is about 2 in 10,000 at the threshold, and under 1 in 100 million at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    signatures: int = 24
    picks: int = 3

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.signatures, self.picks) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all counts must be positive."
            )

    def allowed_edits(self, length: Amount) -> Amount:
        """Return the maximum edit distance (unfloored) if the longer text has `length` shingles."""
        return length * (1 - self.threshold) + _EPSILON

    def lengths_allow(self, left: Column, right: Column) -> Column:
        """Check whether two lengths are close enough for the texts to be near-duplicates."""
        return F.abs(left - right) <= self.allowed_edits(F.greatest(left, right))

    def sketch(self, text: Column) -> Column:
        """Compute a text's `length` in shingles, their 128-bit `digest`, and its `signatures`."""

        def build_sketches(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
            ]
            hashes = occurrence_hashes(shingles, offsets)
            minhashes = _to_list_array(
                signatures(hashes, offsets, self.signatures, self.picks)
            )
            columns = [pa.array(np.diff(offsets)), pa.array(digests), minhashes]
            return pa.StructArray.from_arrays(
                columns, ["length", "digest", "signatures"]
            )

        return self._of_shingles(
            text, build_sketches, "length long, digest binary, signatures array<long>"
        )

    def labelled_shingles(self, text: Column) -> Column:
        """Return the hashes of all occurrence-labelled shingles in a text."""

        def compute_hashes(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
            hashes = occurrence_hashes(shingles, offsets).view(np.int64)
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), hashes)

        return self._of_shingles(text, compute_hashes, "array<long>")

    def holds_between(self, text_pair: Column) -> Column:
        """Check by full alignment if the two `sanitize_utf8` texts in an array are near-duplicates."""

        def verify_pairs(pairs: pa.Array) -> pa.Array:
            shingles, offsets = shingle_hashes(
                pairs.flatten().to_pylist(), self.shingle_words
            )
            sequences = np.split(shingles, offsets[1:-1])
            return pa.array(
                map(self.aligns, sequences[::2], sequences[1::2]), pa.bool_()
            )

        return map_slices(text_pair, lambda: verify_pairs, "boolean")

    def aligns(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two sequences of shingle hashes are within the allowed edit distance."""
        return within_edit_distance(
            left, right, int(self.allowed_edits(max(len(left), len(right))))
        )

    def _of_shingles(
        self,
        text: Column,
        compute: Callable[[np.ndarray, np.ndarray], pa.Array],
        return_type: str,
    ) -> Column:
        def process_batch(texts: pa.Array) -> pa.Array:
            chunks = (chunk.to_pylist() for chunk in iter_slices(texts, _SLICE_BYTES))
            shingled = (shingle_hashes(chunk, self.shingle_words) for chunk in chunks)
            return pa.concat_arrays([compute(*chunk) for chunk in shingled])

        return map_slices(sanitize_utf8(text), lambda: process_batch, return_type)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
