"""Order MinHash sketches of texts, computed over word shingles.

Each shingle is labelled with its number of previous occurrences in the text. For each hash
function, the signature consists of the few labelled shingles with the lowest hashes, in text order.
Two texts therefore share a signature only if they share content in the same order, which ties the
collision probability to their edit similarity. (Marçais, DeBlasio, Pandey and Kingsford,
"Locality-sensitive hashing for the edit distance", 2019.)

A batch of texts is represented as a flat array of 64-bit hashes plus each text's start offset.
"""

from collections.abc import Iterable

import numpy as np
import xxhash

from orderlake.llm.batches import lengths_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SELECTED_SENTINEL = np.iinfo(np.uint64).max


def shingle_hashes(texts: Iterable[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ordered shingle hashes and offsets of one or more texts.

    Case and whitespace differences are ignored. A text with fewer than `words` words, including
    an empty one, produces a single shingle.
    """
    token_hashes = []
    for text in texts:
        tokens = text.lower().encode().split()
        tokens += [b""] * (words - len(tokens))
        token_hashes.append(
            np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
        )
    token_counts = np.fromiter(map(len, token_hashes), np.int64, len(token_hashes))
    flat_hashes = np.concatenate(token_hashes)

    rolling_hashes = flat_hashes.copy()
    for shift in range(1, words):
        rolling_hashes[:-shift] = (
            rolling_hashes[:-shift] * _HASH_MULTIPLIER + flat_hashes[shift:]
        )
    is_full_shingle = np.ones(len(flat_hashes), bool)
    is_full_shingle[np.cumsum(token_counts)[:, None] - np.arange(1, words)] = False
    return _mix64(rolling_hashes[is_full_shingle]), lengths_to_offsets(
        token_counts - (words - 1)
    )


def occurrence_hashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its number of previous occurrences in the same text."""
    text_indices = np.arange(len(offsets) - 1, dtype=np.uint64).repeat(np.diff(offsets))
    keys = shingles + text_indices * _HASH_MULTIPLIER
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys), dtype=np.uint64)
    keys = keys[order]
    run_starts = np.maximum.accumulate(
        positions * np.append(True, keys[1:] != keys[:-1])
    )
    occurrences = np.empty_like(positions)
    occurrences[order] = positions - run_starts
    return _mix64(shingles + occurrences * _HASH_MULTIPLIER)


def signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_signatures: int, k: int
) -> np.ndarray:
    """Compute `num_signatures` signatures per text.

    Each one combines the `k` lowest-hashing shingles (or all, if there are fewer) in text order.
    """
    positions = np.arange(len(hashes), dtype=np.uint64)
    result = np.empty((len(offsets) - 1, num_signatures), np.uint64)
    for i, seed in enumerate(
        _mix64(np.arange(1, num_signatures + 1, dtype=np.uint64) * _HASH_MULTIPLIER)
    ):
        # Pack each shingle's position into the low bits of its rank, so min also gives the argmin.
        ranks = hashes * (seed | 1)
        ranks &= ~_POSITION_MASK
        ranks |= positions
        selected = []
        for _ in range(k):
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            min_positions = (min_ranks & _POSITION_MASK).astype(np.int64)
            selected.append(
                np.where(min_ranks == _SELECTED_SENTINEL, offsets[:-1], min_positions)
            )
            ranks[selected[-1]] = _SELECTED_SENTINEL

        signature = np.full(len(result), seed)
        for position in np.sort(selected, axis=0):
            signature = signature * _HASH_MULTIPLIER + hashes[position]
        result[:, i] = signature
    return result.view(np.int64)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
