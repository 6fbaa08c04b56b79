"""Edit distance threshold checks for hash sequences, using banded alignment."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_FIRST_SLACK = 12
_CELLS_AT_ONCE = 1 << 22


def within_edit_distance(
    sequence: np.ndarray, other: np.ndarray, max_edits: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most `max_edits`.

    Most near-duplicates align in a narrow band. The band is widened until an alignment is found
    or it covers every alignment within `max_edits`, so the result is exact.
    """
    shorter, longer = sorted((sequence, other), key=len)
    max_margin = (max_edits - (len(longer) - len(shorter))) // 2
    if max_margin < 0:
        return False
    margin = min(_FIRST_SLACK, max_margin)
    while not _aligns_in_band(longer, shorter, margin, max_edits):
        if (
            margin == max_margin
            or len(longer) - _count_shared_elements(longer, shorter) > max_edits
        ):
            return False
        margin = min(8 * margin, max_margin)
    return True


def _count_shared_elements(sequence: np.ndarray, other: np.ndarray) -> int:
    """Return the multiset intersection size, an upper bound on the matches in any alignment."""
    (values, counts), (other_values, other_counts) = map(
        np.unique_counts, (sequence, other)
    )
    _, indices, other_indices = np.intersect1d(
        values, other_values, assume_unique=True, return_indices=True
    )
    return int(np.minimum(counts[indices], other_counts[other_indices]).sum())


def _aligns_in_band(
    longer: np.ndarray, shorter: np.ndarray, margin: int, max_edits: int
) -> bool:
    """Check for an alignment with at most `max_edits` edits within a diagonal band.

    The band extends `margin` diagonals beyond those through the matrix's start and end corners.
    Each column is stored as two bit vectors, marking the positive and negative vertical deltas.
    The band shifts down one row per column. (Hyyrö, "A bit-vector algorithm for computing
    Levenshtein and Damerau edit distances", 2003.)
    """
    distance = len(longer) - len(shorter)
    width = distance + 2 * margin + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (margin + distance)
    vertical_neg = (1 << margin) - 1
    vertical_pos = band_mask ^ vertical_neg
    for matches in _match_masks(longer, shorter, margin, width):
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & last_diagonal:
            distance += 1
            if distance > max_edits:
                return False
        horizontal_pos = vertical_neg | (band_mask ^ (diagonal_zero | vertical_pos))
        shifted = diagonal_zero >> 1
        vertical_neg = shifted & horizontal_pos
        vertical_pos = (diagonal_zero & vertical_pos) | (
            band_mask ^ (shifted | horizontal_pos)
        )
    return True


def _match_masks(
    longer: np.ndarray, shorter: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """For each element of `shorter`, yield a bitmask of its matches in `longer` within the band."""
    if not len(shorter):
        return
    padded, is_valid = np.zeros((2, len(longer) + 2 * margin), longer.dtype)
    padded[margin : margin + len(longer)], is_valid[margin : margin + len(longer)] = (
        longer,
        1,
    )
    windows, valid_mask = (
        sliding_window_view(arr, width) for arr in (padded, is_valid.astype(bool))
    )
    chunk_size = max(1, _CELLS_AT_ONCE // width)
    for start in range(0, len(shorter), chunk_size):
        chunk = slice(start, start + chunk_size)
        matches = (windows[chunk] == shorter[chunk, None]) & valid_mask[chunk]
        packed = np.packbits(matches, axis=1, bitorder="little")
        for mask in packed.view(f"V{packed.shape[1]}").ravel().tolist():
            yield int.from_bytes(mask, "little")
