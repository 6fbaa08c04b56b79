r"""Split texts into pre-tokens, the units within which byte-level BPE applies merges.

This is a vectorized, batch-level implementation of the standard pre-tokenization regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Collection
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from orderlake.llm.batches import from_byte_buffers, to_byte_buffers

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokens(NamedTuple):
    """Pre-tokens as indices into `distinct`. Text i is `sequence[offsets[i]:offsets[i + 1]]`."""

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray


def get_splitter(special: Collection[bytes]) -> "Splitter":
    """Return a splitter that treats each `special` token as a single pre-token."""
    return Splitter(special, _character_classes())


class Splitter:
    """Pre-tokenizes batches of texts using a character class lookup table."""

    def __init__(self, special: Collection[bytes], classes: np.ndarray) -> None:
        self._classes = classes
        longest_first = sorted(special, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first))) if special else None
        )

    def split(self, texts: pa.Array) -> PreTokens:
        data, offsets = to_byte_buffers(texts)
        raw = data.tobytes()
        character_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        special_spans = np.searchsorted(
            character_offsets, self._special_spans(raw, offsets)
        )

        is_boundary = np.zeros(len(character_offsets), bool)
        is_boundary[np.searchsorted(character_offsets, offsets)] = True
        is_boundary[special_spans] = True
        split_mask = self._cuts(_code_points(raw.decode()), is_boundary)
        for start, end in special_spans:
            split_mask[start + 1 : end] = False

        split_offsets = character_offsets[split_mask]
        pretokens = from_byte_buffers(data, split_offsets).dictionary_encode()
        text_offsets = np.searchsorted(split_offsets, offsets)
        return PreTokens(
            pretokens.dictionary, pretokens.indices.to_numpy(), text_offsets
        )

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        if self._special is None:
            return []
        text_spans = pairwise(offsets.tolist())
        return [
            match.span()
            for span in text_spans
            for match in self._special.finditer(raw, *span)
        ]

    def _cuts(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Flag splits before each character and at the end. No rule looks across a boundary."""
        classes = self._classes[code_points]
        is_space = classes == _SPACE
        split_mask = is_boundary.copy()
        split_mask[1:-1] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        # Split off the last character of a whitespace run when non-whitespace follows.
        split_mask[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]

        apostrophes = np.flatnonzero((code_points == ord("'")) & split_mask[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            split_mask[matches + 1] = False
            split_mask[matches + 1 + len(suffix)] = True
        return split_mask


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version that `tokenizers` was built with."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_characters = code_points.tobytes().decode("utf-32-le", "ignore")
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for class_id, complement in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(complement), "").normalize_str(
            all_characters
        )
        classes[_code_points(members)] = class_id
    return classes
