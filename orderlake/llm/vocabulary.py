"""Load a byte-level BPE vocabulary from a `tokenizers` JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np

DEFAULT_FILE = "byte_bpe_50k.json"
BYTE_SYMBOLS = 256


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A BPE vocabulary indexed by both the file's token IDs and internal symbol IDs.

    Symbols 0 to 255 are raw bytes and symbol 256 + r is the result of the merge with rank r, so
    symbol order matches merge rank order.

    Attributes:
        merges: The pair of symbols combined by each merge.
        ids: The token ID of each symbol.
        spellings: The byte sequence of each token ID.
        special: The IDs of special tokens, which are never split or merged.
    """

    merges: np.ndarray
    ids: np.ndarray
    spellings: list[bytes]
    special: dict[bytes, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file, defaulting to `DEFAULT_FILE` in `$TOKENIZER_DIR`.

    Executors do not need access to the file. Raises ValueError for unsupported tokenizers.
    """
    file_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    tokenizer = json.loads(file_path.read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(tokenizer):
        raise ValueError(f"{file_path} is not a plain byte-level BPE tokenizer.")

    alphabet = _byte_level_alphabet()
    symbols, merges = dict(alphabet), []
    for merge in tokenizer["model"]["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in symbols or right not in symbols or left + right in symbols:
            raise ValueError(
                f"In {file_path}, {merge!r} does not make a new token of earlier ones."
            )
        merges.append((symbols[left], symbols[right]))
        symbols[left + right] = len(symbols)

    token_to_id = tokenizer["model"]["vocab"]
    special_tokens = {
        token["content"].encode(): token["id"] for token in tokenizer["added_tokens"]
    }
    id_to_bytes = {
        token_id: token_bytes for token_bytes, token_id in special_tokens.items()
    }
    for token, token_id in token_to_id.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = bytes(map(alphabet.__getitem__, token))
    return Vocabulary(
        merges=np.array(merges, np.int32).reshape(-1, 2),
        ids=np.array([token_to_id[token] for token in symbols], np.int32),
        spellings=[
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        special=special_tokens,
    )


def _byte_level_alphabet() -> dict[str, int]:
    """Map characters to bytes. Non-printable bytes use consecutive code points from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    placeholders = iter(range(0x100, 0x200))
    return {
        chr(byte if byte in printable else next(placeholders)): byte
        for byte in range(BYTE_SYMBOLS)
    }


def _is_plain_byte_bpe(tokenizer: dict[str, Any]) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer.get("normalizer")
        and not any(map(model.get, model_options))
        and not any(
            token[name] for token in tokenizer["added_tokens"] for name in token_options
        )
    )
