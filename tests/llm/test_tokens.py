"""Tests for token encoding, decoding and counting, with `tokenizers` as the reference."""

import hashlib
import itertools
import json
import os
import random
import string
import struct
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import bpe, queries, token_counts
from orderlake.llm.batches import iter_slices
from orderlake.llm.pretokens import get_splitter
from orderlake.llm.token_counts import TokenCounter, token_count
from orderlake.llm.vocabulary import DEFAULT_FILE, read_vocabulary
from tests.compare import row_multiset, make_dataframe, plan_of, rows
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    read_rows,
    add_placeholder_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's",
    "it's",
    "a<|endoftext|> b",
    "漢字 😀\0",
    generate_prose(150_000, "long"),
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def get_reference_token_ids(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def assert_kernels_match_reference(vocabulary, tokenizer, texts):
    splitter = get_splitter(vocabulary.special)
    expected = get_reference_token_ids(tokenizer, texts)
    batch = pa.array(["sliced off", *texts]).slice(1)
    ids = bpe.Encoder(vocabulary, splitter).encode(batch)
    assert ids.to_pylist() == expected
    assert bpe.Decoder(vocabulary).decode(ids).to_pylist() == texts
    assert TokenCounter(vocabulary, splitter).count(batch).to_pylist() == list(
        map(len, expected)
    )


def test_pretokenization_matches_reference(vocabulary, library):
    rng = random.Random(0)
    fragments = [
        *"'stmdS1٣!é😀漢 \n\t\xa0\N{IDEOGRAPHIC SPACE}\x85\x1c\0",
        "re",
        "ve",
        "ll",
        "  ",
    ]
    fragments += ["<|", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(20_000)
    ]
    assert_kernels_match_reference(
        vocabulary, library, [*texts, "<|end", "oftext|>", "it'", "s"]
    )


def test_unicode_character_classes_match_reference(vocabulary, library):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x33500, 5), 0x10FFFF]
    assert_kernels_match_reference(
        vocabulary,
        library,
        [f"a{chr(code_point)}1 {chr(code_point)}!" for code_point in code_points],
    )


def test_long_pretokens_and_repeated_bytes_match_reference(vocabulary, library):
    letters = "".join(random.Random(1).choices("abcdefgh", k=20_000))
    runs = [byte * length for byte in "a0=- \n" for length in (2, 3, 5, 7, 65, 3_001)]
    assert_kernels_match_reference(vocabulary, library, [letters, *runs])


def test_long_pretoken_is_counted_in_bounded_iterations(vocabulary, library):
    letters = "".join(random.Random(2).choices(string.ascii_lowercase, k=20_000))
    counter = TokenCounter(vocabulary, get_splitter(vocabulary.special))
    original_fn = token_counts._without_overlaps
    with patch.object(token_counts, "_without_overlaps", wraps=original_fn) as spy:
        counts = counter.count(pa.array([letters])).to_pylist()
    assert counts == [len(get_reference_token_ids(library, [letters])[0])]
    assert spy.call_count < 200


@pytest.mark.parametrize("seed", range(6))
def test_random_merge_order_matches_reference(tokenizer_file, tmp_path, seed):
    """Random merges over a two-letter alphabet cover overlapping merges and unreachable tokens."""
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 30:
        left, right = rng.choices(tokens, k=2)
        if len(left + right) <= 6 and left + right not in tokens:
            merges.append([left, right])
            tokens.append(left + right)
    config = json.loads(tokenizer_file.read_text(encoding="utf-8")) | {
        "added_tokens": []
    }
    alphabet = [token for token in config["model"]["vocab"] if len(token) == 1]
    token_to_id = {
        token: token_id for token_id, token in enumerate([*tokens[:1:-1], *alphabet])
    }
    config["model"] |= {"vocab": token_to_id, "merges": merges}
    (path := tmp_path / "small.json").write_text(json.dumps(config))

    texts = ["".join(letters) for letters in itertools.product("ab", repeat=11)]
    assert_kernels_match_reference(
        read_vocabulary(str(path)), Tokenizer.from_file(str(path)), texts
    )


def test_rejects_unsupported_tokenizer_type(tokenizer_file):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        read_vocabulary(str(tokenizer_file.with_name("word_bpe_49k.json")))


def test_encodes_counts_and_decodes_edge_case_rows(spark, vocabulary, library):
    docs_df = add_placeholder_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "ids n_tokens decoded"
    )
    encoded_df = docs_df.withColumn("ids", bpe.encode(F.col("text"), vocabulary))
    counted_df = encoded_df.withColumn(
        "n_tokens", token_count(F.col("text"), vocabulary)
    )
    result_df = counted_df.select(
        "ids", "n_tokens", bpe.decode(F.col("ids"), vocabulary)
    )
    expected = zip(get_reference_token_ids(library, EDGE_CASE_TEXTS), EDGE_CASE_TEXTS)
    assert rows(result_df) == [(ids, len(ids), text or "") for ids, text in expected]


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    decoded = bpe.round_trip(F.col("text"), vocabulary)["decoded"]
    assert rows(invalid_utf8_df.select(decoded)) == [("a\N{REPLACEMENT CHARACTER}b",)]


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(2)
    id_sequences = [
        [rng.randrange(rng.choice([256, 60_000])) for _ in range(9)] for _ in range(300)
    ]
    df = make_dataframe(
        spark,
        "ids array<int>",
        [(ids,) for ids in [None, [], [None, -1, 64], *id_sequences]],
    )
    expected = [
        "",
        "",
        "a",
        *library.decode_batch(id_sequences, skip_special_tokens=False),
    ]
    assert rows(df.select(bpe.decode(F.col("ids"), vocabulary))) == list(zip(expected))


def test_token_queries_match_reference_in_single_pass(spark, tables, library):
    data_dir = str(tables / "sf0.001")
    doc_ids, texts = zip(*read_rows(data_dir, "documents", "doc_id", "text"))
    reference_rows = list(
        zip(
            doc_ids,
            (text.encode() for text in texts),
            get_reference_token_ids(library, texts),
        )
    )

    def sha256_hex(content: bytes) -> str:
        return hashlib.sha256(content).hexdigest()

    digests_df = queries.token_digests(spark, data_dir)
    counts_df = queries.document_token_counts(spark, data_dir)
    assert row_multiset(digests_df) == row_multiset(
        (
            doc_id,
            len(ids),
            sha256_hex(struct.pack(f"<{len(ids)}I", *ids)),
            sha256_hex(text),
        )
        for doc_id, text, ids in reference_rows
    )
    assert row_multiset(counts_df) == row_multiset(
        (doc_id, len(text), len(ids), len(ids) > 1024)
        for doc_id, text, ids in reference_rows
    )
    for plan in map(plan_of, (digests_df, counts_df)):
        assert plan.count("apply(") == 1 and "Exchange" not in plan


def test_slices_respect_byte_limit_and_preserve_all_rows():
    texts = pa.array(["x" * size for size in (10, 5_000, 0, 300, 300, 300, 300)])
    chunks = list(iter_slices(texts, most_bytes=1_000))
    assert pa.concat_arrays(chunks) == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= 1_000 for chunk in chunks)
