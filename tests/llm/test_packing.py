"""Tests that length buckets are optimal and each token is packed once within the token budget."""

import itertools
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.packing import (
    Batching,
    optimal_boundaries,
    pack_documents,
    pack_lengths,
    padded_sequences,
)
from orderlake.llm.vocabulary import read_vocabulary
from tests.compare import row_multiset, make_dataframe, rows
from tests.llm import corpus
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_prose


def padded_size(histogram, boundaries):
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


def assert_valid_batches(packed_df, config):
    batches = defaultdict(list)
    for row in packed_df.collect():
        assert row.n_tokens <= row.padded_length <= config.max_length
        assert row.first_token == row.piece * config.max_length
        batches[row.batch_id, row.bucket, row.padded_length].append(row.batch_row)
    assert sorted(batch_id for batch_id, *_ in batches) == list(range(len(batches)))

    partial_batch_counts = Counter()
    for (_, bucket, padded_length), row_indices in batches.items():
        assert sorted(row_indices) == list(range(len(row_indices)))
        assert len(row_indices) * padded_length <= config.token_budget
        partial_batch_counts[bucket] += (
            len(row_indices) + 1
        ) * padded_length <= config.token_budget
    assert (
        len(partial_batch_counts) <= config.buckets
        and max(partial_batch_counts.values()) <= 1
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    histogram=st.dictionaries(
        st.integers(1, 40), st.integers(1, 99), min_size=1, max_size=9
    ),
    buckets=st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = itertools.combinations(
        shorter_lengths, min(buckets - 1, len(shorter_lengths))
    )
    min_padded_size = min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )
    boundaries = optimal_boundaries(histogram, buckets)
    assert (
        len(boundaries) <= buckets
        and padded_size(histogram, boundaries) == min_padded_size
    )


def test_packs_all_sample_tokens_with_low_padding_overhead(spark, tables):
    data_dir = str(tables / "sf0.01")
    packed_df = queries.training_batches(spark, data_dir)
    assert_valid_batches(packed_df, Batching())
    token_counts_df = queries.document_token_counts(spark, data_dir).selectExpr(
        "doc_id", "n_tokens + 1"
    )
    assert row_multiset(packed_df.groupBy("doc_id").sum("n_tokens")) == row_multiset(
        token_counts_df
    )
    [(total_tokens, total_padded_length)] = rows(
        packed_df.groupBy().sum("n_tokens", "padded_length")
    )
    assert total_padded_length < 1.08 * total_tokens


def test_packs_edge_case_lengths_and_skewed_bucket(spark):
    edge_cases = [(1, None), (2, 0), (3, -4), (None, 3), (4, 10), (4, 10), (5, 21)]
    lengths_df = make_dataframe(
        spark,
        "doc_id long, n_tokens int",
        [*edge_cases, *((n, 7) for n in range(10, 900))],
    )
    config = Batching(max_length=10, token_budget=25, buckets=3)
    packed_df = pack_lengths(
        corpus.add_placeholder_columns(lengths_df, "piece bucket position"), config
    )
    assert_valid_batches(packed_df, config)
    assert row_multiset(
        packed_df.filter("n_tokens <> 7").select("doc_id", "piece", "n_tokens")
    ) == row_multiset(
        [(1, 0, 0), (2, 0, 0), (3, 0, 0), (None, 0, 3), (4, 0, 10), (4, 0, 10)]
        + [(5, 0, 10), (5, 1, 10), (5, 2, 1)]
    )


def test_null_or_empty_text_yields_only_eos_token(spark):
    docs_df = corpus.add_placeholder_columns(
        corpus.make_documents(spark, [None, "", "two words"]), "n_tokens"
    )
    packed_df = pack_documents(docs_df, read_vocabulary())
    assert dict(rows(packed_df.select("doc_id", "n_tokens"))) == {0: 1, 1: 1, 2: 3}


def test_padded_sequences_decode_to_original_text_plus_eos(spark):
    input_rows = [
        (1, None),
        (None, "a b c d"),
        (2, "a b c d e"),
        (2, "a b c d e"),
        (2, generate_prose(30, 0)),
    ]
    docs_df = make_dataframe(spark, DOCUMENT_SCHEMA, input_rows)
    vocabulary = read_vocabulary()
    config = Batching(4, 8, 1)
    [(eos_token, eos_id)] = vocabulary.special.items()
    packed_df = pack_documents(docs_df, vocabulary, config)
    sequences_df = padded_sequences(docs_df, packed_df, vocabulary, eos_id)
    assert row_multiset(sequences_df.drop("input_ids")) == row_multiset(packed_df)

    decoded_chunks = defaultdict(dict)
    for row in sequences_df.orderBy("piece").collect():
        token_ids, padding = (
            row.input_ids[: row.n_tokens],
            row.input_ids[row.n_tokens :],
        )
        assert padding == [eos_id] * (row.padded_length - row.n_tokens)
        decoded_chunks[row.text_hash][row.piece] = b"".join(
            vocabulary.spellings[token_id] for token_id in token_ids
        )
    expected = {(text or "").encode() + eos_token for _, text in input_rows}
    assert {b"".join(chunks.values()) for chunks in decoded_chunks.values()} == expected


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="budget"):
        Batching(max_length=100, token_budget=99)
