"""Tests for line deduplication against reference SQL, and for its incremental state in LineRuns."""

import random
from pathlib import Path
from unittest.mock import patch

import pytest

from orderlake.llm import line_runs, queries
from orderlake.llm.line_dedup import deduplicate_batch, drop_common_lines, line_hashes
from orderlake.llm.line_runs import LineRuns
from orderlake.sources import files
from tests.compare import assert_same_rows, row_multiset, make_dataframe, plan_of, rows
from tests.llm import corpus
from tests.llm.corpus import DOCUMENT_SCHEMA

FOOTER = "Subscribe to our weekly letter"


def assert_line_digests_match_expected(spark, data_dir):
    expected = corpus.run_reference_sql("kept_line_digests", data_dir)
    assert any(expected["n_dropped"].to_pylist())
    assert_same_rows(queries.kept_line_digests(spark, data_dir), expected)


def test_sample_documents_match_reference_sql(spark, tables):
    assert_line_digests_match_expected(spark, str(tables / "sf0.01"))


def test_edge_case_texts_match_reference_sql(spark, tmp_path, at_any_size):
    rng = random.Random(0)
    padding_specs = (19, "😀"), (20, "é"), (20, "a")
    base_lines = [
        f"{number:03d}".ljust(*spec) for number in range(40) for spec in padding_specs
    ]

    def generate_line() -> str:
        base_line = rng.choice([str, str, str.upper])(rng.choice(["", *base_lines]))
        return (
            rng.choice(["", "", " \t", "\xa0"])
            + base_line
            + rng.choice(["", "\r", "\x0b\x0c"])
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(8))) for _ in range(200)
    ]
    below_threshold_texts = ["only in two of the documents\n" * 3] * 2
    long_texts = ["\n".join(f"a line with the number {n}" for n in range(30_000))] * 3
    data_dir = corpus.write_documents(
        tmp_path, [None, "\n", *texts, *below_threshold_texts, *long_texts]
    )
    assert_line_digests_match_expected(spark, data_dir)


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    footer_rows = [
        (1, f"own\n{FOOTER}"),
        *((doc_id, FOOTER) for doc_id in (1, 1, 2, 3, None)),
    ]
    duplicate_rows = [(4, "one document, though three rows")] * 3
    docs_df = make_dataframe(
        spark, DOCUMENT_SCHEMA, [*footer_rows, *duplicate_rows, (5, None)]
    )
    docs_df = corpus.add_placeholder_columns(
        docs_df, "n_dropped row lines dropped text_hash keeper"
    )
    deduped_df = drop_common_lines(docs_df, batches=3).filter(
        "row = 'row' AND text_hash = 'text_hash'"
    )
    assert row_multiset(
        deduped_df.select("doc_id", "text", "n_dropped")
    ) == row_multiset(
        [
            (1, "", 1),
            (1, "", 1),
            (1, "own", 1),
            (2, "", 1),
            (3, FOOTER, 0),
            (None, FOOTER, 0),
        ]
        + [(*row, 0) for row in [*duplicate_rows, (5, None)]]
    )


def test_compacts_runs_from_out_of_order_batches(spark, tmp_path):
    def process_batch(doc_id):
        docs_df = make_dataframe(spark, DOCUMENT_SCHEMA, [(doc_id, FOOTER)])
        store = LineRuns(spark, str(tmp_path / "our runs"), buckets=2)
        [(text,)] = rows(
            deduplicate_batch(docs_df, store, f"batch-{doc_id}").select("text")
        )
        return text, [(run.level, run.batches) for run in store.runs]

    with patch.object(line_runs, "FANOUT", 2):
        assert [process_batch(doc_id) for doc_id in (5, 4, 4, 3, 9, 7)] == [
            (FOOTER, [(0, 1)]),
            (FOOTER, [(1, 2)]),
            (FOOTER, [(1, 2)]),
            ("", [(1, 2), (0, 1)]),
            (FOOTER, [(2, 4)]),
            ("", [(2, 4), (0, 1)]),
        ]
    with pytest.raises(ValueError, match="counts up to 3"):
        LineRuns(spark, str(tmp_path / "our runs"), min_documents=2)


def test_add_skips_known_common_lines_without_extra_shuffle(spark, tmp_path):
    store = LineRuns(spark, str(tmp_path))
    plans = []
    original_write = LineRuns._write

    def spy_write(self, entries_df, **kwargs):
        plans.append(plan_of(entries_df))
        return original_write(self, entries_df, **kwargs)

    def add_batch(batch_id, docs):
        with patch.object(LineRuns, "_write", spy_write):
            store.add(
                line_hashes(make_dataframe(spark, DOCUMENT_SCHEMA, docs)), batch_id
            )

    add_batch("first", [(doc_id, FOOTER) for doc_id in (7, 8, 9)])
    add_batch("second", [(1, f"{FOOTER}\na line that is new to the runs")])
    assert spark.read.parquet(str(Path(tmp_path, store.runs[-1].name))).count() == 1
    assert "SortMergeJoin" in plans[1] and "LeftAnti" in plans[1]
    assert plans[1].count("Exchange") == plans[0].count("Exchange")


def test_batch_retry_after_partial_write_is_idempotent(spark, tmp_path):
    lines_df = line_hashes(
        make_dataframe(spark, DOCUMENT_SCHEMA, [(1, FOOTER), (2, FOOTER)])
    )
    with patch.object(files, "write_marker", side_effect=OSError), pytest.raises(
        OSError
    ):
        LineRuns(spark, str(tmp_path)).add(lines_df, "first")
    store = LineRuns(spark, str(tmp_path))
    assert store.common_lines().isEmpty() and not store.runs
    LineRuns(spark, str(tmp_path)).add(lines_df, "first")
    store.add(lines_df, "first")
    assert store.common_lines().isEmpty() and len(store.runs) == 1
