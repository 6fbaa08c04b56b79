"""Tests for the corpus pipeline stages, and for every query on empty tables."""

import inspect
import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlake.checkpoints import materialize_parquet
from orderlake.llm import queries
from orderlake.llm.vocabulary import DEFAULT_FILE
from tests.compare import row_multiset, make_dataframe, rows
from tests.llm import corpus
from tests.llm.brute_force import classes_by_brute_force
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_prose

FOOTER = "Subscribe to our weekly letter"


def test_each_stage_processes_previous_stage_output(spark):
    base_text = generate_prose(300, "story")
    long_text = generate_prose(60_000, "long")
    input_rows = [
        (1, None),
        (2, ""),
        (3, base_text),
        (3, base_text),
        (4, f"{base_text} with an afterword"),
        *((doc_id, f"{generate_prose(80, doc_id)}\n{FOOTER}") for doc_id in (5, 6, 7)),
        (8, f"too short\n{FOOTER}"),
        (9, long_text),
        (None, generate_prose(80, "anonymous")),
    ]
    docs_df = make_dataframe(spark, DOCUMENT_SCHEMA, input_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df = corpus.add_placeholder_columns(
        docs_df, "quality n_dropped n_lines document row n_tokens"
    )
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_parquet(stage(spark, results[-1], "unused")))
    _, filtered_df, line_deduped_df, deduped_df, packed_df = results

    assert (
        filtered_df.dtypes
        == line_deduped_df.dtypes
        == deduped_df.dtypes
        == docs_df.dtypes
    )
    assert row_multiset(filtered_df.select("doc_id")) == row_multiset(
        zip([3, 3, 4, 5, 6, 7, 9, None])
    )
    assert row_multiset(line_deduped_df.select("doc_id")) == row_multiset(
        filtered_df.select("doc_id")
    )
    assert rows(
        line_deduped_df.filter(F.col("text").contains(FOOTER)).select("doc_id")
    ) == [(7,)]
    assert line_deduped_df.filter(
        "n_chars <> length(text) OR n_dropped <> 'n_dropped'"
    ).isEmpty()
    assert row_multiset(deduped_df.select("doc_id")) == row_multiset(
        zip([3, 5, 6, 7, 9, None])
    )
    assert row_multiset(packed_df.filter("piece = 0").select("doc_id")) == row_multiset(
        deduped_df.select("doc_id")
    )


def test_pipeline_matches_brute_force_on_quality_filtered_documents(spark, tables):
    data_dir = str(tables / "sf0.001")
    passes_quality = dict(
        rows(queries.document_quality(spark, data_dir).select("doc_id", "kept"))
    )
    docs = [
        row
        for row in corpus.read_rows(data_dir, "documents", "doc_id", "text")
        if passes_quality[row[0]]
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in text.split("\n"):
            doc_ids_by_line[line].add(doc_id)

    def should_keep_line(doc_id: int, line: str) -> bool:
        return (
            len(line) < 20
            or len(doc_ids_by_line[line]) < 3
            or doc_id == max(doc_ids_by_line[line])
        )

    cleaned_texts = {
        n: "\n".join(line for line in text.split("\n") if should_keep_line(n, line))
        for n, text in docs
    }
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}"
    )
    expected = {
        doc_id: len(reference_tokenizer.encode(cleaned_texts[doc_id])) + 1
        for doc_id in classes_by_brute_force(list(cleaned_texts.items())).values()
    }
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert dict(rows(packed_df.groupBy("doc_id").sum("n_tokens"))) == expected


def test_empty_tables_produce_empty_results(spark, tables, tmp_path):
    for name in ("documents.parquet", "embeddings.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(tables / "sf0.001" / name).empty_table(), tmp_path / name
        )
    functions = [func for _, func in inspect.getmembers(queries, inspect.isfunction)]
    query_functions = [
        func for func in functions if func.__module__ == queries.__name__
    ]
    query_functions.remove(queries.read_table)
    with ThreadPoolExecutor(4) as pool:
        entry_points = [*query_functions, corpus_pipeline.run]
        results = pool.map(
            lambda query: rows(query(spark, str(tmp_path))), entry_points
        )
        assert list(results) == [[]] * 11
