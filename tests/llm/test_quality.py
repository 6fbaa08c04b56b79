"""Tests for quality metrics against reference SQL, and for rules on clean and low-quality texts."""

import random

from orderlake.llm import queries
from orderlake.llm.quality import Threshold, filter_by_quality, with_quality
from tests.compare import assert_same_rows, row_multiset, make_dataframe, plan_of, rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    PYTHON_OPERATORS,
    make_documents,
    generate_prose,
    generate_words,
)

CLEAN_TEXT = generate_prose(120, "clean")


def assert_metrics_match_expected(spark, data_dir):
    expected = corpus.run_reference_sql("quality_measures", data_dir)
    metrics_df = queries.document_quality(spark, data_dir)
    assert_same_rows(metrics_df.select(expected.schema.names), expected)


def test_sample_document_metrics_match_reference_sql(spark, tables):
    assert_metrics_match_expected(spark, str(tables / "sf0.01"))


def test_edge_case_metrics_match_reference_sql(spark, tmp_path):
    rng = random.Random(0)
    fragments = [*"aaAb#é😀\xa0\x85\t\x0b\r", " ", " ", "\n", "a b ", "a b\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    half_repeated = " ".join([*[f"w{n}" for n in range(25)] * 2, *map(str, range(50))])
    edge_cases = [
        None,
        "",
        "a a",
        "a a a",
        "a a a a",
        half_repeated,
        half_repeated.removesuffix(" 49"),
    ]
    long_texts = [generate_prose(200_000, "long"), "spam\n" * 100_000]
    assert_metrics_match_expected(
        spark, corpus.write_documents(tmp_path, [*texts, *edge_cases, *long_texts])
    )


def test_each_rule_flags_its_violation(spark):
    failing_text_by_rule = {
        "too_short": generate_prose(49, "short"),
        "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "odd_word_length": " ".join(
            word * 3 if len(word) > 3 else word for word in generate_words(99, 1)
        ),
        "many_symbols": " ".join(
            f"{word}##" if len(word) > 3 else word for word in generate_words(99, 2)
        ),
        "few_stop_words": " ".join(
            word for word in generate_words(200, 3) if len(word) > 3
        ),
        "repeated_lines": CLEAN_TEXT + "\nagain" * 9,
        "short_lines": "\n".join(f"the line{number}" for number in range(40)),
    }
    quality_df = with_quality(
        make_documents(
            spark,
            [CLEAN_TEXT, CLEAN_TEXT.upper(), None, *failing_text_by_rule.values()],
        )
    )
    assert rows(quality_df.select("quality.kept", "quality.broken_rules")) == [
        (True, []),
        (True, []),
        (False, ["too_short"]),
        *((False, [name]) for name in failing_text_by_rule),
    ]


def test_thresholds_and_stop_words_are_configurable(spark):
    docs_df = make_documents(spark, ["ja nee", "yes no"])
    rules = [Threshold("foreign", "n_stop_words", at_least=1)]
    assert rows(filter_by_quality(docs_df, rules, {"ja"})) == [(0, "ja nee")]
    assert filter_by_quality(docs_df, []).count() == 2


def test_filter_preserves_duplicate_rows_null_ids_and_colliding_columns(spark):
    docs_df = make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT), (2, None), (3, "")],
    )
    docs_df = corpus.add_placeholder_columns(
        docs_df, "quality row words lines windows measures document a.b"
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert row_multiset(filtered_df) == row_multiset(docs_df.filter("text <> ''"))
    assert (
        with_quality(docs_df)
        .filter("quality.kept AND `a.b` = 'a.b' AND row = 'row'")
        .count()
        == 3
    )


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(spark, tables):
    docs_df = queries.read_table(spark, str(tables / "sf0.001"), "documents")
    plan = plan_of(filter_by_quality(docs_df))
    assert plan.count("sort_array") == 1
    assert not [name for name in (*PYTHON_OPERATORS, "Exchange") if name in plan]
