"""Tests for the corpus CLI, chaining each command's output into the next. Pages are synthetic."""

import pytest

from orderlake.llm.cli import main
from tests.compare import row_multiset, make_dataframe, rows
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_prose
from tests.settings import session_settings

FOOTER = "Subscribe to our weekly letter"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a CLI command under tmp_path and returns its output path."""

    def run_command(command: str, source: str, target: str, *options: object) -> str:
        with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            main([command, *map(str, (tmp_path / source, tmp_path / target, *options))])
        return str(tmp_path / target)

    return run_command


def test_commands_convert_pages_to_packed_batches(spark, tmp_path, run):
    base_text = generate_prose(200, "story")
    read_parquet = spark.read.parquet
    articles = ["Too short.", base_text, f"{base_text} with an afterword"]
    articles += [f"{generate_prose(80, seed)}<p>{FOOTER}" for seed in range(3)]
    pages = [
        (n, f"<nav>Home</nav><article><p>{text}") for n, text in enumerate(articles)
    ]
    make_dataframe(spark, "page_id long, html string", pages, 1).write.parquet(
        str(tmp_path / "pages")
    )

    run("extract", "pages", "texts")
    run("keep-good", "texts", "good")
    line_deduped_df = read_parquet(run("cut-lines", "good", "cut"))
    assert row_multiset(line_deduped_df.select("doc_id", "n_dropped")) == row_multiset(
        [(1, 0), (2, 0), (3, 1), (4, 1), (5, 0)]
    )
    run("dedup", "cut", "distinct")
    token_counts = dict(rows(read_parquet(run("count-tokens", "distinct", "counts"))))
    assert token_counts.keys() == {1, 3, 4, 5}
    packed_df = read_parquet(run("pack", "distinct", "packed", "--max-length", 64))
    assert packed_df.filter("padded_length > 64").isEmpty()
    expected = {doc_id: count + 1 for doc_id, count in token_counts.items()}
    assert dict(rows(packed_df.groupBy("doc_id").sum("n_tokens"))) == expected


def test_token_round_trip_sharding_and_custom_license_scan(spark, tmp_path, run):
    docs = [(doc_id, generate_prose(60, doc_id)) for doc_id in range(12)]
    read_parquet = spark.read.parquet
    make_dataframe(spark, DOCUMENT_SCHEMA, docs, 1).write.parquet(
        str(tmp_path / "docs")
    )
    run("encode", "docs", "ids")
    assert row_multiset(read_parquet(run("decode", "ids", "decoded"))) == row_multiset(
        docs
    )

    shards_df = read_parquet(
        run("shard", "docs", "shards", "--shards", 3, "--maps", tmp_path / "maps")
    )
    assert row_multiset(shards_df.select("doc_id", "text")) == row_multiset(docs)
    assert row_multiset(shards_df.select("shard")) == row_multiset(zip([0, 1, 2] * 4))

    (licenses_dir := tmp_path / "known").mkdir()
    (licenses_dir / "House-1.0.txt").write_text(docs[7][1].upper())
    matched_df = read_parquet(
        run("licenses", "docs", "licenses", "--known", licenses_dir)
    ).dropna(subset="license")
    assert rows(matched_df.select("doc_id", "license")) == [(7, "House-1.0")]


def test_line_dedup_uses_counts_from_previous_batches(spark, tmp_path, run):
    for batch_id, doc_ids in (("first", (9, 8)), ("second", (1,))):
        docs_df = make_dataframe(
            spark,
            DOCUMENT_SCHEMA,
            [(doc_id, f"News\n{FOOTER}") for doc_id in doc_ids],
            1,
        )
        docs_df.write.parquet(str(tmp_path / batch_id))
        output_path = run(
            "cut-lines",
            batch_id,
            f"{batch_id}-cut",
            "--batch",
            tmp_path / "runs",
            batch_id,
        )
    assert rows(spark.read.parquet(output_path).select("doc_id", "text")) == [
        (1, "News")
    ]


def test_search_loads_saved_index(spark, tmp_path, run):
    tables = {
        "vectors": [(n, [float(n), 1.0]) for n in range(40)],
        "queries": [(99, [1.0, 0.0])],
    }
    for name, vectors in tables.items():
        vectors_df = make_dataframe(
            spark, "vec_id long, embedding array<double>", vectors, 1
        )
        vectors_df.write.parquet(str(tmp_path / name))
    index_path = run("index", "vectors", "index")
    hits_df = spark.read.parquet(
        run("search", "queries", "hits", "--index", index_path, "-k", 2)
    )
    assert row_multiset(hits_df.drop("sample_recall")) == row_multiset(
        [(99, 1, 39, 39.0), (99, 2, 38, 38.0)]
    )
    with pytest.raises(FileNotFoundError, match="no complete index"):
        run("search", "queries", "more hits", "--index", tmp_path / "vectors")


def test_fails_fast_when_output_exists(tmp_path, run, capsys):
    (tmp_path / "taken").mkdir()
    with pytest.raises(SystemExit):
        run("shard", "missing", "taken", "--shards", 2, "--maps", tmp_path / "maps")
    assert "exists already" in capsys.readouterr().err
    assert not (tmp_path / "maps").exists()
