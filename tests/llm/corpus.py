"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.definitions import load_sql_definition
from tests.compare import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"
PYTHON_OPERATORS = ("Python", "Arrow", "Pandas", "ExistingRDD")


def generate_words(count: int, seed: object) -> list[str]:
    """Generate words that pass the quality rules as prose. Different seeds share no phrases."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and"])
        return "".join(rng.choices("aeinrst", k=7))

    return [generate_word() for _ in range(count)]


def generate_prose(count: int, seed: object) -> str:
    return " ".join(generate_words(count, seed))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_dataframe(spark, DOCUMENT_SCHEMA, enumerate(texts))


def add_placeholder_columns(docs: DataFrame, column_names: str) -> DataFrame:
    """Add a literal column for each space-separated name, using the name as its value."""
    return docs.withColumns({name: F.lit(name) for name in column_names.split()})


def read_rows(folder: Path | str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def write_documents(folder: Path, texts: list[str | None]) -> str:
    ids = pa.array(range(len(texts)), pa.int64())
    text_array = pa.array(texts, pa.string())
    pq.write_table(
        pa.table({"doc_id": ids, "text": text_array}), folder / "documents.parquet"
    )
    return str(folder)


def run_reference_sql(query_name: str, folder: Path | str) -> pa.Table:
    """Run the library's named SQL definition in DuckDB against the documents in `folder`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return pa.table(connection.sql(load_sql_definition(query_name)))
