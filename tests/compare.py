"""Helpers to build test tables and compare Spark results with Python, DuckDB or Spark results."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.dataset import TABLES


def make_arrow_table(schema: StructType, values: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession,
    schema: StructType | str,
    values: Iterable[tuple],
    partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame from `values` that is evaluated in Spark tasks, like a file-backed one."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, values), schema).coalesce(
        partitions
    )


def rows(table: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, preserving order. Timestamps are timezone-aware."""
    return _to_tuples(table.toArrow())


def row_multiset(table: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(rows(table) if isinstance(table, DataFrame) else map(tuple, table))


def get_data_file_mtimes(folder: str) -> dict[str, int]:
    """Map the relative path of each data file under `folder` to its modification time."""
    data_files = Path(folder).rglob("part-*")
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns for path in data_files
    }


def plan_of(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def get_executed_plans(spark: SparkSession, job_description: str) -> list[str]:
    """Return the physical plans of recent SQL executions with the given job description."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    history = spark._jsparkSession.sharedState().statusStore().executionsList()
    executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(history)
    return [
        e.physicalPlanDescription()
        for e in executions
        if e.description() == job_description
    ]


def run_sql(statement: str, folder: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables of a dataset."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert equal column names, types and rows, with a float tolerance for summation order."""
    actual_table = _normalize_to_arrow(actual)
    expected_table = _normalize_to_arrow(expected)
    assert actual_table.schema == expected_table.schema
    actual_rows = _to_tuples(actual_table)
    expected_rows = _to_tuples(expected_table)
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)]
    return exact_values, rounded_floats


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected
