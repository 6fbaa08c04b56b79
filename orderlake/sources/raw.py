"""Read raw inputs by location.

A location is `table:NAME` for a catalog table, a path ending in `.parquet` for Parquet, or any
other path or glob for the input's source text files.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.functions.times import landing_time
from orderlake.operators.conform import conform, cast_orders
from orderlake.operators.extras import (
    EMPTY_EXTRAS_SCHEMA,
    get_passthrough_columns,
    pack_extras,
)
from orderlake.operators.skew import sample_for_skew, estimate_row_count_from_splits
from orderlake.sources import files
from orderlake.sources.csv_exports import CSV_DIALECT, read_csv_export
from orderlake.sources.csv_lines import parse_csv_orders
from orderlake.sources.json_lines import parse_json_orders
from orderlake.sources.lines import (
    select_lines_with_file_name,
    add_malformed_record_columns,
)
from orderlake.sources.tables import empty_dataframe

TABLE_PREFIX = "table:"
PARQUET_SUFFIX = ".parquet"
# Multiline CSV files are not splittable, so cap the number of rows per file.
ROWS_PER_CSV_FILE = 1_000_000


@dataclass(frozen=True)
class OrderFeed:
    """A raw order input and the parser that extracts its order columns."""

    stored: DataFrame
    parse: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def orders(self, extras: StructType = EMPTY_EXTRAS_SCHEMA) -> DataFrame:
        """Return all typed orders, with packed `extras` and any malformed record columns."""
        parsed = pack_extras(self.parse(self.stored), extras)
        return cast_orders(parsed, keep=get_passthrough_columns(parsed))

    def id_sample(self) -> DataFrame:
        """Sample the order ids using `skew.sample_for_skew`."""
        return cast_orders(self.parse(sample_for_skew(self.stored))).select("order_id")

    def rough_count(self) -> int:
        """Estimate the row count from Parquet metadata or, for text files, from a few splits."""
        if any(map(is_text_folder, self.stored.inputFiles())):
            return estimate_row_count_from_splits(self.id_sample(), "order_id")
        return self.stored.count()


def csv_line_feed(spark: SparkSession, location: str) -> OrderFeed:
    """Create a feed from CSV files or a table of CSV lines. Headers may be missing or repeated."""
    lines = read_lines(spark, location)
    return OrderFeed(
        lines, lambda rows: add_malformed_record_columns(parse_csv_orders(rows))
    )


def increment_feed(spark: SparkSession, location: str) -> OrderFeed:
    """Create a feed of increments from a JSON Lines folder or a table of lines or records."""
    if is_text_folder(location):
        return OrderFeed(read_increment_lines(spark, location), landed_records)
    return OrderFeed(
        _read_table(spark, location, "order_id", "line_text"), landed_records
    )


def landed_records(increments: DataFrame) -> DataFrame:
    """Conform batch or streaming increment lines or records to `schemas.LANDED_INCREMENT`.

    If the `landed_at` column is missing, it is derived from the file name. Malformed lines have
    null order columns and keep their file name and text in `schemas.MALFORMED_RECORD`.
    """
    is_parsed = "order_id" in increments.columns
    records = (
        increments if is_parsed else parse_json_orders(increments, schemas.INCREMENT)
    )
    if "landed_at" not in records.columns and "file_name" in records.columns:
        records = records.withColumn("landed_at", landing_time(F.col("file_name")))
    records = add_malformed_record_columns(records)
    return conform(
        records, schemas.LANDED_INCREMENT, keep=get_passthrough_columns(records)
    )


def read_increments(spark: SparkSession, location: str) -> DataFrame:
    """Read increments as typed orders, with `landed_at` and any malformed record columns."""
    records = landed_records(increment_feed(spark, location).stored)
    return cast_orders(records, keep=["landed_at", *get_passthrough_columns(records)])


def read_batch(spark: SparkSession, location: str) -> DataFrame:
    """Like `read_increments`, but read one specific batch and raise if it does not exist."""
    if is_text_folder(location) and files.is_missing(spark, location):
        raise FileNotFoundError(f"There is no batch at {location}.")
    return read_increments(spark, location)


def read_export(
    spark: SparkSession, location: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read all columns of an order, customer or product export without casting.

    See `read_csv_export` for `multiline` and malformed record handling.
    """
    if is_text_folder(location):
        return read_csv_export(spark, location, schema.names, multiline)
    return _read_table(spark, location, schema.names[0])


def read_raw(
    spark: SparkSession, location: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read an export and conform it to `schema`. Invalid values become null; rows are kept."""
    return conform(read_export(spark, location, schema, multiline), schema)


def write_raw(rows: DataFrame, folder: str) -> None:
    """Overwrite a raw folder with CSV files that round-trip through `read_raw`."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = rows.write.options(
        **CSV_DIALECT, **whitespace_options, maxRecordsPerFile=ROWS_PER_CSV_FILE
    )
    writer.mode("overwrite").csv(folder)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read `file_name` and `line_text` from a folder of text files or a table of archived lines."""
    if is_text_folder(location):
        return select_lines_with_file_name(
            spark.read.text(location, recursiveFileLookup=True)
        )
    return conform(_read_table(spark, location, "line_text"), schemas.LINE)


def read_increment_lines(spark: SparkSession, location: str) -> DataFrame:
    """Like `read_lines`, but return an empty DataFrame if the folder does not exist yet.

    All other errors are raised, including a glob with no matches, because continuing without
    the increments would remove them from the fact table.
    """
    if is_text_folder(location) and files.is_missing(spark, location):
        return empty_dataframe(spark, schemas.LINE)
    return read_lines(spark, location)


def read_csv_orders(spark: SparkSession, location: str) -> DataFrame:
    """Read typed orders from CSV lines, with `file_name` and a `malformed` flag."""
    return parse_csv_orders(read_lines(spark, location)).drop("line_text")


def read_json_orders(spark: SparkSession, location: str) -> DataFrame:
    """Read typed orders from JSON Lines increments, with `file_name` and a `malformed` flag."""
    return parse_json_orders(read_increment_lines(spark, location)).drop("line_text")


def read_quality_reports(spark: SparkSession, location: str) -> DataFrame:
    """Read the quality report history from a JSON folder or a table."""
    if is_text_folder(location):
        reader = spark.read.schema(schemas.QUALITY_REPORT).option("timeZone", "UTC")
        return reader.json(location, recursiveFileLookup=True)
    return conform(_read_table(spark, location, "run_ts"), schemas.QUALITY_REPORT)


def is_catalog_table(location: str) -> bool:
    return location.startswith(TABLE_PREFIX)


def is_text_folder(location: str) -> bool:
    return not (
        is_catalog_table(location) or location.rstrip("/").endswith(PARQUET_SUFFIX)
    )


def _read_table(spark: SparkSession, location: str, *key_columns: str) -> DataFrame:
    """Read a table, requiring one of `key_columns` so a wrong location is not loaded as nulls."""
    if is_catalog_table(location):
        df = spark.table(location.removeprefix(TABLE_PREFIX))
    else:
        df = spark.read.parquet(location)
    if set(key_columns).isdisjoint(df.columns):
        raise ValueError(f"{location} has no column {' or '.join(key_columns)}.")
    return df
