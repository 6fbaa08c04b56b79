"""Streaming file sources. Use `reader_options` such as `maxBytesPerTrigger` to limit batch size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.sources import files
from orderlake.sources.lines import (
    delivery_name,
    select_lines_with_file_name,
    source_file_name,
)
from orderlake.sources.raw import landed_records

# By default Spark ignores files over a week older than the latest one, such as restored files.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def increment_files(
    spark: SparkSession, folder: str, **reader_options: str | int
) -> DataFrame:
    """Stream records from JSON Lines files, deriving `landed_at` from the file names.

    A malformed line becomes a row of nulls, which validation rejects.
    """
    return landed_records(
        select_lines_with_file_name(_read_text_stream(spark, folder, reader_options))
    )


def text_lines(
    spark: SparkSession, folder: str, **reader_options: str | int
) -> DataFrame:
    """Stream raw lines with a `block_start` offset, so each batch can assign line numbers."""
    batch_folder = F.nullif(delivery_name(), source_file_name())
    return _read_text_stream(spark, folder, reader_options).select(
        F.concat_ws("/", batch_folder, source_file_name()).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **reader_options: str | int
) -> DataFrame:
    """Stream rows from a Parquet directory as files are added, or from a single Parquet file."""
    # The file source treats a plain path as a directory, whereas a glob can also match a file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).options(
        **{**_NO_FILE_AGE_LIMIT_OPTIONS, **reader_options}
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def _read_text_stream(
    spark: SparkSession, folder: str, options: dict[str, str | int]
) -> DataFrame:
    files.make_folder(spark, folder)
    reader = spark.readStream.options(**{**_NO_FILE_AGE_LIMIT_OPTIONS, **options})
    return reader.text(folder, recursiveFileLookup=True)
