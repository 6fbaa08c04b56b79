"""Read folders of CSV files with headers, flagging malformed records."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlake import schemas
from orderlake.operators.extras import quoted
from orderlake.sources.csv_lines import split_csv_lines
from orderlake.sources.lines import (
    add_non_inlined_column,
    source_file_name,
    add_malformed_record_columns,
)

# Placeholder value for Spark reader options that cannot be disabled.
_NULL_SENTINEL = "\uffff3f9c1e7a5b2d4c68"

# RFC 4180 with a header that must match the schema. A null sentinel that never occurs in the data
# distinguishes a quoted empty field (empty string) from an unquoted one (null).
CSV_DIALECT = {"header": "true", "escape": '"'}
CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "enforceSchema": "false",
    "nullValue": _NULL_SENTINEL,
}


def read_csv_export(
    spark: SparkSession, folder: str, required: Sequence[str], multiline: bool
) -> DataFrame:
    """Read all header columns as strings and add the `schemas.MALFORMED_RECORD` columns.

    All files must share a header containing the `required` columns in order. Records with too
    many or too few fields have all data columns set to null. The same applies to lines with a
    stray or unclosed quote, unless `multiline` is set to allow line breaks in quoted fields.
    In multiline mode, each file is read by a single task.
    """
    first = (
        spark.read.text(folder, recursiveFileLookup=True)
        .filter("trim(value) <> ''")
        .first()
    )
    header = first["value"] if first else ",".join(required)
    [names] = csv.reader([header])
    names = [name.lower() if name.lower() in required else name for name in names]
    if [name for name in names if name in required] != list(required):
        raise ValueError(
            f"In {folder}, the CSV header does not conform to {required}: {header}"
        )

    records = (
        _read_multiline_records(spark, folder, names)
        if multiline
        else _read_single_line_records(spark, folder, header, names)
    )
    fields = [
        F.when(~F.col("malformed"), F.col("fields")[name]).alias(name) for name in names
    ]
    return add_malformed_record_columns(records).select(
        *fields, *schemas.MALFORMED_RECORD.names
    )


def _read_single_line_records(
    spark: SparkSession, folder: str, header: str, names: Sequence[str]
) -> DataFrame:
    # Read each line as a single field, so Spark only validates and skips each file's header.
    raw_lines = _scan_csv(spark, folder, [header], sep=_NULL_SENTINEL, quote="")
    lines = raw_lines.select(
        source_file_name().alias("file_name"), F.col(quoted(header)).alias("line_text")
    )
    return split_csv_lines(lines.filter(F.col("line_text") != header), names)


def _read_multiline_records(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    options = {"multiLine": "true", "columnNameOfCorruptRecord": "_record"}
    df = _scan_csv(spark, folder, [*names, "_record"], **options)
    # Prevent column pruning: Spark only validates the field count when it reads every column.
    packed = df.select(
        source_file_name().alias("file_name"), F.struct("*").alias("row")
    )
    corrupt_record = F.col("fields._record")
    return add_non_inlined_column(packed, "fields", "row").withColumns(
        {"line_text": corrupt_record, "malformed": corrupt_record.isNotNull()}
    )


def _scan_csv(
    spark: SparkSession, folder: str, names: Sequence[str], **options: str
) -> DataFrame:
    string_schema = StructType([StructField(name, StringType()) for name in names])
    reader = spark.read.schema(string_schema).options(**CSV_READ_OPTIONS, **options)
    return reader.csv(folder, recursiveFileLookup=True)
