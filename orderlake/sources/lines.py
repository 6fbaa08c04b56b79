"""Source file metadata and helpers shared by the CSV and JSON line readers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.checkpoints import materialize
from orderlake.functions.times import is_batch_name
from orderlake.operators.conform import cast_columns


def select_lines_with_file_name(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `file_name`, `line_text` and any `extra_columns` directly from a text scan."""
    return df.select(
        delivery_name().alias("file_name"),
        F.col("value").alias("line_text"),
        *extra_columns,
    )


def delivery_name() -> Column:
    """Return the source file's batch folder name, or its file name if it is not in a batch."""
    folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return F.when(is_batch_name(folder), folder).otherwise(source_file_name())


def source_file_name() -> Column:
    """Return the URL-decoded name of the row's source file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def delivery_key() -> Column:
    """Return the delivery's identifier: the batch name if any, otherwise the full file path."""
    name = delivery_name()
    return F.when(is_batch_name(name), name).otherwise(F.col("_metadata.file_path"))


def file_version() -> Column:
    """Hash the path, size and modification time to identify a specific version of a file."""
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    return F.xxhash64(*(f"_metadata.{field}" for field in metadata_fields))


def add_malformed_record_columns(parsed: DataFrame) -> DataFrame:
    """Add `schemas.MALFORMED_RECORD` to parsed or compacted lines; return other inputs as is."""
    text_column = "line_text" if "line_text" in parsed.columns else "malformed_text"
    if not {"malformed", "file_name", text_column} <= set(parsed.columns):
        return parsed
    values = (
        F.when(F.col("malformed"), F.col(name)) for name in ("file_name", text_column)
    )
    return parsed.withColumns(dict(zip(schemas.MALFORMED_RECORD.names, values)))


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace `block_start` with a 1-based `line_no` per file, directly after a text scan.

    Large files stay split across tasks: lines are numbered within each block, and the window that
    computes the block offsets processes only one row per block.
    """
    block_keys = ["file_name", "block_start"]
    indexed = materialize(lines.withColumn("_place", F.monotonically_increasing_id()))
    blocks = indexed.groupBy(block_keys).agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = blocks.select(
        *block_keys, (running_count - F.col("last")).alias("_shift")
    )
    line_no = (F.col("_place") + F.col("_shift")).alias("line_no")
    return indexed.join(offsets, block_keys).select("file_name", line_no, "line_text")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop the lines that are empty or all spaces."""
    return lines.filter("trim(line_text) <> ''")


def add_non_inlined_column(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column, preventing later filters from inlining and recomputing it."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def parse_order_fields(
    lines: DataFrame,
    passthrough_columns: list[str],
    fields: dict[str, str],
    well_formed: str,
    schema: StructType = schemas.ORDER,
) -> DataFrame:
    """Return `passthrough_columns`, the typed order columns and a `malformed` flag.

    `fields` maps column names to SQL for their string values. `well_formed` is a SQL predicate;
    rows that do not satisfy it are malformed and their order columns are null.
    """
    flagged = lines.selectExpr("*", f"({well_formed}) IS NOT TRUE AS malformed")
    field_exprs = [
        f"if(malformed, NULL, {expr}) AS {name}" for name, expr in fields.items()
    ]
    return cast_columns(
        flagged.selectExpr(*passthrough_columns, *field_exprs, "malformed"), schema
    )
