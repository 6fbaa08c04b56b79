"""Land batches of orders in the increment folder as JSON Lines.

A batch is a folder named like `orders_20240401_130002.json`, so multiple tasks can write to it.
Reusing a batch name overwrites only that batch.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.numbers import finite_or_null
from orderlake.functions.times import batch_name, is_batch_name
from orderlake.operators.conform import conform
from orderlake.session import run_concurrently
from orderlake.sources import files
from orderlake.sources.lines import delivery_name

# Gzip files are not splittable, so cap the number of rows per file.
ROWS_PER_GZIP_FILE = 500_000


def land_batch(
    orders: DataFrame,
    folder: str,
    landed_at: datetime | None = None,
    *,
    compressed: bool = False,
) -> str:
    """Write `orders` as one batch and return its path. `landed_at` defaults to the current time.

    If `compressed` is set, write gzip files, which all jobs read transparently.
    """
    landed_at = (landed_at or datetime.now(UTC)).astimezone(UTC)
    path = f"{folder}/orders_{landed_at:%Y%m%d_%H%M%S}.json"
    writer = _json_writer(_to_json_records(orders))
    if compressed:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=ROWS_PER_GZIP_FILE
        )
    writer.mode("overwrite").json(path)
    return path


def land_batches(orders: DataFrame, folder: str) -> list[str]:
    """Write one batch per second of `landed_at`, e.g. to replay a feed, and return their names.

    A single job writes all batches to a hidden staging folder next to the destination, splitting
    large batches across tasks. Each new batch is then published with an atomic rename.
    """
    spark = orders.sparkSession
    second = F.coalesce(
        F.unix_seconds("landed_at"), F.raise_error("An order has no landed_at.")
    )
    batched = (
        _to_json_records(orders.withColumn("second", second), "second")
        .hint("rebalance", "second")
        .withColumn("batch", batch_name(F.timestamp_seconds("second")))
        .drop("second")
    )
    return _publish(spark, _json_writer(batched).format("json"), folder)


def land_lines(lines: DataFrame, folder: str) -> list[str]:
    """Like `land_batches`, but write archived `file_name` and `line_text` rows without parsing.

    File names that are not valid batch names are hashed to prevent hidden files and path traversal.
    """
    file_name = F.col("file_name")
    hashed_name = F.concat(F.lit("x"), F.sha2(file_name, 256))
    batch = F.when(is_batch_name(file_name), file_name).otherwise(hashed_name)
    batched = lines.select(batch.alias("batch"), "line_text").hint("rebalance", "batch")
    return _publish(lines.sparkSession, batched.write.format("text"), folder)


def _publish(spark: SparkSession, writer: DataFrameWriter, folder: str) -> list[str]:
    """Stage the output partitioned by `batch`, then publish the batches concurrently."""
    with files.draft_folder(spark, folder) as staging_dir:
        writer.partitionBy("batch").save(staging_dir)
        partitions = [
            name
            for name in files.list_names(spark, staging_dir)
            if name.startswith("batch=")
        ]
        batch_names = {name.removeprefix("batch=") for name in partitions}
        existing_names = batch_names.intersection(files.list_names(spark, folder))

        def move_batch(name: str) -> None:
            files.rename(spark, f"{staging_dir}/batch={name}", f"{folder}/{name}")

        def overwrite_batch(name: str) -> None:
            lines = spark.read.text(f"{staging_dir}/batch={name}")
            lines.write.mode("overwrite").text(f"{folder}/{name}")

        files.for_each(move_batch, batch_names - existing_names)
        run_concurrently(
            spark, *(partial(overwrite_batch, name) for name in existing_names)
        )
    return sorted(batch_names)


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by this module as is, adding their `batch_name`."""
    records = spark.read.schema(schemas.INCREMENT).json(
        folder, recursiveFileLookup=True
    )
    return records.select(delivery_name().alias("batch_name"), *schemas.INCREMENT.names)


def _to_json_records(orders: DataFrame, *keep: str) -> DataFrame:
    """Select the seven order fields and `keep`. Non-finite prices, invalid in JSON, become null."""
    records = conform(orders, schemas.INCREMENT, keep)
    return records.withColumn("unit_price", finite_or_null(F.col("unit_price")))


def _json_writer(records: DataFrame) -> DataFrameWriter:
    return records.write.option("ignoreNullFields", False)
