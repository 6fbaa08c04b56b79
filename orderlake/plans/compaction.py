"""Compact the two directories that grow with every run: the increments and the quarantine."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.numbers import line_revenue
from orderlake.functions.times import landing_time, utc_date
from orderlake.lake import Lake
from orderlake.operators.conform import with_order_time
from orderlake.operators.skew import isin_null_safe
from orderlake.operators.slim import SECOND_COLUMN, from_slim_orders, to_slim_orders
from orderlake.sources import files
from orderlake.sources.json_lines import parse_json_orders
from orderlake.sources.lines import (
    delivery_key,
    file_version,
    select_lines_with_file_name,
)
from orderlake.sources.raw import (
    OrderFeed,
    increment_feed,
    is_text_folder,
    landed_records,
    read_increment_lines,
)


class _Deliveries(NamedTuple):
    """Delivery keys and their raw lines, each tagged with `delivery` and `file_version`."""

    keys: list[str]
    lines: DataFrame


def compact_increments(lake: Lake, location: str | None = None) -> None:
    """Compact JSON Lines increments into `lake.compact_increments`: typed Parquet by landing date.

    No rows are validated or dropped, and malformed lines keep their raw text, so the source files
    can be expired afterwards. Already compacted files are skipped. A redelivered file replaces its
    earlier rows, and the rest of its partition is preserved. New partitions are staged and marked
    as sealed first, so the next job that uses the table completes an interrupted compaction.
    """
    table = lake.compact_increments
    delivery = F.col("delivery")
    _publish_compaction(lake)
    keys, lines = _find_uncompacted_deliveries(lake, location or lake.raw.increments)
    landing_date = utc_date(landing_time(delivery))
    orders = parse_json_orders(lines).withColumns(
        {
            "malformed_text": F.when(F.col("malformed"), F.col("line_text")),
            "landing_date": landing_date,
        }
    )
    if table.exists():
        keys_df = lake.spark.range(1).select(
            F.explode(F.lit(keys).cast("array<string>"))
        )
        affected_dates = {
            day for (day,) in keys_df.toDF("delivery").select(landing_date).collect()
        }
        existing = table.read().filter(
            isin_null_safe(F.col("landing_date"), affected_dates)
        )
        orders = orders.select(existing.columns).union(
            existing.filter(~isin_null_safe(delivery, keys))
        )
    lake.staged_compaction.replace(table.clustered(orders.select(table.schema.names)))
    files.write_marker(lake.spark, _staging_marker_path(lake, "sealed"), {})
    _publish_compaction(lake)


def get_all_increment_feeds(lake: Lake, location: str) -> list[OrderFeed]:
    """Return feeds for the compacted table and uncompacted files, covering each line exactly once.

    The compacted table's path resolves to the lake's raw increments directory. Any other table is
    read on its own.
    """
    _publish_compaction(lake)
    if location.rstrip("/") == lake.compact_increments.path:
        location = lake.raw.increments
    if not (is_text_folder(location) and lake.compact_increments.exists()):
        return [increment_feed(lake.spark, location)]
    keys, lines = _find_uncompacted_deliveries(lake, location)
    compacted = lake.compact_increments.read().filter(
        ~isin_null_safe(F.col("delivery"), keys)
    )
    return [OrderFeed(df, landed_records) for df in (compacted, lines)]


def _find_uncompacted_deliveries(lake: Lake, location: str) -> _Deliveries:
    """Find the deliveries at `location` with a file whose current version is not yet compacted.

    This needs only the directory listing, which also bounds the number of keys collected.
    """
    spark = lake.spark
    if not is_text_folder(location) or files.is_missing(spark, location):
        lines = read_increment_lines(spark, location)
        lines = lines.selectExpr("*", "file_name AS delivery", "0L AS file_version")
        return _Deliveries(_collect_delivery_keys(lines), lines)

    metadata_cols = [
        delivery_key().alias("delivery"),
        file_version().alias("file_version"),
    ]
    listing = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    new_files = listing.filter("length > 0").select(metadata_cols)
    if lake.compact_increments.exists():
        compacted_files = (
            lake.compact_increments.read().select(new_files.columns).distinct()
        )
        new_files = new_files.join(compacted_files, new_files.columns, "left_anti")
    keys = _collect_delivery_keys(new_files)
    # Filtering on file metadata lets Spark prune the other files without opening them.
    text_df = spark.read.text(location, recursiveFileLookup=True).filter(
        delivery_key().isin(keys)
    )
    return _Deliveries(keys, select_lines_with_file_name(text_df, *metadata_cols))


def _collect_delivery_keys(df: DataFrame) -> list[str]:
    return [key for (key,) in df.select("delivery").distinct().collect()]


def _publish_compaction(lake: Lake) -> None:
    """Copy staged partitions into the compacted table if sealed, then mark them as published."""
    sealed_marker, published_marker = (
        _staging_marker_path(lake, name) for name in ("sealed", "published")
    )
    if files.exists(lake.spark, sealed_marker):
        lake.compact_increments.replace_partitions(lake.staged_compaction.read())
        files.rename(lake.spark, sealed_marker, published_marker)


def _staging_marker_path(lake: Lake, name: str) -> str:
    return f"{lake.staged_compaction.path}/_{name}.json"


def compute_control_totals(compacted: DataFrame) -> DataFrame:
    """Compute file counts, row counts and revenue per landing date to reconcile with the source."""
    return compacted.groupBy("landing_date").agg(
        F.count_distinct("file_name").alias("source_files"),
        F.count("*").alias("row_count"),
        F.count_if("malformed").alias("malformed_rows"),
        F.sum(line_revenue()).alias("revenue"),
    )


def compact_quarantine(lake: Lake) -> None:
    """Write the distinct rejected records of all runs, with counts, to `lake.compact_quarantine`.

    Every rebuild quarantines all historical rejects again, so `true_copies` is a record's maximum
    count in any single run. The source quarantine table is not modified.
    """
    group_cols = [*schemas.ORDER.names, SECOND_COLUMN, "reject_reason"]
    per_run_counts = (
        to_slim_orders(with_order_time(lake.quarantine.read()))
        .groupBy(*group_cols, "run_id")
        .count()
    )
    reject_counts = per_run_counts.groupBy(group_cols).agg(
        F.sum("count").alias("stored_copies"),
        F.count("*").cast("int").alias("run_count"),
        F.max("count").alias("true_copies"),
    )
    lake.compact_quarantine.replace(from_slim_orders(reject_counts))
