"""Jobs to run against a dataset. Each creates a new lake and returns the data it wrote there."""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.audits.runs import quality_trend
from orderlake.checkpoints import materialize_parquet
from orderlake.dataset import Dataset
from orderlake.lake import Lake, RawInputs
from orderlake.operators.cleaning import DUPLICATE_REASON, VERSION_ORDER
from orderlake.operators.key_set import KeySet
from orderlake.operators.skew import join_null_safe
from orderlake.plans import compaction, load, refresh, replay
from orderlake.plans.upsert import upsert_orders
from orderlake.sources.landing import land_batch, land_lines
from orderlake.sources.tables import DAY_PARTITION_COLUMNS

BACKFILL_FIRST = date(2024, 3, 25)
BACKFILL_LAST = date(2024, 4, 5)
REPORT_FIRST = date(2024, 3, 18)
REPORT_LAST = date(2024, 4, 7)
COMPACTED_BEFORE = ("orders_20240409_060000.json", "orders_20240412_180000.json")


def batch_to_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three exports into a star schema and return the fact table."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    load.load_batch(lake, dataset.inputs())
    return lake.fact.read()


def batch_keep_extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Load the increment table as an export, keeping its undeclared `landed_at` in the fact table."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    export_location = dataset.location("order_increments")
    load.load_batch(
        lake, replace(dataset.inputs(), orders=export_location, keep_extra_columns=True)
    )
    return lake.fact.read()


def build_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the customer dimension."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    load.load_customers(lake, dataset.inputs())
    return lake.dim_customers.read()


def build_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the product dimension."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    load.load_products(lake, dataset.inputs())
    return lake.dim_products.read()


def incremental_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the export with the increment folder and return the fact table."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    load.rebuild(lake, _land_increments(dataset, lake))
    return lake.fact.read()


def rebuild_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and merge the raw CSV and JSON lines and return the fact table."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    csv_location = dataset.location("order_csv_lines")
    json_location = dataset.location("order_json_lines")
    load.rebuild_from_lines(lake, csv_location, json_location)
    return lake.fact.read()


def rebuild_from_compacted(
    spark: SparkSession, folder: str, compact_before: Sequence[str] = COMPACTED_BEFORE
) -> DataFrame:
    """Replay the increment files, compacting before each file in `compact_before`, then rebuild.

    Returns the fact table with the number of superseded rows the rebuild found for each order.
    """
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    pending_df = dataset.read("order_json_lines")
    for file_name in compact_before:
        land_lines(
            pending_df.filter(F.col("file_name") < file_name), lake.raw.increments
        )
        compaction.compact_increments(lake)
        pending_df = pending_df.filter(F.col("file_name") >= file_name)
    land_lines(pending_df, lake.raw.increments)
    load.rebuild_from_lines(
        lake, dataset.location("order_csv_lines"), lake.raw.increments
    )

    superseded_df = lake.quarantine.read().filter(
        F.col("reject_reason") == DUPLICATE_REASON
    )
    counts_df = superseded_df.groupBy("order_id").agg(
        F.count("*").alias("superseded_rows")
    )
    joined_df = join_null_safe(lake.fact.read(), counts_df, ["order_id"], "left")
    return joined_df.fillna(0, "superseded_rows")


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild, upsert the repairable rejects and return the fact table with a `replaced` flag."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    load.rebuild(lake, dataset.inputs())
    version = F.struct(*VERSION_ORDER)
    reject_ids = KeySet.of(
        replay.filter_missing_key_rejects(lake.quarantine.read()), "order_id"
    )
    before_df = materialize_parquet(
        reject_ids.candidates(lake.fact.read()).select("order_id", version.alias("old"))
    )
    replay.replay_quarantine(lake)

    fact_df = lake.fact.read()
    comparison_df = reject_ids.candidates(fact_df).join(before_df, "order_id")
    replaced_ids = KeySet.of(comparison_df.filter(version > F.col("old")), "order_id")
    unchanged_df = replaced_ids.others(fact_df).withColumn("replaced", F.lit(False))
    return unchanged_df.union(
        replaced_ids.matching(fact_df).withColumn("replaced", F.lit(True))
    )


def incremental_upsert(spark: SparkSession, folder: str, batches: int = 2) -> DataFrame:
    """Upsert the increments into the export's fact table, batched by equal landing-time windows."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake_with_fact()
    increments_df = dataset.read("order_increments")
    landed_ts = F.unix_seconds("landed_at")
    start_ts, end_ts = (
        ts or 0 for ts in increments_df.agg(F.min(landed_ts), F.max(landed_ts)).first()
    )
    batch_no_col = F.floor((landed_ts - start_ts) * batches / (end_ts - start_ts + 1))
    for batch_no in range(batches):
        upsert_orders(
            lake, increments_df.filter(batch_no_col == batch_no), f"batch-{batch_no}"
        )
    return lake.fact.read()


def backfill_date_range(
    spark: SparkSession,
    folder: str,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
) -> DataFrame:
    """Backfill a date range in a fact table that lacks the increments and return that range."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake_with_fact()
    load.backfill(lake, first, last, dataset.inputs())
    return lake.fact.read_range(first, last)


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch load and return the rejected rows with their reject reasons."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    load.load_batch(lake, dataset.inputs())
    return lake.quarantine.read().select(schemas.REJECT.names)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run a batch load followed by a rebuild and return both runs' quality reports."""
    reports_df = _load_and_rebuild(Dataset(spark, folder)).quality_reports.read()
    run_no = F.col("run_no").cast("int")
    return quality_trend(reports_df).select(run_no, *schemas.QUALITY_REPORT.names)


def compact_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the quarantine table after a batch load and a rebuild."""
    lake = _load_and_rebuild(Dataset(spark, folder))
    compaction.compact_quarantine(lake)
    return lake.compact_quarantine.read()


def compact_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the raw increments and return the control totals for each landing date."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    compaction.compact_increments(lake, dataset.location("order_json_lines"))
    return compaction.compute_control_totals(lake.compact_increments.read())


def wide_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the export's fact table joined to both dimensions."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    fact_df = dataset.ready_to_join(
        dataset.fact().drop("order_ts", "order_ts_parsed", *DAY_PARTITION_COLUMNS)
    )
    lake.wide_orders.replace(
        refresh.wide_orders(fact_df, dataset.dim_customers(), dataset.dim_products())
    )
    return lake.wide_orders.read()


def refresh_lake_and_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline and return the union of the four standard reports on the curated tables."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    inputs = _land_increments(dataset, lake)
    return refresh.union_reports(
        refresh.refresh_lake(lake, f"lake_{uuid.uuid4().hex}", inputs)
    )


def reports_for_date_range(
    spark: SparkSession,
    folder: str,
    first: date = REPORT_FIRST,
    last: date = REPORT_LAST,
) -> DataFrame:
    """Rebuild a lake and return the union of the four standard reports for a date range."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    inputs = dataset.inputs()
    load.rebuild(lake, inputs)
    load.load_customers(lake, inputs)
    return refresh.union_reports(refresh.write_reports_for_range(lake, first, last))


def _land_increments(dataset: Dataset, lake: Lake) -> RawInputs:
    """Write the dataset's increments to the lake's increment folder as JSON Lines."""
    land_batch(dataset.read("order_increments"), lake.raw.increments, compressed=True)
    return replace(dataset.inputs(), increments=lake.raw.increments)


def _load_and_rebuild(dataset: Dataset) -> Lake:
    lake = dataset.new_lake()
    load.load_batch(lake, dataset.inputs())
    load.rebuild(lake, dataset.inputs())
    return lake
