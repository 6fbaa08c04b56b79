"""Streaming queries on a dataset. Each loads the increments into a new lake and returns a table."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.dataset import TABLES, Dataset
from orderlake.lake import Lake
from orderlake.plans.load import load_customers
from orderlake.plans.totals import enable_customer_totals, enable_daily_totals
from orderlake.session import run_concurrently
from orderlake.sources.landing import land_batch
from orderlake.streaming import feeds, ingest, monitors


def stream_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the increments as JSON Lines files and upsert them into the export's fact table."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    run_concurrently(
        spark,
        lambda: lake.replace_fact(dataset.fact()),
        lambda: land_batch(
            dataset.read("order_increments"), lake.raw.increments, compressed=True
        ),
    )
    ingest.upsert_available_increments(lake, _checkpoint_path(lake))
    return lake.fact.read()


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily curated order counts and revenue as orders are corrected or change date."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake_with_fact()
    enable_daily_totals(lake)
    ingest.upsert_stream(
        _read_stream(dataset), lake, _checkpoint_path(lake)
    ).awaitTermination()
    return lake.daily_totals.read()


def stream_customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each customer's lifetime value as orders arrive or move between customers."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake_with_fact()
    enable_customer_totals(lake)
    ingest.upsert_stream(
        _read_stream(dataset), lake, _checkpoint_path(lake)
    ).awaitTermination()
    return lake.customer_totals.read()


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw increment lines and return the rejected ones."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    lines = _read_stream(dataset, "order_json_lines")
    ingest.screen_lines(lines, lake, _checkpoint_path(lake)).awaitTermination()
    return lake.rejected_lines.read().drop("run_id")


def stream_drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the increment records with exact duplicates removed."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    ingest.drop_redeliveries(
        _read_stream(dataset), lake, _checkpoint_path(lake)
    ).awaitTermination()
    return lake.first_deliveries.read().drop("run_id")


def stream_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross totals of valid rows per hour of order time."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    monitors.track_hourly_intake(
        _read_stream(dataset), lake, _checkpoint_path(lake)
    ).awaitTermination()
    return lake.hourly_intake.read()


def stream_region_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw increment row counts and revenue per customer state."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    load_customers(lake, dataset.inputs())
    orders = _read_stream(dataset)
    customers = lake.dim_customers.read()
    monitors.track_state_intake(
        orders, customers, lake, _checkpoint_path(lake)
    ).awaitTermination()
    return lake.state_intake.read()


def stream_overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incoming orders pending for over a day as of the latest `landed_at`."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    monitors.track_pending_orders(
        _read_stream(dataset), lake, _checkpoint_path(lake)
    ).awaitTermination()
    return monitors.overdue_orders(lake)


def _read_stream(dataset: Dataset, table_name: str = "order_increments") -> DataFrame:
    return feeds.read_parquet_stream(
        dataset.spark, dataset.location(table_name), TABLES[table_name]
    )


def _checkpoint_path(lake: Lake) -> str:
    return lake.path("checkpoint")
