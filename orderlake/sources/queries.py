"""Source and sink queries over a dataset. Queries that write return the data they read back."""

import uuid
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.dataset import Dataset
from orderlake.operators.cleaning import classify_orders, outcome_counts
from orderlake.operators.conform import union_orders, add_fact_columns, with_order_time
from orderlake.operators.validate import failing
from orderlake.plans.runs import Run, append_rejects, new_run_id, report_run
from orderlake.session import run_concurrently
from orderlake.sources import catalog, landing, raw

RANGE_FIRST = date(2023, 12, 24)
RANGE_LAST = date(2024, 1, 10)
NEXT_LANDING_TIME = datetime(2024, 4, 15, 1, tzinfo=UTC)


def scan_csv_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV lines as typed orders, flagging malformed lines."""
    return raw.read_csv_orders(
        spark, Dataset(spark, folder).location("order_csv_lines")
    )


def scan_json_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON lines as typed orders, flagging malformed lines."""
    location = Dataset(spark, folder).location("order_json_lines")
    return raw.read_json_orders(spark, location)


def scan_csv_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order export to a lake's raw zone as CSV, and read it back with its schema."""
    dataset = Dataset(spark, folder)
    csv_folder = dataset.new_lake().raw.orders
    raw.write_raw(dataset.read("raw_orders"), csv_folder)
    return raw.read_raw(spark, csv_folder, schemas.RAW_ORDER, multiline=True)


def scan_optional_source(spark: SparkSession, folder: str) -> DataFrame:
    """Read a rebuild's inputs before the increment folder exists, returning only the export."""
    dataset = Dataset(spark, folder)
    increments = raw.read_increments(spark, dataset.new_lake().raw.increments)
    return union_orders(dataset.read("raw_orders"), increments)


def scan_date_range(
    spark: SparkSession, folder: str, first: date = RANGE_FIRST, last: date = RANGE_LAST
) -> DataFrame:
    """Write the export's fact table, and read only the partitions in a date range."""
    return Dataset(spark, folder).new_lake_with_fact().fact.read_range(first, last)


def register_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Populate and register a lake's raw and curated tables, and return their row counts."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    raw_specs = catalog.raw_table_specs(lake, multiline=True)
    run_concurrently(
        spark,
        partial(lake.fact.replace, dataset.fact()),
        partial(lake.dim_customers.replace, dataset.dim_customers()),
        partial(lake.dim_products.replace, dataset.dim_products()),
        *(
            partial(raw.write_raw, dataset.read(name), spec.path)
            for name, spec in raw_specs.items()
        ),
    )
    database = f"lake_{uuid.uuid4().hex}"
    table_names = catalog.register(
        lake, database, raw_specs | catalog.curated_table_specs(lake)
    )
    return catalog.row_counts(spark, database, table_names)


def sink_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer dimension as an unpartitioned snapshot."""
    dataset = Dataset(spark, folder)
    dimension = dataset.new_lake().dim_customers
    dimension.replace(dataset.dim_customers())
    return dimension.read()


def sink_partitioned_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export's fact table, partitioned by day."""
    return Dataset(spark, folder).new_lake_with_fact().fact.read()


def sink_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Append invalid rows from the export, then from the increments, to one quarantine table."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    for orders in (dataset.orders(), dataset.increments()):
        append_rejects(
            lake, add_fact_columns(failing(with_order_time(orders))), new_run_id()
        )
    return lake.quarantine.read().select(schemas.REJECT.names)


def sink_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Append the export's data quality counts to the JSON report history."""
    dataset = Dataset(spark, folder)
    lake = dataset.new_lake()
    report_run(
        lake,
        Run(new_run_id(), *outcome_counts(classify_orders(dataset.orders())).first()),
    )
    return raw.read_quality_reports(spark, lake.quality_reports.path).drop("run_ts")


def land_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the increments as JSON Lines, with one batch per distinct second of `landed_at`."""
    dataset = Dataset(spark, folder)
    target = dataset.new_lake().raw.increments
    landing.land_batches(dataset.read("order_increments"), target)
    return landing.read_batches(spark, target)


def sink_json_increment(
    spark: SparkSession, folder: str, landed_at: datetime = NEXT_LANDING_TIME
) -> DataFrame:
    """Land all increments as one JSON Lines batch."""
    dataset = Dataset(spark, folder)
    target = dataset.new_lake().raw.increments
    landing.land_batch(dataset.read("order_increments"), target, landed_at)
    return landing.read_batches(spark, target)
