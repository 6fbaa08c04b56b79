"""Run the pipeline end to end and publish the reports and tables that analysts query."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.numbers import round_money
from orderlake.lake import Lake, RawInputs
from orderlake.operators.running import row_number, add_window_measures
from orderlake.operators.skew import lookup_join
from orderlake.operators.validate import DEFAULT_POLICY, Policy
from orderlake.plans.load import load_batch, rebuild
from orderlake.reports import estimates, standard
from orderlake.session import run_concurrently
from orderlake.sources import catalog
from orderlake.sources.tables import Table


def refresh_lake(
    lake: Lake,
    database: str,
    inputs: RawInputs | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, Table]:
    """Load, merge the increments, register the curated tables and write the standard reports.

    A failed stage raises, so later stages do not run. Returns the report tables by name.
    """
    load_batch(lake, inputs, policy)
    rebuild(lake, inputs, policy)
    catalog.register(lake, database, catalog.curated_table_specs(lake))
    return write_reports(lake, database)


def write_reports(lake: Lake, database: str) -> dict[str, Table]:
    """Compute the standard reports from the registered tables and write each to `results/<name>`."""
    table_names = (
        catalog.table_name(database, name)
        for name in (catalog.FACT_TABLE, "dim_customers")
    )
    return _write_report_tables(
        lake, "results", standard.all_reports(*map(lake.spark.table, table_names))
    )


def write_reports_for_range(lake: Lake, first: date, last: date) -> dict[str, Table]:
    """Write the standard reports for `first` through `last`, reading only those daily partitions."""
    reports = standard.all_reports(
        lake.fact.read_range(first, last), lake.dim_customers.read()
    )
    return _write_report_tables(lake, f"results/{first}_{last}", reports)


def _write_report_tables(
    lake: Lake, folder: str, reports: dict[str, DataFrame]
) -> dict[str, Table]:
    spark = lake.spark
    report_tables = {
        name: Table(spark, lake.path(f"{folder}/{name}"), df.schema)
        for name, df in reports.items()
    }
    run_concurrently(
        spark,
        *(partial(report_tables[name].replace, df) for name, df in reports.items()),
    )
    return report_tables


def union_reports(report_tables: dict[str, Table]) -> DataFrame:
    """Union the report tables, adding each row's `position` in its own report's sort order."""
    combined_df = reduce(
        DataFrame.union,
        (_add_sort_key(name, table.read()) for name, table in report_tables.items()),
    )
    ranked_df = add_window_measures(
        combined_df, ["report"], ["sort_key"], {"position": row_number()}
    )
    return ranked_df.select(
        "report", F.col("position").cast("int"), "group_key", "revenue"
    )


def _add_sort_key(report_name: str, report_df: DataFrame) -> DataFrame:
    """Normalize a (key, amount) report and add a `sort_key` with the same type for all reports."""
    (key_col, key_type), (amount_col, _) = report_df.dtypes
    group_key = F.col(key_col).cast("string")
    rank_by = F.lit(0.0) if key_type == "date" else -round_money(amount_col)
    sort_key = F.struct(
        rank_by.isNull().alias("no_amount"),
        rank_by.alias("amount"),
        group_key.isNull().alias("no_key"),
        (F.col(key_col) if key_type == "bigint" else F.lit(0).cast("long")).alias(
            "number"
        ),
        group_key.alias("text"),
    )
    return report_df.select(
        F.lit(report_name).alias("report"),
        group_key.alias("group_key"),
        F.col(amount_col).alias("revenue"),
        sort_key.alias("sort_key"),
    )


def wide_orders(
    fact_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Denormalize a stored fact table by left joining the customer and product dimensions."""
    customer_lookup_df = customers_df.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        "city",
        "state",
        F.lit(True).alias("known_customer"),
    )
    product_lookup_df = products_df.select(
        "product_id",
        "category",
        F.col("price").alias("list_price"),
        F.lit(True).alias("known_product"),
    )
    with_products_df = lookup_join(fact_df, product_lookup_df, "product_id", "left")
    wide_df = lookup_join(
        with_products_df, customer_lookup_df, "customer_id", "left", keys_like=fact_df
    )
    return wide_df.fillna(False, ["known_customer", "known_product"]).select(
        schemas.WIDE_ORDER.names
    )


def publish_wide_orders(lake: Lake) -> None:
    """Overwrite `lake.wide_orders` with the denormalized star schema."""
    star_schema_dfs = (
        lake.fact.read(),
        lake.dim_customers.read(),
        lake.dim_products.read(),
    )
    lake.wide_orders.replace(wide_orders(*star_schema_dfs))


def publish_buyer_sketches(lake: Lake) -> None:
    """Overwrite `lake.buyer_sketches`, used to estimate distinct buyers for any date range."""
    lake.buyer_sketches.replace(estimates.daily_buyer_sketches(lake.fact.read()))
