"""Incrementally maintained aggregates of the fact table, per day and per customer.

Once one of these tables exists, every job that modifies the fact table keeps it up to date.
Affected rows are recomputed from the fact table rather than adjusted by deltas, so rounding
errors never accumulate and refreshes are idempotent. Each customer row stores daily subtotals,
so a refresh reads only the fact partitions that changed.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.lake import Lake
from orderlake.operators.key_set import KeySet
from orderlake.operators.skew import isin_null_safe
from orderlake.session import run_concurrently
from orderlake.sources.tables import Day


def aggregate_daily_totals(fact_df: DataFrame) -> DataFrame:
    """Aggregate order count and revenue per `order_date`, including null dates."""
    return fact_df.groupBy("order_date").agg(
        F.count("*").alias("order_count"), F.sum("revenue").alias("daily_revenue")
    )


def aggregate_customer_totals(fact_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate order count, revenue and latest order timestamp per customer."""
    return fact_df.groupBy("customer_id", *extra_group_cols).agg(
        F.count("*").alias("order_count"),
        F.sum("revenue").alias("lifetime_value"),
        F.max("order_ts_parsed").alias("last_order_ts"),
    )


def enable_daily_totals(lake: Lake) -> None:
    """Compute `lake.daily_totals` from the full fact table; later jobs keep it up to date."""
    _initialize_totals(
        lake, lambda fact_df: lake.daily_totals.replace(aggregate_daily_totals(fact_df))
    )


def enable_customer_totals(lake: Lake) -> None:
    """Compute `lake.customer_totals` from the full fact table; later jobs keep it up to date."""

    def write_totals(fact_df: DataFrame) -> None:
        lake.customer_totals.replace(
            _roll_up_daily_subtotals(aggregate_customer_totals(fact_df, "order_date"))
        )

    _initialize_totals(lake, write_totals)


def recompute_totals(lake: Lake) -> None:
    """Recompute each existing totals table from the full fact table."""
    if lake.daily_totals.exists():
        enable_daily_totals(lake)
    if lake.customer_totals.exists():
        enable_customer_totals(lake)


def refresh_daily_totals(lake: Lake, days: Collection[Day]) -> None:
    """Recompute the daily totals for `days`, if the table exists."""
    if lake.daily_totals.exists():
        unchanged_df = lake.daily_totals.read().filter(
            ~isin_null_safe(F.col("order_date"), days)
        )
        lake.daily_totals.replace(
            unchanged_df.unionByName(aggregate_daily_totals(lake.fact.read_days(days)))
        )


def refresh_customer_totals(
    lake: Lake, days: Collection[Day], customers_df: DataFrame
) -> None:
    """Recompute the given `customer_id`s' subtotals for `days`, if the customer totals table exists.

    Only their buckets are rewritten. Customers with no remaining orders are removed.
    """
    table = lake.customer_totals
    if not table.exists():
        return
    affected_ids = KeySet.of(customers_df, "customer_id")
    buckets = table.buckets_of(affected_ids.keys)
    existing_df = table.read_buckets(buckets)
    # Recomputing a few false positives is harmless and avoids the shuffles of an exact match.
    subtotals_df = affected_ids.candidates(existing_df).select(
        "customer_id", F.inline("days")
    )
    unchanged_df = subtotals_df.filter(~isin_null_safe(F.col("order_date"), days))
    orders_df = table.within(
        affected_ids.candidates(lake.fact.read_days(days)), buckets
    )
    recomputed_df = aggregate_customer_totals(orders_df, "order_date")
    updated_totals_df = _roll_up_daily_subtotals(
        unchanged_df.unionByName(recomputed_df)
    )
    table.replace_buckets(
        affected_ids.ruled_out(existing_df).unionByName(updated_totals_df), buckets
    )


def _initialize_totals(lake: Lake, write_totals: Callable[[DataFrame], None]) -> None:
    # Totals are meant for upsert workloads, so build the order index now instead of on the first upsert.
    run_concurrently(
        lake.spark, lambda: write_totals(lake.fact.read()), lake.order_index.prepare
    )


def _roll_up_daily_subtotals(subtotals_df: DataFrame) -> DataFrame:
    """Sum and collect each customer's daily subtotals. The array is bounded at one entry per day."""
    return subtotals_df.groupBy("customer_id").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("lifetime_value").alias("lifetime_value"),
        F.max("last_order_ts").alias("last_order_ts"),
        F.collect_list(F.struct(schemas.CUSTOMER_DAY.names)).alias("days"),
    )
