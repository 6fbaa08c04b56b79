"""The four standard reports. They accept typed orders, raw or curated, and apply no cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import line_revenue
from orderlake.functions.text import is_non_empty
from orderlake.functions.times import parse_date_prefix
from orderlake.operators.ranking import order_by_amount_desc


def revenue_by(orders: DataFrame, *keys: Column | str, alias: str = "rev") -> DataFrame:
    """Sum `qty * unit_price` grouped by `keys`. Null keys form their own group."""
    return orders.groupBy(*keys).agg(F.sum(line_revenue()).alias(alias))


def filter_nonempty_order_ts(orders: DataFrame) -> DataFrame:
    """Keep orders whose `order_ts` is neither null nor empty."""
    return orders.filter(is_non_empty(F.col("order_ts")))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Sum revenue by the date prefix of `order_ts`, oldest first. Unparseable dates sort last."""
    order_date = parse_date_prefix(F.col("order_ts")).alias("order_date")
    per_day = revenue_by(
        filter_nonempty_order_ts(orders), order_date, alias="daily_revenue"
    )
    return per_day.orderBy(F.asc_nulls_last("order_date"))


def top_products(orders: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue."""
    return (
        revenue_by(orders, "product_id")
        .orderBy(order_by_amount_desc("rev", "product_id"))
        .limit(k)
    )


def customer_ltv(orders: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` customers by lifetime revenue."""
    per_customer = revenue_by(orders, "customer_id", alias="lifetime_value")
    return per_customer.orderBy(
        order_by_amount_desc("lifetime_value", "customer_id")
    ).limit(k)


def region_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue per customer state, highest first, excluding customers not in the dimension."""
    per_state = totals_per_state(orders, customers).drop("row_count")
    return per_state.orderBy(order_by_amount_desc("rev", "state"))


def totals_per_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return row count and revenue per state, pre-aggregating by customer to avoid join skew."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count("*").alias("row_count"), F.sum(line_revenue()).alias("rev")
    )
    return merge_state_totals(per_customer.join(customers, "customer_id"))


def merge_state_totals(totals: DataFrame) -> DataFrame:
    """Merge partial `row_count` and `rev` totals into one row per state."""
    return totals.groupBy("state").agg(
        F.sum("row_count").alias("row_count"), F.sum("rev").alias("rev")
    )


def all_reports(orders: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """Return the standard reports, keyed by name."""
    return {
        "daily_revenue": daily_revenue(orders),
        "top_products": top_products(orders),
        "customer_ltv": customer_ltv(orders),
        "region_performance": region_performance(orders, customers),
    }
