"""Filters and dimension joins shared by the star schema reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.skew import lookup_join


def filter_dated_orders(fact: DataFrame) -> DataFrame:
    """Return the orders with a non-null `order_date`."""
    return fact.filter(F.col("order_date").isNotNull())


def filter_orders_before(fact: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the orders dated before `cutoff_date`."""
    return fact.filter(F.col("order_date") < cutoff_date)


def join_product_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's `category` to a materialized DataFrame; null for unmatched products."""
    return lookup_join(
        df, products.select("product_id", "category"), "product_id", "left"
    )


def join_customer_state(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's `state` to a materialized DataFrame, dropping unmatched rows."""
    return lookup_join(df, customers.select("customer_id", "state"), "customer_id")
