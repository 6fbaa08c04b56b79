"""Approximate distinct buyer counts and order-value percentiles, using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.star import filter_dated_orders, join_product_category

# 2^14 HyperLogLog registers: at most 16 KB per day, for a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def daily_buyer_sketches(fact: DataFrame) -> DataFrame:
    """Compute the order count and a mergeable HyperLogLog sketch of buyers for each day."""
    sketch = F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")
    return (
        filter_dated_orders(fact)
        .groupBy("order_date")
        .agg(F.count("*").alias("order_count"), sketch)
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into order counts and estimated distinct buyers per day, week and month."""
    periods = sketches.select(
        "order_count",
        "buyers",
        F.col("order_date").alias("day"),
        F.trunc("order_date", "week").alias("week"),
        F.trunc("order_date", "month").alias("month"),
    ).unpivot(
        ["order_count", "buyers"], ["day", "week", "month"], "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
    )


def order_value_quantiles(
    fact: DataFrame, products: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order revenue percentiles per category. Values are observed, not interpolated."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = (
        join_product_category(fact.filter(F.col("revenue").isNotNull()), products)
        .groupBy("category")
        .agg(
            F.count("*").alias("order_count"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("revenue", quantiles, PERCENTILE_ACCURACY).alias(
                "order_value"
            ),
        )
    )
    percentile_pairs = F.inline(F.arrays_zip("percentile", "order_value"))
    exploded = summaries.select("category", "order_count", percentile_pairs)
    return exploded.select("category", "percentile", "order_count", "order_value")
