"""Curated revenue over time, by status, state and category.

Window functions run on daily or monthly aggregates, so the date range bounds their partition size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlake.functions.numbers import round_money, sum_or_zero
from orderlake.functions.text import CANCELLED, STATUSES, normalize_status
from orderlake.operators.sizing import repartition_for_aggregation
from orderlake.operators.star import (
    filter_dated_orders,
    join_product_category,
    join_customer_state,
)


def daily_revenue_by_status(fact: DataFrame) -> DataFrame:
    """Pivot daily revenue by order status, which the standard reports do not break out."""
    status = F.col("status")
    conditions = {name.lower(): status == name for name in STATUSES}
    conditions["other"] = ~status.isin(*STATUSES)
    revenue_aggs = [
        sum_or_zero(F.when(condition, F.col("revenue"))).alias(f"{name}_revenue")
        for name, condition in conditions.items()
    ]
    cancel_rate = F.count_if(status == CANCELLED) / F.count("*")
    return (
        fact.withColumn("status", normalize_status(status))
        .groupBy("order_date")
        .agg(
            F.count("*").alias("order_count"),
            *revenue_aggs,
            cancel_rate.alias("cancel_rate"),
        )
    )


def category_monthly_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue per month and category, with monthly share and prior-month revenue."""
    totals = (
        join_product_category(filter_dated_orders(fact), products)
        .groupBy(F.trunc("order_date", "month").alias("month_start"), "category")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("qty").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month_start"))
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_month_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-1, -1)
    )
    return totals.withColumns(
        {
            "month_share": F.when(
                round_money(month_total) != 0, F.col("revenue") / month_total
            ),
            "previous_revenue": F.sum("revenue").over(prior_month_window),
        }
    )


def state_revenue_trend(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return daily revenue per state, with rolling 7-day and month-to-date totals and a 7-day lag."""
    daily_totals = (
        join_customer_state(filter_dated_orders(fact), customers)
        .groupBy("state", "order_date")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
    day_window = Window.partitionBy("state").orderBy(F.unix_date("order_date"))
    month_window = Window.partitionBy("state", F.trunc("order_date", "month")).orderBy(
        "order_date"
    )

    def sum_revenue_over(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("revenue").over(window), F.lit(0.0))

    return daily_totals.withColumns(
        {
            "revenue_7d": sum_revenue_over(day_window.rangeBetween(-6, 0)),
            "month_to_date": sum_revenue_over(month_window),
            "week_ago": sum_revenue_over(day_window.rangeBetween(-7, -7)),
        }
    )


def revenue_cube(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of order count, distinct buyers and revenue over state, category and month.

    A rolled-up dimension is null and has its `all_` flag set. Each customer has one state, so
    buyer counts are additive across states. Only category and month are expanded per customer;
    the all-state totals are computed from the small aggregated result.
    """
    orders = join_product_category(fact, products).select(
        "customer_id",
        "category",
        F.trunc("order_date", "month").alias("month_start"),
        F.lit(1).alias("order_count"),
        "revenue",
    )
    # Unlike grouping sets, exploding the flags preserves the partitioning by customer.
    rollup_flag = F.explode(F.lit([False, True]))
    group_cols = ("category", "month_start", "all_categories", "all_months")
    sum_cols = ("order_count", "revenue")
    per_customer = (
        repartition_for_aggregation(
            orders, ["customer_id"], sum_cols, fan_out=4, keys_like=fact
        )
        .join(customers.select("customer_id", "state"), "customer_id", "left")
        .withColumn("all_categories", rollup_flag)
        .withColumn("all_months", rollup_flag)
        .withColumn("category", F.when(~F.col("all_categories"), F.col("category")))
        .withColumn("month_start", F.when(~F.col("all_months"), F.col("month_start")))
        .groupBy("customer_id", "state", *group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols), F.lit(1).alias("customers")
        )
    )
    measures = ("order_count", "customers", "revenue")
    sums = [F.sum(name).alias(name) for name in measures]
    return (
        per_customer.groupBy("state", *group_cols)
        .agg(*sums)
        .groupingSets([("state", *group_cols), group_cols], "state", *group_cols)
        .agg(_is_rolled_up("state").alias("all_states"), *sums)
        .select("state", *group_cols[:2], "all_states", *group_cols[2:], *measures)
    )


def _is_rolled_up(column: str) -> Column:
    return F.grouping(column) == 1
