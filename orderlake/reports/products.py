"""Product reports: revenue rankings, price realization and purchase sequences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize
from orderlake.functions.numbers import MONEY_DECIMALS, finite_or_null, round_money
from orderlake.operators.graph import page_rank
from orderlake.operators.ranking import order_by_amount_desc, top_k_per_group
from orderlake.operators.running import (
    lead_value,
    group_sum,
    row_number,
    running_sum,
    add_window_measures,
)
from orderlake.operators.skew import lookup_join
from orderlake.operators.star import filter_dated_orders, join_customer_state

# A product gets the first class whose threshold exceeds the revenue share of all higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def top_products_per_state(
    fact: DataFrame, customers: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` products by revenue in each customer state."""
    totals = (
        join_customer_state(fact, customers)
        .groupBy("state", "product_id")
        .agg(F.sum("revenue").alias("rev"), F.count("*").alias("order_count"))
    )
    top_k = top_k_per_group(
        totals, "state", order_by_amount_desc("rev", "product_id"), k
    )
    return top_k.select("state", "position", "product_id", "rev", "order_count")


def product_abc_classes(fact: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    # Sum whole numbers of the smallest monetary unit so that class boundaries are exact.
    product_revenue = (
        fact.groupBy("product_id")
        .agg(round_money(F.sum("revenue")).alias("rev"))
        .filter(F.col("rev") > 0)
        .withColumns(
            {"units": F.rint(F.col("rev") * 10**MONEY_DECIMALS), "minus": -F.col("rev")}
        )
    )
    measures = {
        "position": row_number(),
        "so_far": running_sum("units"),
        "all": group_sum("units"),
    }
    ranked = add_window_measures(product_revenue, [], ["minus", "product_id"], measures)

    preceding_total = F.col("so_far") - F.col("units")
    classes = [
        F.when(preceding_total * 100 < F.col("all") * percentage, name)
        for name, percentage in ABC_PERCENTAGES.items()
    ]
    return ranked.select(
        "product_id",
        "rev",
        "position",
        (F.col("so_far") / F.col("all")).alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def price_realization(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compare prices paid to the list price for each product with a finite, positive list price."""
    unit_price = F.col("unit_price")
    list_price = F.col("list_price")
    prices = products.select(
        "product_id", finite_or_null(F.col("price")).alias("list_price")
    )
    revenue = F.sum(F.col("qty") * unit_price)
    list_revenue = F.sum(F.col("qty") * list_price)
    return (
        lookup_join(
            fact.filter(unit_price.isNotNull()),
            prices.filter(list_price > 0),
            "product_id",
        )
        .groupBy("product_id", "list_price")
        .agg(
            F.count("*").alias("order_count"),
            revenue.alias("revenue"),
            list_revenue.alias("list_revenue"),
            (revenue / list_revenue).alias("realization"),
            F.count_if(unit_price < list_price).alias("below_list"),
            F.count_if(unit_price > list_price).alias("above_list"),
            F.min(unit_price).alias("min_price"),
            F.max(unit_price).alias("max_price"),
        )
    )


def purchase_transitions(fact: DataFrame) -> DataFrame:
    """Count transitions from `product_id` to `next_product_id` in customers' consecutive orders.

    `next_product_id` is null for a customer's last order, or if the next order is for the same product.
    """
    sort_cols = ["order_ts_parsed", "order_id"]
    orders = filter_dated_orders(fact).select("customer_id", *sort_cols, "product_id")
    with_next = add_window_measures(
        orders, ["customer_id"], sort_cols, {"next": lead_value("product_id")}
    )
    next_product = F.nullif(F.col("next"), F.col("product_id")).alias("next_product_id")
    return materialize(
        with_next.groupBy("product_id", next_product).agg(F.count("*").alias("steps"))
    )


def products_bought_next(fact: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` other products most often ordered directly after each product."""
    transitions = purchase_transitions(fact).filter(
        F.col("next_product_id").isNotNull()
    )
    totals = transitions.groupBy("product_id").agg(F.sum("steps").alias("all_steps"))
    top_k = top_k_per_group(
        transitions, "product_id", [F.desc("steps"), F.asc("next_product_id")], k
    )
    share = (F.col("steps") / F.col("all_steps")).alias("step_share")
    return top_k.join(totals, "product_id").select(
        "product_id", "position", "next_product_id", "steps", share
    )


def product_flow_rank(fact: DataFrame) -> DataFrame:
    """Compute each product's PageRank `score` in the purchase transition graph."""
    transitions = purchase_transitions(fact).toDF("source", "target", "weight")
    nodes = transitions.select(F.col("source").alias("node")).distinct()
    scores = page_rank(nodes, transitions.filter(F.col("target").isNotNull()))
    return scores.withColumnRenamed("node", "product_id")
