"""Audits of cleaning outcomes: kept rows, discarded rows and issues that validation misses."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import line_revenue, sum_or_zero
from orderlake.functions.times import (
    parse_date_prefix,
    parse_timestamp_lenient,
    utc_date,
)
from orderlake.operators.cleaning import (
    INVALID,
    SALE_ORDER,
    SUPERSEDED,
    classify_orders,
    is_kept,
    valid_versions,
)
from orderlake.operators.conform import RAW, with_order_time
from orderlake.operators.skew import detect_hot_keys
from orderlake.operators.validate import POLICIES, Policy
from orderlake.operators.versions import flag_latest_version


def policy_counts(
    orders: DataFrame, policies: Iterable[Policy] = POLICIES.values()
) -> DataFrame:
    """Count the typed orders that each policy would keep, quarantine and lose, in a single pass."""
    per_id_aggs, per_policy_aggs = [], []
    for index, policy in enumerate(policies):
        kept_col = f"kept_{index}"
        lost_col = f"lost_{index}"
        per_id_aggs += [
            F.bool_or(policy.passes()).alias(kept_col),
            F.count_if(policy.loses()).alias(lost_col),
        ]
        per_policy_aggs.append(
            F.struct(
                F.lit(policy.name).alias("policy"),
                F.coalesce(F.sum("rows"), F.lit(0)).alias("total_raw"),
                F.count_if(kept_col).alias("total_valid"),
                F.coalesce(F.sum(lost_col), F.lit(0)).alias("total_lost"),
            )
        )
    id_stats = (
        with_order_time(orders)
        .groupBy("order_id")
        .agg(F.count("*").alias("rows"), *per_id_aggs)
    )
    totals = id_stats.agg(F.array(per_policy_aggs).alias("policies")).select(
        F.inline("policies")
    )
    invalid_count = F.col("total_raw") - F.col("total_valid") - F.col("total_lost")
    return totals.select(
        "policy",
        "total_raw",
        "total_valid",
        invalid_count.alias("total_invalid"),
        "total_lost",
    )


def outcomes_by_source(pooled_orders: DataFrame) -> DataFrame:
    """Aggregate row count and revenue by `source` and outcome, preferring the export on ties."""
    orders = pooled_orders.withColumn("exported", F.col("source") == RAW)
    return (
        classify_orders(orders, tie_break=["exported"])
        .groupBy("source", "outcome")
        .agg(F.count("*").alias("row_count"), F.sum("revenue").alias("revenue"))
    )


def reject_causes(rejects: DataFrame, *group_keys: str) -> DataFrame:
    """Count quarantined rows per failed rule, and what fixing that cause alone would recover.

    A row is counted under each of its causes. Pass `run_id` as a group key for per-run results.
    """
    is_sole_cause = F.col("cause") == F.col("reject_reason")
    return (
        rejects.withColumn("cause", F.explode(F.split("reject_reason", ",")))
        .groupBy(*group_keys, "cause")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_sole_cause).alias("sole_cause_rows"),
            sum_or_zero(F.when(is_sole_cause, F.col("revenue"))).alias(
                "sole_cause_revenue"
            ),
        )
    )


def revenue_reconciliation(orders: DataFrame) -> DataFrame:
    """Break down daily raw revenue into invalid, superseded, undated and curated amounts."""
    has_timestamp = F.col("order_ts_parsed").isNotNull()
    category_filters = {
        "raw": F.lit(True),
        "invalid": F.col("outcome") == INVALID,
        "superseded": F.col("outcome") == SUPERSEDED,
        "undated": is_kept() & ~has_timestamp,
        "curated": is_kept() & has_timestamp,
    }
    revenue_aggs = [
        sum_or_zero(F.when(condition, F.col("revenue"))).alias(f"{category}_revenue")
        for category, condition in category_filters.items()
    ]
    report_date = parse_date_prefix(F.col("order_ts")).alias("report_date")
    return classify_orders(orders).groupBy(report_date).agg(*revenue_aggs)


def reused_order_ids(orders: DataFrame) -> DataFrame:
    """Find order ids shared by multiple purchases, and the revenue lost by keeping only the latest.

    A purchase is a distinct customer and product pair within an id, valued at its latest version.
    """
    latest_version = F.max(F.struct("order_ts_parsed", "qty", "unit_price")).alias(
        "newest"
    )
    purchases = (
        valid_versions(orders)
        .groupBy("order_id", "customer_id", "product_id")
        .agg(F.count("*").alias("rows"), latest_version)
        .select("order_id", "customer_id", "product_id", "rows", "newest.*")
    )
    hot_ids = detect_hot_keys(orders, "order_id")
    return (
        flag_latest_version(purchases, "order_id", SALE_ORDER, "kept", hot_ids)
        .groupBy("order_id")
        .agg(
            F.sum("rows").alias("valid_rows"),
            F.count("*").alias("purchases"),
            F.max(F.when(F.col("kept"), line_revenue())).alias("kept_revenue"),
            sum_or_zero(F.when(~F.col("kept"), line_revenue())).alias("lost_revenue"),
        )
        .filter(F.col("purchases") > 1)
    )


def orphan_keys(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find foreign keys missing from the dimensions, with the totals an inner join would drop."""
    foreign_keys = fact.withColumnsRenamed(
        {"customer_id": "customer", "product_id": "product"}
    ).unpivot(
        ["order_date", "revenue"], ["customer", "product"], "dimension", "missing_id"
    )
    totals = foreign_keys.groupBy("dimension", "missing_id").agg(
        F.count("*").alias("order_count"),
        F.sum("revenue").alias("revenue"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    dimension_keys = customers.select(F.lit("customer"), "customer_id").union(
        products.select(F.lit("product"), "product_id")
    )
    join_keys = ["dimension", "missing_id"]
    return totals.join(
        dimension_keys.toDF(*join_keys).distinct(), join_keys, "left_anti"
    )


def repair_undated_orders(fact: DataFrame) -> DataFrame:
    """Return undated orders with their timestamps reparsed using the lenient parser."""
    repaired_ts = parse_timestamp_lenient(F.col("order_ts")).alias("repaired_ts")
    undated = fact.filter(F.col("year").isNull()).select(
        "order_id", "order_ts", repaired_ts
    )
    return undated.withColumn("repaired_date", utc_date(F.col("repaired_ts")))
