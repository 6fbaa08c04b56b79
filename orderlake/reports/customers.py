"""Customer value reports: per customer, by sign-up cohort, and across linked accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize
from orderlake.functions.numbers import round_money, sum_or_zero
from orderlake.functions.text import normalize_email
from orderlake.functions.times import parse_date_prefix, seconds_between
from orderlake.operators.graph import connected_components
from orderlake.operators.running import (
    group_sum,
    lag_value,
    row_number,
    running_sum,
    add_window_measures,
)
from orderlake.operators.skew import join_null_safe, lookup_join
from orderlake.operators.star import filter_orders_before, filter_dated_orders
from orderlake.session import run_concurrently

SCORE_LEVELS = 5


def compute_rfm_metrics(fact: DataFrame, report_date: date) -> DataFrame:
    """Compute recency, frequency and monetary value per customer from orders before `report_date`."""
    return (
        filter_orders_before(fact, report_date)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(report_date), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            round_money(sum_or_zero("revenue")).alias("lifetime_value"),
        )
    )


def customer_rfm(fact: DataFrame, report_date: date) -> DataFrame:
    """Return the RFM metrics, each scored from 1 to 5 by the share of customers who rank lower.

    Scores are exact, and ties receive the same score.
    """
    rfm = materialize(compute_rfm_metrics(fact, report_date))
    metrics = {
        "recency_score": -F.col("recency_days").cast("double"),
        "frequency_score": F.col("order_count").cast("double"),
        "value_score": F.col("lifetime_value"),
    }
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, level, threshold in _compute_score_thresholds(rfm, metrics):
        scores[name] = F.when(metrics[name] >= threshold, level).otherwise(scores[name])
    return rfm.withColumns(scores)


def _compute_score_thresholds(
    rfm: DataFrame, metrics: dict[str, Column]
) -> list[tuple[str, int, float]]:
    """Return the minimum metric value for each level of each score, lowest level first.

    Comparing against these thresholds avoids a skewed join on metric values shared by many customers.
    """
    counts = (
        rfm.select([metric.alias(name) for name, metric in metrics.items()])
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    measures = {"up_to_here": running_sum("count"), "all": group_sum("count")}
    level = F.expr(f"1 + {SCORE_LEVELS} * (up_to_here - `count`) div `all`").alias(
        "level"
    )
    ranked = add_window_measures(counts, ["score"], ["merit"], measures)
    return sorted(ranked.groupBy("score", level).agg(F.min("merit")).collect())


def customer_running_value(fact: DataFrame) -> DataFrame:
    """Sequence each customer's dated orders, adding cumulative revenue and time since the prior order."""
    orders = filter_dated_orders(fact).select(
        "order_id", "customer_id", "order_ts_parsed", "revenue"
    )
    measures = {
        "order_no": row_number(),
        "running_value": running_sum("revenue"),
        "previous_ts": lag_value("order_ts_parsed"),
    }
    gap_seconds = seconds_between(F.col("previous_ts"), F.col("order_ts_parsed"))
    return add_window_measures(
        orders, ["customer_id"], ["order_ts_parsed", "order_id"], measures
    ).select(
        *orders.columns,
        "order_no",
        F.coalesce("running_value", F.lit(0.0)).alias("running_value"),
        gap_seconds.alias("seconds_since_previous"),
    )


def cohort_value(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active buyers and cumulative revenue per member, by sign-up month and order month.

    Customers with a missing or unparseable sign-up date form the null cohort.
    """
    cohort_month = F.trunc(parse_date_prefix(F.col("created_at")), "month").alias(
        "cohort_month"
    )
    members = customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", cohort_month
    )
    cohort_sizes = members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    activity = (
        filter_dated_orders(fact)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("order_month"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(members, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(F.count("*").alias("buyers"), sum_or_zero("revenue").alias("revenue"))
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("order_month")
    )
    return join_null_safe(activity, cohort_sizes, ["cohort_month"], "inner").select(
        "cohort_month",
        "order_month",
        "cohort_size",
        "buyers",
        (F.col("buyers") / F.col("cohort_size")).alias("active_share"),
        "revenue",
        (cumulative_revenue / F.col("cohort_size")).alias("value_per_member"),
    )


def linked_customer_ltv(fact: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Return each customer ID with the size and revenue of its group of email-linked accounts.

    Uses the raw export because the dimension keeps only one email per ID. Groups are connected
    components, so links are transitive to any depth. Each group is identified by its smallest ID.
    """
    accounts = raw_customers.filter(F.col("customer_id").isNotNull())
    spend = fact.groupBy("customer_id").agg(F.sum("revenue").alias("value"))
    components, account_values = run_concurrently(
        fact.sparkSession,
        lambda: connected_components(_build_email_edges(accounts)).toDF(
            "customer_id", "component"
        ),
        lambda: materialize(
            accounts.select("customer_id").distinct().join(spend, "customer_id", "left")
        ),
    )
    members = materialize(
        account_values.join(components, "customer_id", "left").withColumn(
            "component", F.coalesce("component", "customer_id")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        sum_or_zero("value").alias("group_value"),
    )
    return lookup_join(members.drop("value"), groups, "component").drop("component")


def _build_email_edges(accounts: DataFrame) -> DataFrame:
    """Link customers sharing an email to the smallest ID among them, avoiding all-pairs edges."""
    email = normalize_email(F.col("email")).alias("email")
    account_emails = accounts.select(F.col("customer_id").alias("a"), email).dropna()
    shared_emails = (
        account_emails.groupBy("email")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter(F.col("b") != F.col("last"))
    )
    return lookup_join(account_emails, shared_emails, "email").select("a", "b")
