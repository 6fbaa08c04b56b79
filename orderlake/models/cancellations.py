"""Score orders by cancellation probability, since reports count their revenue in full."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize_with_metrics, materialize_parquet
from orderlake.functions.numbers import finite_or_null, sum_or_zero
from orderlake.functions.text import (
    CANCELLED,
    COMPLETED,
    normalize_category,
    normalize_status,
)
from orderlake.operators.skew import lookup_join
from orderlake.operators.star import filter_dated_orders, join_product_category

# Pseudo-count that smooths each category's cancellation rate towards the overall rate.
PRIOR_ORDERS = 50
# Pseudo-count added to each customer's observed and expected cancellations.
PRIOR_CANCELLATIONS = 4


def cancellation_risk(
    fact: DataFrame, products: DataFrame, score_from: date
) -> DataFrame:
    """Return the predicted `risk` and actual `cancelled` flag for orders on or after `score_from`.

    Trains a logistic regression on earlier completed or cancelled orders. The features are the
    category's cancellation rate, the order value and the customer's cancellation history.
    """
    status = normalize_status(F.col("status"))
    label = F.col("label")
    in_scoring_period = F.col("order_date") >= score_from
    orders, train_metrics = materialize_with_metrics(
        filter_dated_orders(fact)
        .withColumn(
            "cancelled",
            F.when(status == CANCELLED, True).when(status == COMPLETED, False),
        )
        .withColumn(
            "label", F.when(~in_scoring_period, F.col("cancelled").cast("double"))
        )
        .filter(in_scoring_period | label.isNotNull())
        .select(
            "order_id", "customer_id", "product_id", "revenue", "cancelled", "label"
        ),
        rate=F.avg(label),
    )
    if train_metrics["rate"] in (None, 0.0, 1.0):
        risk = F.lit(0.5 if train_metrics["rate"] is None else train_metrics["rate"])
    else:
        orders = _with_history_features(orders, products, train_metrics["rate"])
        risk = _fit_risk_model(orders.filter(label.isNotNull()))
    return orders.filter(label.isNull()).select(
        "order_id", risk.alias("risk"), "cancelled"
    )


def _with_history_features(
    orders: DataFrame, products: DataFrame, overall_rate: float
) -> DataFrame:
    """Add `category_rate` and `record`, the customer's observed-to-expected cancellation ratio."""
    label = F.col("label")
    normalized_products = products.withColumn(
        "category", normalize_category(F.col("category"))
    )
    orders = materialize_parquet(
        join_product_category(orders, normalized_products)
        .drop("product_id")
        .fillna({"category": ""})
    )
    smoothed_rate = (sum_or_zero(label) + PRIOR_ORDERS * overall_rate) / (
        F.count(label) + PRIOR_ORDERS
    )
    category_rates = orders.groupBy("category").agg(
        smoothed_rate.alias("category_rate")
    )
    orders_with_rates = lookup_join(
        orders, materialize_parquet(category_rates), "category"
    )

    observed = F.coalesce(label, F.lit(0.0))
    expected = F.when(label.isNotNull(), F.col("category_rate")).otherwise(0.0)
    customer_totals = orders_with_rates.groupBy("customer_id").agg(
        (F.sum(observed) + PRIOR_CANCELLATIONS).alias("seen"),
        (F.sum(expected) + PRIOR_CANCELLATIONS).alias("expected"),
    )
    # Leave-one-out encoding: exclude each order from its customer's totals to avoid target leakage.
    cancellation_ratio = (F.col("seen") - observed) / (F.col("expected") - expected)
    joined = lookup_join(
        orders_with_rates,
        materialize_parquet(customer_totals),
        "customer_id",
        keys_like=orders,
    )
    return materialize_parquet(
        joined.withColumn("record", cancellation_ratio).drop(
            "category", "seen", "expected"
        )
    )


def _fit_risk_model(labelled_orders: DataFrame) -> Column:
    """Fit the model and return its probability as a Column, so scoring needs no model object."""
    rate = F.col("category_rate")
    log_revenue = F.log(finite_or_null(F.col("revenue")))
    features = [
        F.log(rate / (1 - rate)),
        F.log("record"),
        F.coalesce(log_revenue, F.lit(0.0)),
        log_revenue.isNull().cast("double"),
    ]
    train_df = labelled_orders.select(
        "label", array_to_vector(F.array(features)).alias("features")
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(train_df)
    terms = (
        weight * feature
        for weight, feature in zip(model.coefficients.tolist(), features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
