"""Forecast daily revenue per category and total revenue per customer, alongside actuals.

Orders on or after the first forecast date are used only to populate the `actual_` columns.
"""

import math
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize, materialize_with_metrics
from orderlake.functions.numbers import finite_or_null, sum_or_zero
from orderlake.operators.star import filter_orders_before, join_product_category

# Days beyond this factor of their weekday's median are outliers, such as promotions or holidays.
OUTLIER_FACTOR = 1.5

# Time constant, in days, of the exponential decay that weights a customer's order rate.
LOOKBACK_DAYS = 60
# Pseudo-counts of days and orders that smooth each customer's history towards the average.
PRIOR_DAYS, PRIOR_ORDERS = 15, 20
# Search grids for the customer forecast's two thresholds; see `_PurchaseFeatures.expected`.
CHURN_THRESHOLD_GRID = (2, 3, 4, 6, 40)
MIN_ORDERS_GRID = (0.0, 0.25, 0.5, 0.75)


def revenue_forecast(
    fact: DataFrame,
    products: DataFrame,
    train_from: date,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Forecast daily revenue per category from `first_day` through `last_day`.

    Training data starts at `train_from`. Each forecast is the product of the category's revenue
    share, the weekday's median revenue and a linear trend fitted to non-outlier days. Weekly
    seasonality and trend are pooled because small categories lack the data to estimate them.
    """
    order_date = F.col("order_date")
    is_training = F.col("order_date") < first_day
    daily_revenue = materialize(
        join_product_category(
            fact.filter(order_date.between(train_from, last_day)), products
        )
        .groupBy("category", "order_date")
        .agg(sum_or_zero("revenue").alias("revenue"))
        .withColumn(
            "earned", F.when(is_training, _valid_amount_or_zero(F.col("revenue")))
        )
    )
    forecast = _valid_amount_or_zero(
        F.col("earned")
        * _fit_daily_profile(daily_revenue.filter(is_training), train_from, first_day)
    )

    # Combine forecasts and actuals with a union and aggregation so that null categories match.
    daily_forecasts = (
        daily_revenue.filter(is_training)
        .groupBy("category")
        .agg(F.sum("earned").alias("earned"))
        .withColumn(
            "order_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .select("category", "order_date", forecast.alias("forecast"))
    )
    return (
        daily_forecasts.unionByName(
            daily_revenue.filter(~is_training), allowMissingColumns=True
        )
        .groupBy("category", order_date.alias("forecast_date"))
        .agg(
            F.max("forecast").alias("forecast_revenue"),
            sum_or_zero("revenue").alias("actual_revenue"),
        )
        .filter(F.col("forecast_revenue").isNotNull())
    )


def _valid_amount_or_zero(amount: Column) -> Column:
    """Return the amount, or 0 if it is null, negative or non-finite."""
    return F.greatest(finite_or_null(amount), F.lit(0.0))


def _fit_daily_profile(train_df: DataFrame, start: date, end: date) -> Column:
    """Estimate revenue per `order_date` as a fraction of the total revenue in `train_df`."""
    date_spine = train_df.sparkSession.range(
        (end - start).days, numPartitions=1
    ).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("order_date"))
    daily_totals = (
        train_df.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("order_date")
        .agg(sum_or_zero("earned").alias("earned"))
    )
    weekday = F.weekday("order_date")
    day_offset = F.datediff("order_date", F.lit(end))
    median_exprs = [
        F.median(F.when(weekday == day, F.col("earned"))) for day in range(7)
    ]
    total_revenue, *weekday_medians = daily_totals.agg(
        F.sum("earned"), *median_exprs
    ).first()
    if not total_revenue:
        return F.lit(0.0)

    baseline = F.get(F.lit([median or 0.0 for median in weekday_medians]), weekday)
    level = F.try_divide("earned", baseline)
    slope, intercept = (
        daily_totals.filter(level.between(1 / OUTLIER_FACTOR, OUTLIER_FACTOR))
        .agg(F.regr_slope(level, day_offset), F.regr_intercept(level, day_offset))
        .first()
    )
    trend = (
        F.lit(1.0)
        if slope is None
        else F.greatest(intercept + slope * day_offset, F.lit(0.0))
    )
    return baseline * trend / total_revenue


@dataclass(frozen=True)
class _PurchaseFeatures:
    """Features of a customer's purchase history before `first`, in columns prefixed with `name`."""

    name: str
    first: date
    days: int

    def __getitem__(self, metric: str) -> Column:
        return F.col(f"{self.name}_{metric}")

    def aggregates(self) -> list[Column]:
        age_days = F.datediff(F.lit(self.first), "order_date")
        revenue = F.col("revenue")
        past_age_days = F.when(age_days > 0, age_days)
        metrics = {
            "orders": F.count(past_age_days),
            "recent_orders": F.sum(F.exp(-past_age_days / LOOKBACK_DAYS)),
            "oldest": F.max(past_age_days),
            "newest": F.min(past_age_days),
            "value": sum_or_zero(F.when(age_days > 0, revenue)),
            "outcome": sum_or_zero(F.when(age_days.between(1 - self.days, 0), revenue)),
        }
        return [expr.alias(f"{self.name}_{metric}") for metric, expr in metrics.items()]

    def features(self, avg_order_value: float) -> dict[str, Column]:
        """Return the projected order count, smoothed order value and missed order count."""
        exposure = (
            LOOKBACK_DAYS * (1 - F.exp(-self["oldest"] / LOOKBACK_DAYS)) + PRIOR_DAYS
        )
        smoothed_spend = (
            _valid_amount_or_zero(self["value"]) + PRIOR_ORDERS * avg_order_value
        )
        active_days = self["oldest"] - self["newest"] + 2 * PRIOR_DAYS
        return {
            "paced_orders": self["recent_orders"] / exposure * self.days,
            "order_value": smoothed_spend / (self["orders"] + PRIOR_ORDERS),
            "missed_orders": self["orders"] / active_days * (self["newest"] - 1),
        }

    @staticmethod
    def expected(churn_threshold: float, min_orders: float) -> Column:
        """Compute expected revenue from the `features` columns.

        Churn probability reaches 50% at `churn_threshold` missed orders. Customers with at most
        `min_orders` expected orders are unlikely to order at all, so their prediction is zero.
        """
        expected_orders = F.col("paced_orders") / (
            1 + F.exp(F.col("missed_orders") - churn_threshold)
        )
        return F.when(
            expected_orders > min_orders, expected_orders * F.col("order_value")
        ).otherwise(0.0)


def customer_value_forecast(
    fact: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast revenue per existing customer from `first_day` through `last_day`.

    Each prediction is the customer's recent order rate times their average order value, discounted
    by churn probability. The thresholds and scale factor are tuned by backtesting on the most
    recent period with the same length and weekdays.
    """
    horizon_days = (last_day - first_day).days + 1
    current = _PurchaseFeatures("now", first_day, horizon_days)
    backtest = _PurchaseFeatures(
        "then", first_day - timedelta(weeks=math.ceil(horizon_days / 7)), horizon_days
    )
    customers, metrics = materialize_with_metrics(
        filter_orders_before(fact, last_day + timedelta(days=1))
        .groupBy("customer_id")
        .agg(*current.aggregates(), *backtest.aggregates())
        .filter(current["orders"] > 0),
        order_value=F.try_divide(
            F.sum(finite_or_null(current["value"])), F.sum(current["orders"])
        ),
    )
    avg_order_value = max(metrics["order_value"] or 0.0, 0.0)

    backtest_df = customers.filter(backtest["orders"] > 0).withColumns(
        {
            **backtest.features(avg_order_value),
            "outcome": finite_or_null(backtest["outcome"]),
        }
    )
    return customers.withColumns(current.features(avg_order_value)).select(
        "customer_id",
        current["value"].alias("past_value"),
        _valid_amount_or_zero(_fit_customer_value(backtest_df)).alias(
            "predicted_value"
        ),
        current["outcome"].alias("actual_value"),
    )


def _fit_customer_value(backtest_df: DataFrame) -> Column:
    """Grid-search the thresholds and return the prediction with the lowest absolute error.

    Each candidate is first scaled to match the total actual `outcome`.
    """
    param_grid = product(CHURN_THRESHOLD_GRID, MIN_ORDERS_GRID)
    candidates = [_PurchaseFeatures.expected(*thresholds) for thresholds in param_grid]
    actual_total, *predicted_totals = backtest_df.agg(
        sum_or_zero("outcome"), *map(F.sum, candidates)
    ).first()
    calibrated = [
        candidate * (max(actual_total, 0.0) / total)
        for candidate, total in zip(candidates, predicted_totals)
        if total
    ]
    if not calibrated:
        return candidates[0]
    error_exprs = [
        sum_or_zero(F.abs(candidate - F.col("outcome"))) for candidate in calibrated
    ]
    errors = backtest_df.agg(*error_exprs).first()
    return calibrated[errors.index(min(errors))]
