"""Run the models on a dataset, training on orders before March 2024 and holding out that month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.dataset import Dataset
from orderlake.models import cancellations, forecasts, recommendations, segments
from orderlake.reports.customers import compute_rfm_metrics
from orderlake.reports.queries import REPORT_DATE

TRAIN_FROM = date(2023, 10, 1)
FIRST_DAY = date(2024, 3, 1)
LAST_DAY = date(2024, 3, 31)


def customer_segments(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and lifetime value."""
    return segments.customer_segments(
        compute_rfm_metrics(Dataset(spark, folder).sales(), report_date)
    )


def revenue_forecast(
    spark: SparkSession,
    folder: str,
    train_from: date = TRAIN_FROM,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Return forecast and actual revenue per category and day."""
    dataset = Dataset(spark, folder)
    fact = dataset.sales_to_join("product_id", "order_date", "revenue")
    return forecasts.revenue_forecast(
        fact, dataset.dim_products(), train_from, first, last
    )


def customer_value_forecast(
    spark: SparkSession, folder: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return historical, predicted and actual revenue per customer."""
    return forecasts.customer_value_forecast(
        Dataset(spark, folder).sales(), first, last
    )


def cancellation_risk(
    spark: SparkSession, folder: str, score_from: date = FIRST_DAY
) -> DataFrame:
    """Return the cancellation probability of each order on or after `score_from`."""
    dataset = Dataset(spark, folder)
    return cancellations.cancellation_risk(
        dataset.fact(), dataset.dim_products(), score_from
    )


def product_recommendations(
    spark: SparkSession, folder: str, as_of: date = FIRST_DAY
) -> DataFrame:
    """Recommend up to ten products that each customer has not yet purchased."""
    dataset = Dataset(spark, folder)
    return recommendations.product_recommendations(
        dataset.sales(), dataset.dim_products(), as_of
    )
