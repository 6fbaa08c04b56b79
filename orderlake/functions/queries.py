"""Queries that apply one column function to a dataset and return its inputs and result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.audits.outcomes import policy_counts
from orderlake.dataset import Dataset
from orderlake.functions import numbers, times
from orderlake.operators.conform import with_order_time
from orderlake.operators.validate import DEFAULT_POLICY
from orderlake.plans.runs import add_run_timestamp


def parse_order_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the order timestamp of each exported row."""
    return with_order_time(_read_order_timestamps(spark, folder))


def order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each exported row's order date using the fact table's strict parsing."""
    day = times.utc_date(times.parse_timestamp(F.col("order_ts")))
    return _read_order_timestamps(spark, folder).withColumn("order_date", day)


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the partition columns of each exported row."""
    return order_date(spark, folder).withColumns(times.date_parts(F.col("order_date")))


def date_from_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each exported row's date using the daily report's more lenient prefix parsing."""
    day = times.parse_date_prefix(F.col("order_ts"))
    return _read_order_timestamps(spark, folder).withColumn("report_date", day)


def line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the revenue of each exported row."""
    revenue = numbers.line_revenue().alias("revenue")
    return (
        Dataset(spark, folder).orders().select("order_id", "qty", "unit_price", revenue)
    )


def stamp_run_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality report for a batch load, stamped with the current time."""
    counts = policy_counts(Dataset(spark, folder).orders(), [DEFAULT_POLICY])
    return add_run_timestamp(counts.drop("policy", "total_lost"))


def _read_order_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).read("raw_orders").select("order_id", "order_ts")
