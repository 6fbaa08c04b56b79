"""Run individual cleaning steps on a dataset to inspect their output."""

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.dataset import Dataset
from orderlake.operators import cleaning, conform, validate
from orderlake.operators.ranking import order_by_amount_desc
from orderlake.operators.star import join_customer_state
from orderlake.reports import standard


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the export's `qty` and `unit_price` to numeric types."""
    measures = [schemas.ORDER["qty"], schemas.ORDER["unit_price"]]
    return conform.cast_columns(Dataset(spark, folder).read("raw_orders"), measures)


def align_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the increments to the order schema."""
    return conform.cast_orders(Dataset(spark, folder).read("order_increments"))


def tag_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return all typed orders, each tagged with its source."""
    return Dataset(spark, folder).pooled_orders()


def project_common_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Project the increments onto the columns they share with the export."""
    dataset = Dataset(spark, folder)
    _, increments = conform.select_common_columns(
        dataset.read("raw_orders"), dataset.read("order_increments")
    )
    return increments


def union_base_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Union the typed export and increments on their common columns."""
    dataset = Dataset(spark, folder)
    base, increments = conform.select_common_columns(
        dataset.orders(), dataset.increments()
    )
    return base.unionByName(increments)


def filter_valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export rows that pass every validation rule."""
    return validate.passing(Dataset(spark, folder).orders())


def filter_invalid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export rows that fail validation, with the names of the failed rules."""
    return validate.failing(Dataset(spark, folder).orders())


def filter_nonempty_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export rows with a non-empty `order_ts`, as used by the daily report."""
    return standard.filter_nonempty_order_ts(Dataset(spark, folder).orders())


def join_orders_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join the export to the customer dimension to add `state`."""
    dataset = Dataset(spark, folder)
    return join_customer_state(dataset.orders(), dataset.dim_customers()).select(
        *schemas.ORDER.names, "state"
    )


def dedup_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate customers by `customer_id`."""
    return Dataset(spark, folder).dim_customers()


def dedup_products(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate products by `product_id`."""
    return Dataset(spark, folder).dim_products()


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid version of each order in the export."""
    return Dataset(spark, folder).fact()


def superseded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid order versions removed by deduplication, including exact duplicates."""
    classified = cleaning.classify_orders(Dataset(spark, folder).orders())
    return classified.filter(classified.outcome == cleaning.SUPERSEDED).select(
        schemas.FACT.names
    )


def union_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid rows and superseded versions across the export and the increments."""
    return cleaning.filter_rejected(
        cleaning.classify_orders(union_base_increments(spark, folder))
    )


def quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the export rows read, kept and rejected."""
    return cleaning.outcome_counts(
        cleaning.classify_orders(Dataset(spark, folder).orders())
    )


def revenue_by_key(
    spark: SparkSession, folder: str, key: str = "customer_id"
) -> DataFrame:
    """Aggregate the export's revenue by `key`."""
    return standard.revenue_by(Dataset(spark, folder).orders(), key)


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return all products in the export, sorted by revenue descending."""
    return revenue_by_key(spark, folder, "product_id").orderBy(
        order_by_amount_desc("rev", "product_id")
    )
