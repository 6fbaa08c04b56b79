"""Query entry points that run the audits on a dataset folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.audits import history, inputs, outcomes, runs, storage
from orderlake.dataset import Dataset
from orderlake.operators.cleaning import (
    classify_orders,
    current_orders_where,
    current_sales,
    filter_rejected,
)
from orderlake.plans.load import verify_fact
from orderlake.sources.raw import read_quality_reports

CUT_OFF = datetime(2024, 4, 9, 12, tzinfo=UTC)


def raw_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, unparseable and distinct values per column of the export."""
    return inputs.raw_order_profile(Dataset(spark, folder).read("raw_orders"))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids that account for approximately 0.1% or more of all raw order rows."""
    return inputs.find_hot_keys(Dataset(spark, folder).pooled_orders())


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer and product ids with conflicting raw rows."""
    dataset = Dataset(spark, folder)
    return inputs.dimension_conflicts(
        dataset.read("raw_customers"), dataset.read("raw_products")
    )


def increment_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report rule failures per landing time and the gap since the previous landing."""
    return inputs.increment_file_audit(Dataset(spark, folder).increments())


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of arrival delays for each landing date."""
    return inputs.arrival_lateness(Dataset(spark, folder).increments())


def increment_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and types observed in the raw increment files."""
    return inputs.increment_schema_drift(
        Dataset(spark, folder).read("order_json_lines")
    )


def validation_policy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that each policy would keep, quarantine and lose in a rebuild."""
    return outcomes.policy_counts(Dataset(spark, folder).pooled_orders())


def source_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report what the export and the increments each contribute to the fact table and quarantine."""
    return outcomes.outcomes_by_source(Dataset(spark, folder).pooled_orders())


def reject_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count a rebuild's rejects per failed rule, with the revenue excluded by that rule alone."""
    return outcomes.reject_causes(
        filter_rejected(classify_orders(Dataset(spark, folder).pooled_orders()))
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily revenue between the export and the fact table built from it."""
    return outcomes.revenue_reconciliation(Dataset(spark, folder).orders())


def reused_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find order ids shared by unrelated purchases, and the revenue lost to deduplication."""
    return outcomes.reused_order_ids(Dataset(spark, folder).pooled_orders())


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer and product ids in the merged fact table but not in the dimension exports."""
    dataset = Dataset(spark, folder)
    fact = current_sales(dataset.pooled_orders())
    return outcomes.orphan_keys(
        fact, dataset.read("raw_customers"), dataset.read("raw_products")
    )


def repair_undated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Recover timestamps for curated orders that have no order date."""
    undated = current_orders_where(
        Dataset(spark, folder).orders(), F.isnull("order_ts_parsed")
    )
    return outcomes.repair_undated_orders(undated)


def fact_as_of_landing(
    spark: SparkSession, folder: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Return a snapshot of the fact table as of `cut_off`."""
    dataset = Dataset(spark, folder)
    base = dataset.read("raw_orders")
    increments = dataset.read("order_increments")
    return history.fact_as_of_landing(base, increments, cut_off)


def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every valid version of each order with its validity period."""
    return history.order_version_history(Dataset(spark, folder).pooled_orders())


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and durations of order status transitions."""
    return history.status_transition_stats(Dataset(spark, folder).pooled_orders())


def fact_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that the increments insert or update."""
    return history.fact_change_feed(Dataset(spark, folder).pooled_orders())


def upsert_day_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily partitions that the increments would create, rewrite or drop."""
    return history.upsert_day_changes(Dataset(spark, folder).pooled_orders())


def verify_stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table from the export and flag daily partitions made stale by increments."""
    dataset = Dataset(spark, folder)
    return verify_fact(dataset.new_lake_with_fact(), dataset.inputs())


def fact_file_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table from the export and return file statistics per daily partition."""
    return storage.file_layout(Dataset(spark, folder).new_lake_with_fact().fact.read())


def latest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record in the quality report history."""
    return runs.latest_quality_report(_report_history(Dataset(spark, folder)))


def quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report reject rates, unaccounted rows and drops in valid row count across runs."""
    return runs.quality_trend(_report_history(Dataset(spark, folder)))


def _report_history(dataset: Dataset) -> DataFrame:
    return read_quality_reports(dataset.spark, dataset.location("quality_reports"))
