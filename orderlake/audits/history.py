"""Order version history and change data capture for merges."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.text import normalize_status
from orderlake.functions.times import seconds_between, utc_date
from orderlake.operators.cleaning import VERSION_ORDER, current_orders, valid_versions
from orderlake.operators.conform import RAW, union_orders
from orderlake.operators.running import (
    WindowMeasure,
    lead_value,
    group_sum,
    lag_value,
    row_number,
    running_sum,
    add_window_measures,
    add_window_measures_unsegmented,
)
from orderlake.operators.skew import detect_hot_keys, isin_null_safe


def fact_as_of_landing(
    base: DataFrame, increments: DataFrame, cut_off: datetime
) -> DataFrame:
    """Return a snapshot of the fact table after merging the increments that landed by `cut_off`."""
    return current_orders(
        union_orders(base, increments.filter(F.col("landed_at") <= cut_off))
    )


def order_version_history(orders: DataFrame) -> DataFrame:
    """Return every distinct valid version of each order with its validity period (SCD Type 2)."""
    measures = {
        "version_no": row_number(),
        "valid_to": lead_value("order_ts_parsed"),
        "next_customer_id": lead_value("customer_id"),
    }
    return _with_version_metrics(orders, measures).select(
        *schemas.ORDER.names,
        "version_no",
        F.col("order_ts_parsed").alias("valid_from"),
        "valid_to",
        # A valid version can have a null timestamp, but never a null customer id.
        F.isnull("next_customer_id").alias("is_current"),
    )


def status_transition_stats(orders: DataFrame) -> DataFrame:
    """Return the count, median duration and maximum duration of each status transition."""
    lag_measures = {"was": lag_value("status"), "since": lag_value("order_ts_parsed")}
    transition_keys = ["from_status", "to_status"]
    # Null timestamps sort first, so if the previous version has a timestamp, this one does too.
    durations = (
        _with_version_metrics(
            orders.dropna(subset="order_id"), lag_measures, copies_matter=False
        )
        .filter(F.col("since").isNotNull())
        .select(
            normalize_status(F.col("was")).alias("from_status"),
            normalize_status(F.col("status")).alias("to_status"),
            seconds_between(F.col("since"), F.col("order_ts_parsed")).alias("seconds"),
        )
        .filter(F.col("from_status") != F.col("to_status"))
        .groupBy(*transition_keys, "seconds")
        .count()
    )

    # Compute the exact median from cumulative counts to avoid collecting all durations in a list.
    count_measures = {"up_to_here": running_sum("count"), "moves": group_sum("count")}
    twice_running_count = 2 * F.col("up_to_here")
    total_count = F.col("moves")
    lower_median = F.min(F.when(twice_running_count >= total_count, F.col("seconds")))
    upper_median = F.min(F.when(twice_running_count > total_count, F.col("seconds")))
    return (
        add_window_measures(durations, transition_keys, ["seconds"], count_measures)
        .groupBy(transition_keys)
        .agg(
            F.sum("count").alias("moves"),
            ((lower_median + upper_median) / 2).alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def _with_version_metrics(
    orders: DataFrame, measures: Mapping[str, WindowMeasure], copies_matter: bool = True
) -> DataFrame:
    """Return the valid versions with window measures computed per order, oldest version first.

    Set `copies_matter` if duplicates would affect the measures and must be removed. Non-skewed ids
    are deduplicated and windowed in a single shuffle; only hot ids need additional shuffles.
    """
    hot_ids = detect_hot_keys(orders, "order_id")
    is_hot = isin_null_safe(F.col("order_id"), hot_ids)
    versions = valid_versions(orders).select("order_id", *VERSION_ORDER)
    non_skewed = versions.filter(~is_hot).repartition("order_id")
    if copies_matter:
        non_skewed = non_skewed.distinct()
    result = add_window_measures_unsegmented(
        non_skewed, ["order_id"], VERSION_ORDER, measures
    )
    if not hot_ids:
        return result
    skewed = versions.filter(is_hot).distinct()
    return result.unionByName(
        add_window_measures(skewed, ["order_id"], VERSION_ORDER, measures)
    )


def fact_change_feed(pooled_orders: DataFrame) -> DataFrame:
    """Return the orders inserted or updated by merging the increments, with old and new values."""
    old, new = F.col("old"), F.col("new")
    return (
        _old_and_new_versions(pooled_orders)
        .filter("changed")
        .select(
            "order_id",
            *(new[name].alias(name) for name in schemas.ORDER.names[1:]),
            _version_date(new).alias("order_date"),
            (new.qty * new.unit_price).alias("revenue"),
            F.when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            *(
                old[name].alias(f"old_{name}")
                for name in ("customer_id", "product_id", "status")
            ),
            _version_date(old).alias("old_order_date"),
            (old.qty * old.unit_price).alias("old_revenue"),
        )
    )


def upsert_day_changes(pooled_orders: DataFrame) -> DataFrame:
    """Return the daily partitions that an upsert would create, rewrite or drop, with row counts."""
    is_old = F.col("side") == "old"
    is_changed = F.col("changed")
    daily_counts = (
        _old_and_new_versions(pooled_orders)
        .unpivot("changed", ["old", "new"], "side", "version")
        .filter(F.col("version").isNotNull())
        .groupBy(_version_date(F.col("version")).alias("order_date"))
        .agg(
            F.count_if(is_old).alias("rows_before"),
            F.count_if(is_old & is_changed).alias("rows_removed"),
            F.count_if(~is_old & is_changed).alias("rows_added"),
            F.count_if(~is_old).alias("rows_after"),
        )
    )
    action = F.when(F.col("rows_before") == 0, "create").when(
        F.col("rows_after") == 0, "drop"
    )
    affected_days = daily_counts.filter(F.col("rows_removed") + F.col("rows_added") > 0)
    return affected_days.withColumn("action", action.otherwise("rewrite"))


def _old_and_new_versions(pooled_orders: DataFrame) -> DataFrame:
    """Return each order's `old` and `new` version, using one aggregation to avoid a join."""
    version = F.struct(*VERSION_ORDER)
    is_from_export = F.col("source") == RAW
    return (
        valid_versions(pooled_orders)
        .groupBy("order_id")
        .agg(
            F.max(F.when(is_from_export, version)).alias("old"),
            F.max(F.when(~is_from_export, version)).alias("incoming"),
        )
        .withColumn("new", F.greatest("old", "incoming"))
        .withColumn("changed", ~F.col("old").eqNullSafe(F.col("new")))
    )


def _version_date(version: Column) -> Column:
    return utc_date(version.order_ts_parsed)
