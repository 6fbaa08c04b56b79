"""Profiling and data quality checks for raw inputs before loading."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.numbers import parse_decimal, parse_integer
from orderlake.functions.text import is_non_empty
from orderlake.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    parse_timestamp,
    seconds_between,
    utc_date,
)
from orderlake.operators.conform import with_order_time
from orderlake.operators.running import lag_value, add_window_measures
from orderlake.operators.sizing import repartition_for_aggregation
from orderlake.operators.validate import DEFAULT_POLICY, Policy
from orderlake.session import get_shuffle_partitions
from orderlake.sources.json_lines import explode_top_level_fields

# Lateness buckets, each mapped to its maximum delay in seconds (inclusive).
LATENESS_LIMITS = {
    "early": -1,
    "within_hour": HOUR_SECONDS,
    "within_day": DAY_SECONDS,
    "within_week": 7 * DAY_SECONDS,
}

KEY_COLUMNS = ("order_id", "customer_id", "product_id")


def raw_order_profile(raw_orders: DataFrame) -> DataFrame:
    """Count missing, unparseable and distinct values in each column of the untyped export.

    Rows are grouped by value first, so each distinct value is parsed and measured only once.
    """
    columns = schemas.RAW_ORDER.names
    strings = raw_orders.select(
        *(F.col(name).cast("string") for name in columns), F.lit(1).alias("n")
    )
    # A zero-weight placeholder row gives every column an output row even when the export is empty.
    placeholder = raw_orders.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("n")
    )
    keys = ["column_name", "value"]
    unpivoted = strings.unionByName(placeholder, allowMissingColumns=True).unpivot(
        "n", columns, *keys
    )
    value_counts = (
        repartition_for_aggregation(unpivoted, keys, ["n"])
        .groupBy(keys)
        .agg(F.sum("n").alias("n"))
    )
    column = F.col("column_name")
    value = F.col("value")
    is_unparseable = is_non_empty(value) & (
        F.when(column == "qty", parse_integer("value", "int").isNull())
        .when(column == "unit_price", parse_decimal("value").isNull())
        .when(column == "order_ts", parse_timestamp(value).isNull())
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return value_counts.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        count_rows_where(value.isNull()).alias("null_rows"),
        count_rows_where(value == "").alias("empty_rows"),
        count_rows_where(is_unparseable).alias("unreadable_rows"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
    )


def find_hot_keys(orders: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Find heavy hitters among order, customer and product ids, including nulls.

    Returns every value whose share of rows is at least `threshold`, and none below half of that.
    Only frequent-item sketches are shuffled, and they are merged in two stages. With
    `10 / threshold` counters, the estimation error is at most about a quarter of `threshold`.
    """
    num_counters = round(10 / threshold)
    sketches = [
        F.expr(f"approx_top_k_accumulate(string({name}), {num_counters})").alias(name)
        for name in KEY_COLUMNS
    ]
    shard = F.spark_partition_id() % get_shuffle_partitions(orders.sparkSession)
    merged_sketches = (
        orders.select(*KEY_COLUMNS, shard.alias("shard"))
        .groupBy("shard")
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot("rows", list(KEY_COLUMNS), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
    )
    frequent_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {num_counters})"))
    return merged_sketches.select(
        "column_name", frequent_items.alias("key_value", "row_estimate"), "total_rows"
    ).filter(F.col("row_estimate") >= 0.75 * threshold * F.col("total_rows"))


def dimension_conflicts(raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Find ids with conflicting raw rows, where deduplicating by id would lose data."""
    return _conflicts(raw_customers, "customer").union(
        _conflicts(raw_products, "product")
    )


def _conflicts(df: DataFrame, dimension: str) -> DataFrame:
    key = f"{dimension}_id"
    # Wrap values in a struct so that min and max compare nulls instead of ignoring them.
    differing_columns = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in df.columns
        if name != key
    ]
    return (
        df.groupBy(df.columns)
        .count()
        .groupBy(F.lit(dimension).alias("dimension"), F.col(key).alias("member_id"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .filter(F.col("distinct_rows") > 1)
    )


def increment_file_audit(
    increments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report rule failures per landing time and gaps between landings, to find bad or missed hours."""
    is_valid = policy.passes()
    landing_stats = (
        with_order_time(increments)
        .groupBy("landed_at")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(policy.fails(rule)).alias(f"bad_{rule}")
                for rule in policy.rules
            ),
            F.count_if(is_valid).alias("valid_rows"),
            F.count_if(is_valid & F.col("order_ts_parsed").isNull()).alias(
                "undated_rows"
            ),
        )
    )
    with_previous = add_window_measures(
        landing_stats, [], ["landed_at"], {"earlier": lag_value("landed_at")}
    )
    gap = seconds_between(F.col("earlier"), F.col("landed_at"))
    return with_previous.withColumn("gap_seconds", gap).drop("earlier")


def arrival_lateness(increments: DataFrame) -> DataFrame:
    """Bucket rows by the delay from order time to landing, to size the merge lookback window."""
    delay = F.col("delay")
    lateness = F.when(delay.isNull(), "undated")
    for bucket, max_delay in LATENESS_LIMITS.items():
        lateness = lateness.when(delay <= max_delay, bucket)
    bucket_stats = (
        with_order_time(increments)
        .withColumn(
            "delay", seconds_between(F.col("order_ts_parsed"), F.col("landed_at"))
        )
        .groupBy(
            utc_date(F.col("landed_at")).alias("landing_date"),
            lateness.otherwise("older").alias("lateness"),
        )
        .agg(F.count("*").alias("row_count"), F.max(delay).alias("max_delay_seconds"))
    )
    day_share = F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy("landing_date")
    )
    return bucket_stats.select(
        "landing_date",
        "lateness",
        "row_count",
        day_share.alias("day_share"),
        "max_delay_seconds",
    )


def increment_schema_drift(lines: DataFrame) -> DataFrame:
    """Report observed JSON fields and types to detect schema drift; loading ignores unknown ones."""
    per_file = (
        explode_top_level_fields(lines)
        .groupBy("field_name", "json_type", "file_name")
        .count()
    )
    return per_file.groupBy("field_name", "json_type").agg(
        F.sum("count").alias("line_count"),
        F.count("*").alias("file_count"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
        F.col("field_name").isin(schemas.ORDER.names).alias("declared"),
    )
