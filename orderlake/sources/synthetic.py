"""Generate synthetic orders at any scale, to test a lake before a real feed is connected."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.checkpoints import materialize_parquet_with_metrics
from orderlake.functions.text import STATUSES
from orderlake.functions.times import format_timestamp
from orderlake.operators.running import row_number, add_window_measures
from orderlake.session import run_concurrently

ORDER_ID_PREFIX = "INC-"


@dataclass(frozen=True)
class ValueRanges:
    """Inclusive ranges for generated values."""

    customer_id: tuple[int, int] = (1, 100)
    product_id: tuple[int, int] = (101, 350)
    qty: tuple[int, int] = (1, 5)
    price_in_cents: tuple[int, int] = (1_000, 20_000)


DEFAULT_RANGES = ValueRanges()


def generate_order_columns(
    order_number: Column,
    ordered_at: Column,
    seed: int = 0,
    ranges: ValueRanges = DEFAULT_RANGES,
) -> list[Column]:
    """Build the seven columns of a synthetic order.

    Values are derived from a hash of the order number and timestamp, so they are deterministic
    regardless of partitioning or task retries.
    """

    def sample_int(field: str, low: int, high: int) -> Column:
        hashed = F.xxhash64(F.lit(f"{field}:{seed}"), order_number, ordered_at)
        return low + F.pmod(hashed, high - low + 1)

    status = F.get(
        F.lit(list(STATUSES)), sample_int("status", 0, len(STATUSES) - 1).cast("int")
    )
    return [
        F.concat(F.lit(ORDER_ID_PREFIX), order_number.cast("string")).alias("order_id"),
        sample_int("customer", *ranges.customer_id).alias("customer_id"),
        sample_int("product", *ranges.product_id).alias("product_id"),
        format_timestamp(ordered_at).alias("order_ts"),
        sample_int("qty", *ranges.qty).cast("int").alias("qty"),
        (sample_int("price", *ranges.price_in_cents) / 100).alias("unit_price"),
        status.alias("status"),
    ]


def generate_orders(
    spark: SparkSession,
    count: int,
    ordered_at: datetime,
    first_id: int = 0,
    seed: int = 0,
    ranges: ValueRanges = DEFAULT_RANGES,
) -> DataFrame:
    """Generate `count` orders with the same timestamp, numbered from `first_id`.

    Reusing ids across batches produces versions of the same orders; advance `first_id` to
    generate new orders.
    """
    ids = spark.range(first_id, first_id + count)
    return ids.select(
        generate_order_columns(F.col("id"), F.lit(ordered_at), seed, ranges)
    )


def generate_orders_for(
    customers: DataFrame,
    products: DataFrame,
    count: int,
    ordered_at: datetime,
    first_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Generate orders for existing customers and products, preserving referential integrity.

    Distinct ids are sampled uniformly, regardless of gaps or duplicates. The result is empty if
    either input has no ids.
    """
    spark = customers.sparkSession
    (customer_ids, customer_count), (product_ids, product_count) = run_concurrently(
        spark,
        lambda: _index_distinct_ids(customers, "customer_id"),
        lambda: _index_distinct_ids(products, "product_id"),
    )
    index_ranges = ValueRanges(
        customer_id=(1, max(customer_count, 1)), product_id=(1, max(product_count, 1))
    )
    return (
        generate_orders(spark, count, ordered_at, first_id, seed, index_ranges)
        .withColumnsRenamed(
            {"customer_id": "customer_id_place", "product_id": "product_id_place"}
        )
        .join(customer_ids, "customer_id_place")
        .join(product_ids, "product_id_place")
        .select(schemas.ORDER.names)
    )


def _index_distinct_ids(dimension: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return the distinct non-null ids with a 1-based `<key>_place` index, and their count."""
    ids = dimension.select(key).dropna().distinct()
    indexed = add_window_measures(ids, [], [key], {f"{key}_place": row_number()})
    materialized, metrics = materialize_parquet_with_metrics(indexed, ids=F.count("*"))
    return materialized, metrics["ids"]
