"""Tests that limit how much data the jobs shuffle and write per order."""

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators.conform import add_fact_columns, with_order_time
from orderlake.operators.key_set import KeySet
from orderlake.operators.slim import from_slim_orders, to_slim_orders
from orderlake.plans import queries
from orderlake.sources import landing
from orderlake.sources.raw import read_increments
from orderlake.streaming.queries import stream_customer_ltv
from tests import shop
from tests.compare import assert_same_rows, make_dataframe
from tests.shop import Order
from tests.usage import measured

ORDER_COUNT = 60_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a week of synthetic orders. Every tenth is updated; some updates lack a customer_id."""
    path = tmp_path_factory.mktemp("week")
    orders_df = spark.range(ORDER_COUNT, numPartitions=2).selectExpr(
        "string(1000000 + id) AS order_id",
        "pmod(xxhash64(id, 1), 5000) AS customer_id",
        "pmod(xxhash64(id, 2), 500) AS product_id",
        "replace(string(timestamp_seconds(1704067200 + 10 * id)), ' ', 'T') || 'Z' AS order_ts",
        "string(1 + pmod(hash(id), 5)) AS qty",
        "string(pmod(xxhash64(id, 2), 500) + 0.99) AS unit_price",
        "'COMPLETED' AS status",
    )
    updates_df = orders_df.filter("order_id LIKE '%0'").withColumns(
        {
            "customer_id": F.expr("if(order_id LIKE '%00', NULL, customer_id)"),
            "qty": F.lit(9).cast("long"),
            "unit_price": F.col("unit_price").cast("double"),
            "landed_at": F.col("order_ts").cast("timestamp"),
        }
    )
    orders_df.write.parquet(f"{path}/raw_orders.parquet")
    updates_df.write.parquet(f"{path}/order_increments.parquet")
    make_dataframe(spark, schemas.CUSTOMER, shop.CUSTOMERS).write.parquet(
        f"{path}/raw_customers.parquet"
    )
    make_dataframe(spark, schemas.PRODUCT, shop.PRODUCTS).write.parquet(
        f"{path}/raw_products.parquet"
    )
    return str(path)


def measure_bytes_per_order(spark, query, input_dir):
    with measured(spark) as usage:
        query(spark, input_dir).write.format("noop").mode("overwrite").save()
    return (usage.shuffled_bytes + usage.written_bytes) / ORDER_COUNT


def test_slim_orders_round_trip_is_lossless(spark):
    days = [
        "0001-01-01",
        "1582-10-10",
        "1969-12-31",
        "2024-10-06",
        "2024-02-30",
        "9999-12-30",
    ]
    timestamps = [
        f"{day}T{time}Z"
        for day in days
        for time in ("00:00:00", "02:30:00", "23:59:59")
    ]
    timestamps += [None, "", "soon", "2024-01-02 12:00:00", "2024-01-02T12:00:00Z "]
    orders = [*shop.EXPORT, *(Order("a", order_ts=ts) for ts in timestamps)]
    orders_df = add_fact_columns(
        with_order_time(make_dataframe(spark, schemas.ORDER, orders))
    )
    assert_same_rows(
        from_slim_orders(to_slim_orders(orders_df).checkpoint()).select(
            orders_df.columns
        ),
        orders_df,
    )


def test_rows_outside_large_key_set_are_not_shuffled(spark, as_if_large):
    keys = KeySet.of(spark.range(0, ORDER_COUNT, 100), "id")
    with measured(spark) as usage:
        assert keys.others(spark.range(ORDER_COUNT)).count() == ORDER_COUNT - keys.count
    assert 0 < usage.shuffled_rows < ORDER_COUNT / 10


def test_quarantine_replay_stays_within_io_budget(spark, folder):
    assert 0 < measure_bytes_per_order(spark, queries.replay_quarantine, folder) < 200


def test_refresh_stays_within_io_budget(spark, folder):
    assert (
        0
        < measure_bytes_per_order(spark, queries.refresh_lake_and_reports, folder)
        < 230
    )


def test_refresh_stays_within_separate_shuffle_and_write_budgets(spark, folder):
    with measured(spark) as usage:
        queries.refresh_lake_and_reports(spark, folder).collect()
    assert 0 < usage.shuffled_bytes / ORDER_COUNT < 122
    assert 0 < usage.written_bytes / ORDER_COUNT < 59


def test_compressed_batch_stores_same_orders_in_smaller_files(
    spark, folder, lake, monkeypatch
):
    monkeypatch.setattr(landing, "ROWS_PER_GZIP_FILE", ORDER_COUNT // 30)
    updates_df = spark.read.parquet(f"{folder}/order_increments.parquet").coalesce(1)
    with measured(spark) as uncompressed_usage:
        landing.land_batch(updates_df, lake.path("plain"))
    with measured(spark) as compressed_usage:
        landing.land_batch(updates_df, lake.path("compressed"), compressed=True)
    actual_df, expected_df = (
        read_increments(spark, lake.path(name)) for name in ("compressed", "plain")
    )
    assert_same_rows(actual_df.drop("landed_at"), expected_df.drop("landed_at"))
    assert len(actual_df.inputFiles()) == 3
    assert 0 < compressed_usage.written_bytes < uncompressed_usage.written_bytes / 5


def test_quarantine_compaction_of_two_runs_stays_within_io_budget(spark, folder):
    assert 0 < measure_bytes_per_order(spark, queries.compact_quarantine, folder) < 220


def test_streaming_customer_totals_stay_within_io_budget(spark, folder):
    assert 0 < measure_bytes_per_order(spark, stream_customer_ltv, folder) < 270


def test_quality_report_of_two_runs_stays_within_io_budget(spark, folder):
    assert 0 < measure_bytes_per_order(spark, queries.quality_report, folder) < 200
