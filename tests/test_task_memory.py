"""Tests that larger inputs are split across more tasks, keeping peak task memory bounded."""

from dataclasses import replace
from datetime import date

import pytest

from orderlake.audits.inputs import raw_order_profile
from orderlake.models.recommendations import product_recommendations
from orderlake.operators import sizing
from orderlake.plans.load import rebuild
from orderlake.reports.revenue import revenue_cube
from orderlake.sources.landing import land_batch
from tests.settings import session_settings
from tests.usage import measured


@pytest.fixture
def growth(spark, monkeypatch):
    """Yield a function that measures the growth factor of peak task memory for 6x the input."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50_000)

    def measure_task_memory(df):
        with measured(spark) as usage:
            df.write.format("noop").mode("overwrite").save()
        return usage.task_memory

    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, single_partition_conf):
        yield lambda build_df, num_rows: measure_task_memory(
            build_df(6 * num_rows)
        ) / measure_task_memory(build_df(num_rows))


def make_products_df(spark):
    return spark.range(200).selectExpr("id AS product_id", "string(id % 5) AS category")


def sales(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "id AS customer_id",
        "id % 200 AS product_id",
        "DATE'2024-01-01' order_date",
        "1D revenue",
    )


def test_recommendations_task_memory_stays_bounded_with_more_customers(spark, growth):
    def build_recommendations(num_rows):
        return product_recommendations(
            sales(spark, num_rows), make_products_df(spark), date(2024, 3, 1)
        )

    assert growth(build_recommendations, 5_000) < 1.3


def test_profiling_task_memory_stays_bounded_with_more_orders(spark, growth):
    def build_profile(num_rows):
        string_exprs = (
            f"string(id) AS {name}"
            for name in ("order_id", "order_ts", "qty", "unit_price")
        )
        other_exprs = ("id AS customer_id", "id AS product_id", "'PENDING' AS status")
        return raw_order_profile(
            spark.range(num_rows, numPartitions=1).selectExpr(
                *string_exprs, *other_exprs
            )
        )

    assert growth(build_profile, 20_000) < 1.3


def test_revenue_cube_task_memory_stays_bounded_with_more_customers(spark, growth):
    def build_cube(num_rows):
        customers_df = spark.range(num_rows).selectExpr(
            "id AS customer_id", "string(id % 3) AS state"
        )
        return revenue_cube(
            sales(spark, num_rows), customers_df, make_products_df(spark)
        )

    assert growth(build_cube, 25_000) < 1.3


def test_rebuild_task_memory_stays_bounded_with_more_orders(spark, lake, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_SORT", 50_000)

    def measure_task_memory(size):
        """Measure a rebuild of synthetic orders, ten versions each, all redelivered as increments."""
        orders_df = spark.range(size, numPartitions=4).selectExpr(
            "string(id DIV 10) AS order_id",
            "id AS customer_id",
            "id AS product_id",
            "'2024-01-01T00:00:00Z' AS order_ts",
            "1 AS qty",
        )
        export_path = lake.path(f"export-{size}.parquet")
        increments_path = lake.path(f"increments-{size}")
        orders_df.write.parquet(export_path)
        land_batch(orders_df, increments_path)
        with measured(spark) as usage:
            run = rebuild(
                lake, replace(lake.raw, orders=export_path, increments=increments_path)
            )
        assert (run.total_raw, run.total_valid) == (2 * size, size // 10)
        assert lake.fact.read().filter("customer_id % 10 = 9").count() == size // 10
        return usage.task_memory

    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with session_settings(spark, single_partition_conf):
        assert measure_task_memory(120_000) < 1.5 * measure_task_memory(20_000)
