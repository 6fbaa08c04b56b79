"""Tests for standard reports on hand-checked rows and approximations against exact results."""

import bisect
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from orderlake import schemas
from orderlake.audits.inputs import KEY_COLUMNS, find_hot_keys
from orderlake.dataset import Dataset
from orderlake.operators.cleaning import current_orders
from orderlake.reports import queries, standard
from tests import shop
from tests.awkward import generate_dirty_tables, write_dataset
from tests.compare import make_dataframe, plan_of, rows


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data(request, spark, tables, tmp_path_factory):
    if request.param == "sample":
        return Dataset(spark, str(tables / "sf0.01"))
    return Dataset(
        spark,
        write_dataset(tmp_path_factory.mktemp("awkward"), **generate_dirty_tables()),
    )


def collect_standard_reports(orders_df):
    customers_df = make_dataframe(
        orders_df.sparkSession, schemas.CUSTOMER, shop.CUSTOMERS[1:]
    )
    return {
        name: rows(report_df)
        for name, report_df in standard.all_reports(orders_df, customers_df).items()
    }


def test_reports_on_raw_orders_include_every_row(spark):
    assert collect_standard_reports(
        make_dataframe(spark, schemas.ORDER, shop.EXPORT)
    ) == {
        "daily_revenue": [
            (date(2023, 12, 31), 20),
            (date(2024, 1, 1), 111),
            (date(2024, 1, 2), 266.5),
            (date(2024, 1, 3), 0),
            (date(2024, 2, 29), None),
        ],
        "top_products": [(101, 160), (102, 127.5), (103, 120), (None, 10), (104, None)],
        "customer_ltv": [
            (2, 135.5),
            (1, 132),
            (99, 80),
            (3, 60),
            (None, 10),
            (4, None),
        ],
        "region_performance": [("NY", 135.5), ("OR", 132), (None, 60), ("TX", None)],
    }


def test_reports_on_fact_count_each_order_once(spark):
    assert collect_standard_reports(
        current_orders(make_dataframe(spark, schemas.ORDER, shop.HISTORY))
    ) == {
        "daily_revenue": [
            (date(2024, 1, 1), 75.5),
            (date(2024, 1, 2), 246.5),
            (date(2024, 2, 29), None),
            (date(2024, 3, 1), 161),
        ],
        "top_products": [(103, 200), (102, 153), (101, 130), (104, None)],
        "customer_ltv": [(2, 195.5), (1, 106.5), (3, 101), (99, 80), (4, None)],
        "region_performance": [("NY", 195.5), ("OR", 106.5), (None, 101), ("TX", None)],
    }


def test_floating_point_error_does_not_affect_ranking(spark):
    orders = [(None, 1, 0.3), (2, 1, 0.1), (2, 1, 0.2), (1, 1, 0.3)]
    orders_df = make_dataframe(
        spark, "product_id long, qty int, unit_price double", orders
    )
    assert [
        product_id for product_id, _ in rows(standard.top_products(orders_df, k=2))
    ] == [1, 2]


def test_top_products_prunes_columns_and_avoids_global_sort(spark, tables):
    plan = plan_of(queries.top_products(spark, str(tables / "sf0.001")))
    assert "TakeOrderedAndProject" in plan and plan.count("Exchange") == 1
    assert "ReadSchema: struct<product_id:bigint,qty:string,unit_price:string>" in plan


def test_approx_active_customers_is_within_five_percent(data):
    customers_by_period = defaultdict(list)
    for day, customer_id in rows(
        data.sales().select("order_date", "customer_id").dropna()
    ):
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in period_starts.items():
            customers_by_period[period].append(customer_id)

    estimates = rows(queries.approx_active_customers(data.spark, data.folder))
    assert len(estimates) == len(customers_by_period)
    for grain, start_date, order_count, customer_count in estimates:
        assert order_count == len(customers_by_period[grain, start_date])
        assert customer_count == pytest.approx(
            len(set(customers_by_period[grain, start_date])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(data):
    category_by_product = dict(
        rows(data.dim_products().select("product_id", "category"))
    )
    revenues_by_category = defaultdict(list)
    for product_id, revenue in rows(
        data.sales().select("product_id", "revenue").dropna()
    ):
        bisect.insort(
            revenues_by_category[category_by_product.get(product_id)], revenue
        )

    estimates = rows(queries.approx_order_value_quantiles(data.spark, data.folder))
    assert len(estimates) == 3 * len(revenues_by_category)
    for category, percentile, count, value in estimates:
        min_rank = revenues_by_category[category].index(value) + 1
        max_rank = bisect.bisect(revenues_by_category[category], value)
        tolerance = count / 1000 + 1
        assert count == len(revenues_by_category[category])
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_hot_keys_include_all_frequent_values_and_exclude_rare_values(data):
    key_rows = rows(
        data.pooled_orders().selectExpr(*(f"string({name})" for name in KEY_COLUMNS))
    )
    exact_counts = Counter(pair for row in key_rows for pair in zip(KEY_COLUMNS, row))
    hot_keys = rows(find_hot_keys(data.pooled_orders().repartition(20)))

    frequent_keys = {
        pair for pair, count in exact_counts.items() if count >= len(key_rows) / 1000
    }
    assert frequent_keys <= {(column, value) for column, value, _, _ in hot_keys}
    for column, value, estimate, total in hot_keys:
        assert total == len(key_rows)
        assert (
            abs(estimate - exact_counts[column, value])
            <= total / 2000
            <= exact_counts[column, value]
        )
