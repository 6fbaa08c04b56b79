"""Tests for the models on a holdout month, against naive baselines and on minimal data."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.checkpoints import materialize
from orderlake.dataset import Dataset
from orderlake.models import recommendations
from orderlake.models.cancellations import cancellation_risk
from orderlake.models.forecasts import customer_value_forecast, revenue_forecast
from orderlake.models.queries import FIRST_DAY, LAST_DAY, TRAIN_FROM
from orderlake.models.recommendations import product_recommendations
from orderlake.models.segments import MEASURES, customer_segments
from orderlake.operators.cleaning import current_orders
from orderlake.reports.customers import compute_rfm_metrics
from tests import shop
from tests.awkward import generate_dirty_tables, write_dataset
from tests.compare import make_dataframe, rows
from tests.shop import Order

CUSTOMER_RFM_SCHEMA = (
    "customer_id long, recency_days int, order_count long, lifetime_value double"
)

# Each model's output without its ground-truth columns.
PREDICTORS = {
    "revenue": lambda fact_df, products_df: revenue_forecast(
        fact_df, products_df, TRAIN_FROM, FIRST_DAY, LAST_DAY
    ).drop("actual_revenue"),
    "value": lambda fact_df, _: customer_value_forecast(
        fact_df, FIRST_DAY, LAST_DAY
    ).select("customer_id", "predicted_value"),
    "risk": lambda fact_df, products_df: cancellation_risk(
        fact_df, products_df, FIRST_DAY
    ).drop("cancelled"),
    "products": lambda fact_df, products_df: product_recommendations(
        fact_df, products_df, FIRST_DAY
    ),
}


def build_star_schema(spark, folder):
    dataset = Dataset(spark, str(folder))
    return materialize(dataset.fact()), materialize(dataset.dim_products())


@pytest.fixture(scope="module")
def sample(spark, tables):
    return build_star_schema(spark, tables / "sf0.01")


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return build_star_schema(
        spark,
        write_dataset(tmp_path_factory.mktemp("awkward"), **generate_dirty_tables()),
    )


def collect_predictions(model, fact_df, products_df):
    return {
        tuple(key): value
        for *key, value in rows(PREDICTORS[model](fact_df, products_df))
    }


def products_per_customer(df):
    products_by_customer = defaultdict(set)
    for customer_id, product_id in rows(df.select("customer_id", "product_id")):
        products_by_customer[customer_id].add(product_id)
    return products_by_customer


def test_segments_are_compact_and_customers_match_nearest_centroid(sample):
    segments_pdf = customer_segments(
        compute_rfm_metrics(sample[0], date(2024, 4, 1))
    ).toPandas()
    features = np.log1p(segments_pdf[list(MEASURES)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.3 * (features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    "kinds", [[(1, 1, 5.0)], [(1, 1, -5.0), (90, 1, 0.0), (1, 1, 1e300)]]
)
def test_identical_customers_share_segment_with_few_distinct_profiles(spark, kinds):
    rfm_df = make_dataframe(
        spark,
        CUSTOMER_RFM_SCHEMA,
        [(customer_id, *profile) for customer_id, profile in enumerate(kinds * 3)],
    )
    assignments = set(rows(customer_segments(rfm_df).drop("customer_id")))
    assert (
        len(assignments) == len({segment for *_, segment in assignments}) == len(kinds)
    )


def test_revenue_forecast_beats_daily_average_baseline(sample):
    fact_df, products_df = sample
    train_df = fact_df.where(
        (fact_df.order_date >= TRAIN_FROM) & (fact_df.order_date < FIRST_DAY)
    )
    category_revenue_df = (
        train_df.join(products_df, "product_id", "left")
        .groupBy("category")
        .sum("revenue")
    )
    train_days = (FIRST_DAY - TRAIN_FROM).days
    baseline = {
        category: (total or 0) / train_days
        for category, total in rows(category_revenue_df)
    }

    forecast_rows = rows(
        revenue_forecast(fact_df, products_df, TRAIN_FROM, FIRST_DAY, LAST_DAY)
    )
    assert len(forecast_rows) == 31 * len(baseline)
    model_error = sum(
        abs(forecast - actual) for _, _, forecast, actual in forecast_rows
    )
    assert model_error < sum(
        abs(baseline[category] - actual) for category, _, _, actual in forecast_rows
    )


def test_customer_value_forecast_beats_previous_month_baseline(sample):
    fact_df, _ = sample
    february_revenue_df = (
        fact_df.where("year = 2024 AND month = 2").groupBy("customer_id").sum("revenue")
    )
    baseline = defaultdict(float, rows(february_revenue_df.dropna()))
    forecast_pdf = customer_value_forecast(fact_df, FIRST_DAY, LAST_DAY).toPandas()

    assert forecast_pdf.predicted_value.sum() == pytest.approx(
        forecast_pdf.actual_value.sum(), rel=0.15
    )
    model_error = (forecast_pdf.predicted_value - forecast_pdf.actual_value).abs().sum()
    assert (
        model_error
        < (forecast_pdf.customer_id.map(baseline) - forecast_pdf.actual_value)
        .abs()
        .sum()
    )


def test_historical_and_actual_values_match_revenue_sums(awkward):
    fact_df, products_df = awkward
    category_by_product = dict(rows(products_df.select("product_id", "category")))
    past_revenue = Counter()
    holdout_revenue = Counter()
    daily_revenue = Counter()
    sales_df = fact_df.select("customer_id", "product_id", "order_date", "revenue")
    for customer_id, product_id, day, revenue in rows(
        sales_df.where(sales_df.order_date <= LAST_DAY)
    ):
        (past_revenue if day < FIRST_DAY else holdout_revenue)[customer_id] += (
            revenue or 0
        )
        daily_revenue[category_by_product.get(product_id), day] += revenue or 0

    value_rows = rows(
        customer_value_forecast(fact_df, FIRST_DAY, LAST_DAY).drop("predicted_value")
    )
    assert sorted(value_rows) == sorted(
        (customer_id, past_revenue[customer_id], holdout_revenue[customer_id])
        for customer_id in past_revenue
    )
    revenue_rows = rows(
        revenue_forecast(fact_df, products_df, TRAIN_FROM, FIRST_DAY, LAST_DAY)
    )
    assert all(
        actual == daily_revenue[category, day]
        for category, day, _, actual in revenue_rows
    )


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(sample):
    scored_pdf = (
        cancellation_risk(*sample, FIRST_DAY).dropna(subset="cancelled").toPandas()
    )
    cancelled_count = scored_pdf.cancelled.sum()
    completed_count = (~scored_pdf.cancelled).sum()
    u_statistic = (
        scored_pdf.risk.rank()[scored_pdf.cancelled].sum()
        - cancelled_count * (cancelled_count + 1) / 2
    )
    assert u_statistic / (cancelled_count * completed_count) >= 0.65
    assert scored_pdf.risk.mean() == pytest.approx(
        scored_pdf.cancelled.mean(), abs=0.03
    )


def test_recommendations_beat_popularity_baseline(sample):
    fact_df, products_df = sample
    past_purchases = products_per_customer(
        fact_df.where(fact_df.order_date < FIRST_DAY)
    )
    holdout_purchases = products_per_customer(
        fact_df.where(fact_df.order_date.between(FIRST_DAY, LAST_DAY))
    )
    recommended = products_per_customer(
        product_recommendations(fact_df, products_df, FIRST_DAY)
    )
    customer_counts = Counter(
        product_id for purchased in past_purchases.values() for product_id in purchased
    )
    best_sellers = sorted(
        customer_counts,
        key=lambda product_id: (-customer_counts[product_id], product_id),
    )

    model_hits = baseline_hits = 0
    for customer_id, purchased in past_purchases.items():
        candidates = [
            product_id for product_id in best_sellers if product_id not in purchased
        ]
        model_hits += not holdout_purchases[customer_id].isdisjoint(
            recommended[customer_id]
        )
        baseline_hits += not holdout_purchases[customer_id].isdisjoint(candidates[:10])
    assert model_hits > baseline_hits


def test_recommends_up_to_ten_unpurchased_products_per_customer(
    awkward, as_if_large, monkeypatch
):
    monkeypatch.setattr(recommendations, "_BLOCK", 4)
    fact_df, products_df = awkward
    past_purchases = products_per_customer(
        fact_df.where(fact_df.order_date < FIRST_DAY)
    )
    catalogue = set().union(*past_purchases.values())
    predictions = collect_predictions("products", fact_df, products_df)

    for customer_id, purchased in past_purchases.items():
        ranks = range(1, min(10, len(catalogue - purchased)) + 1)
        recommended = {predictions.pop((customer_id, rank)) for rank in ranks}
        assert len(recommended) == len(ranks) and recommended <= catalogue - purchased
    assert not predictions


@pytest.mark.parametrize("model", PREDICTORS)
def test_holdout_data_does_not_leak_into_predictions(awkward, model):
    fact_df, products_df = awkward
    overrides = (
        {"status": "CANCELLED"}
        if model == "risk"
        else {"revenue": 1e6, "product_id": 5}
    )
    is_holdout = F.col("order_date") >= FIRST_DAY
    modified_columns = {
        name: F.when(is_holdout, v).otherwise(F.col(name))
        for name, v in overrides.items()
    }
    expected = pytest.approx(collect_predictions(model, fact_df, products_df))
    assert (
        collect_predictions(model, fact_df.withColumns(modified_columns), products_df)
        == expected
    )


@pytest.mark.parametrize("model", PREDICTORS)
def test_predictions_are_finite_on_small_dataset_with_extreme_values(spark, model):
    prices = [None, -5.0, 0.0, 1e308, 1e307, 3.0]
    status_by_day = {
        "2024-01-05": "CANCELLED",
        "2024-02-05": "COMPLETED",
        "2024-03-31": "",
    }
    orders = [
        Order(f"{day}-{n}", n % 3, 101 + n, f"{day}T00:00:00Z", 5, price, status)
        for day, status in status_by_day.items()
        for n, price in enumerate(prices)
    ]
    fact_df = current_orders(make_dataframe(spark, schemas.ORDER, orders))
    values = collect_predictions(
        model, fact_df, make_dataframe(spark, schemas.PRODUCT, shop.PRODUCTS[1:])
    ).values()
    assert values and all(math.isfinite(value) and value >= 0 for value in values)
