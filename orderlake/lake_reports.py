"""Registry of named reports, audits and models that run on a lake's stored tables."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from orderlake import schemas
from orderlake.audits import history, inputs, outcomes, runs, storage
from orderlake.lake import Lake, RawInputs
from orderlake.models import cancellations, forecasts, recommendations, segments
from orderlake.operators.conform import union_orders, cast_orders
from orderlake.reports import customers, estimates, products, revenue, standard
from orderlake.sources.raw import read_increment_lines, read_increments, read_raw

# Forecast horizon, measured from the first forecast date.
FORECAST_SPAN = timedelta(days=30)

# Reports are lazy: calling one reads only the tables it needs.
ReportFactory = Callable[[], DataFrame]
Reports = dict[str, ReportFactory]


def lake_reports(
    lake: Lake,
    raw: RawInputs,
    as_of: date,
    start_date: date | None = None,
    end_date: date | None = None,
) -> Reports:
    """Return report factories by name.

    `as_of` is the cutoff for scores and models, and the first forecast date. Reports use the
    full history unless `start_date` or `end_date` is given. In that case, only reports and models
    on the fact table are returned, and they list and read only the partitions in that range.
    """
    if start_date or end_date:
        read_fact = partial(
            lake.fact.read_range, start_date or date.min, end_date or date.max
        )
        return _sales_reports(lake, read_fact, as_of) | _model_reports(
            lake, read_fact, as_of, start_date
        )
    fact_reports = _sales_reports(lake, lake.fact.read, as_of) | _model_reports(
        lake, lake.fact.read, as_of, None
    )
    return fact_reports | _auxiliary_table_reports(lake) | _input_reports(lake, raw)


def _sales_reports(lake: Lake, read_fact: ReportFactory, as_of: date) -> Reports:
    read_customers = lake.dim_customers.read
    read_products = lake.dim_products.read
    return {
        "daily_revenue": lambda: standard.daily_revenue(read_fact()),
        "top_products": lambda: standard.top_products(read_fact()),
        "customer_ltv": lambda: standard.customer_ltv(read_fact()),
        "region_performance": lambda: standard.region_performance(
            read_fact(), read_customers()
        ),
        "daily_revenue_by_status": lambda: revenue.daily_revenue_by_status(read_fact()),
        "category_monthly_revenue": lambda: revenue.category_monthly_revenue(
            read_fact(), read_products()
        ),
        "state_revenue_trend": lambda: revenue.state_revenue_trend(
            read_fact(), read_customers()
        ),
        "revenue_cube": lambda: revenue.revenue_cube(
            read_fact(), read_customers(), read_products()
        ),
        "top_products_per_state": lambda: products.top_products_per_state(
            read_fact(), read_customers()
        ),
        "product_abc_classes": lambda: products.product_abc_classes(read_fact()),
        "price_realization": lambda: products.price_realization(
            read_fact(), read_products()
        ),
        "products_bought_next": lambda: products.products_bought_next(read_fact()),
        "product_flow_rank": lambda: products.product_flow_rank(read_fact()),
        "customer_rfm": lambda: customers.customer_rfm(read_fact(), as_of),
        "customer_running_value": lambda: customers.customer_running_value(read_fact()),
        "cohort_value": lambda: customers.cohort_value(read_fact(), read_customers()),
        "order_value_quantiles": lambda: estimates.order_value_quantiles(
            read_fact(), read_products()
        ),
        "orphan_keys": lambda: outcomes.orphan_keys(
            read_fact(), read_customers(), read_products()
        ),
        "repair_undated_orders": lambda: outcomes.repair_undated_orders(read_fact()),
        "fact_file_layout": lambda: storage.file_layout(read_fact()),
    }


def _model_reports(
    lake: Lake, read_fact: ReportFactory, as_of: date, history_start: date | None
) -> Reports:
    read_products = lake.dim_products.read
    forecast_end = as_of + FORECAST_SPAN

    def revenue_forecast() -> DataFrame:
        train_start = history_start or min(
            [as_of - timedelta(days=1), *filter(None, lake.fact.stored_days())]
        )
        return forecasts.revenue_forecast(
            read_fact(), read_products(), train_start, as_of, forecast_end
        )

    return {
        "customer_segments": lambda: segments.customer_segments(
            customers.compute_rfm_metrics(read_fact(), as_of)
        ),
        "revenue_forecast": revenue_forecast,
        "customer_value_forecast": lambda: forecasts.customer_value_forecast(
            read_fact(), as_of, forecast_end
        ),
        "cancellation_risk": lambda: cancellations.cancellation_risk(
            read_fact(), read_products(), as_of
        ),
        "product_recommendations": lambda: recommendations.product_recommendations(
            read_fact(), read_products(), as_of
        ),
    }


def _auxiliary_table_reports(lake: Lake) -> Reports:
    return {
        "active_customers": lambda: estimates.active_customers(
            lake.buyer_sketches.read()
        ),
        "latest_quality_report": lambda: runs.latest_quality_report(
            lake.quality_reports.read()
        ),
        "quality_trend": lambda: runs.quality_trend(lake.quality_reports.read()),
        "reject_causes": lambda: outcomes.reject_causes(
            lake.quarantine.read(), "run_id"
        ),
    }


def _input_reports(lake: Lake, raw: RawInputs) -> Reports:
    spark = lake.spark

    def read_raw_orders() -> DataFrame:
        return read_raw(spark, raw.orders, schemas.RAW_ORDER, raw.multiline)

    def read_raw_customers() -> DataFrame:
        return read_raw(spark, raw.customers, schemas.CUSTOMER, raw.multiline)

    def read_raw_products() -> DataFrame:
        return read_raw(spark, raw.products, schemas.PRODUCT, raw.multiline)

    def read_raw_increments() -> DataFrame:
        return read_increments(spark, raw.increments)

    def read_all_orders() -> DataFrame:
        return union_orders(read_raw_orders(), read_raw_increments())

    return {
        "raw_order_profile": lambda: inputs.raw_order_profile(read_raw_orders()),
        "heavy_keys": lambda: inputs.find_hot_keys(read_all_orders()),
        "dimension_conflicts": lambda: inputs.dimension_conflicts(
            read_raw_customers(), read_raw_products()
        ),
        "increment_file_audit": lambda: inputs.increment_file_audit(
            read_raw_increments()
        ),
        "arrival_lateness": lambda: inputs.arrival_lateness(read_raw_increments()),
        "increment_schema_drift": lambda: inputs.increment_schema_drift(
            read_increment_lines(spark, raw.increments)
        ),
        "validation_policy_counts": lambda: outcomes.policy_counts(read_all_orders()),
        "source_outcomes": lambda: outcomes.outcomes_by_source(read_all_orders()),
        "revenue_reconciliation": lambda: outcomes.revenue_reconciliation(
            cast_orders(read_raw_orders())
        ),
        "reused_order_ids": lambda: outcomes.reused_order_ids(read_all_orders()),
        "order_version_history": lambda: history.order_version_history(
            read_all_orders()
        ),
        "status_transitions": lambda: history.status_transition_stats(
            read_all_orders()
        ),
        "fact_change_feed": lambda: history.fact_change_feed(read_all_orders()),
        "upsert_day_changes": lambda: history.upsert_day_changes(read_all_orders()),
        "linked_customer_ltv": lambda: customers.linked_customer_ltv(
            lake.fact.read(), read_raw_customers()
        ),
    }
