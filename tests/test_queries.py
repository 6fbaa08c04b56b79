"""Every ready-made query against the plain SQL that states what it returns."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from orderlake.definitions import load_sql_definition
from orderlake.registry import QUERIES
from tests.awkward import generate_dirty_tables, write_dataset
from tests.compare import assert_same_rows, get_executed_plans, plan_of, rows, run_sql
from tests.settings import large_data_paths

# SQL definitions are named after their output, which can differ from the query name.
SQL_NAME_BY_QUERY = {
    "align_schema": "typed_increments",
    "backfill_date_range": "backfilled_days",
    "batch_keep_extra_columns": "fact_with_landing_times",
    "batch_to_curated": "export_fact",
    "build_dim_customers": "dim_customers",
    "build_dim_products": "dim_products",
    "cast_measures": "typed_export",
    "compact_increments": "landing_day_totals",
    "compact_quarantine": "counted_rejects",
    "date_from_prefix": "report_dates",
    "date_parts": "order_partitions",
    "dedup_customers": "dim_customers",
    "dedup_latest": "export_fact",
    "dedup_products": "dim_products",
    "filter_invalid_orders": "invalid_export_rows",
    "filter_nonempty_ts": "export_rows_with_time",
    "filter_valid_orders": "valid_export_rows",
    "incremental_rebuild": "merged_fact",
    "incremental_upsert": "merged_fact",
    "join_orders_customers": "export_rows_with_state",
    "land_increments": "landed_batches",
    "line_revenue": "line_revenues",
    "order_date": "order_dates",
    "order_quarantine": "export_rejects",
    "parse_order_ts": "order_instants",
    "project_common_columns": "increment_records",
    "quality_counts": "export_counts",
    "rebuild_from_compacted": "fact_with_superseded_lines",
    "rebuild_from_files": "fact_from_lines",
    "refresh_lake_and_reports": "stacked_reports",
    "register_tables": "table_row_counts",
    "repair_undated_orders": "repaired_order_times",
    "replay_quarantine": "fact_with_mended_rejects",
    "reports_for_date_range": "stacked_reports_for_range",
    "revenue_by_key": "revenue_per_customer",
    "scan_csv_orders": "csv_orders",
    "scan_csv_table": "export_rows",
    "scan_date_range": "fact_in_date_range",
    "scan_json_increments": "json_orders",
    "scan_optional_source": "export_with_source",
    "sink_dimension": "dim_customers",
    "sink_json_increment": "single_landed_batch",
    "sink_partitioned_fact": "export_fact",
    "sink_quality_report": "export_counts",
    "sink_quarantine": "rule_failures",
    "sort_report": "revenue_per_product",
    "stream_customer_ltv": "customer_totals",
    "stream_daily_revenue": "daily_totals",
    "stream_drop_redeliveries": "distinct_records",
    "stream_hourly_revenue": "hourly_intake",
    "stream_increments": "merged_fact",
    "stream_overdue_orders": "overdue_orders",
    "stream_quarantine": "rejected_lines",
    "stream_region_performance": "state_intake",
    "superseded_rows": "superseded_export_rows",
    "tag_source": "orders_with_source",
    "union_base_increments": "pooled_orders",
    "union_rejects": "merged_rejects",
}
# ML, approximate or clock-dependent queries. Each has dedicated tests.
QUERIES_WITHOUT_SQL = {
    "approx_active_customers",
    "approx_heavy_keys",
    "approx_order_value_quantiles",
    "cancellation_risk",
    "customer_segments",
    "customer_value_forecast",
    "fact_file_layout",
    "product_flow_rank",
    "product_recommendations",
    "quality_report",
    "revenue_forecast",
    "stamp_run_ts",
}
SORTED_QUERIES = {
    "curated_daily_revenue",
    "customer_ltv",
    "daily_revenue",
    "region_performance",
    "sort_report",
    "top_products",
}
JOB_LABEL = "ready-made query"
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def check(spark, name: str, folder: str) -> None:
    spark.sparkContext.setJobDescription(JOB_LABEL)
    result_df = QUERIES[name](spark, folder)
    plan = plan_of(result_df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    if name in QUERIES_WITHOUT_SQL:
        rows(result_df)
    else:
        expected = run_sql(
            load_sql_definition(SQL_NAME_BY_QUERY.get(name, name)), folder
        )
        assert_same_rows(result_df, expected, ordered=name in SORTED_QUERIES)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark, tables, tmp_path_factory) -> dict[str, Future]:
    """Check the selected queries on one dataset concurrently, as they mostly wait on Spark."""
    dataset_name = request.param
    if dataset_name == "sample":
        folder = str(tables / "sf0.001")
    else:
        table_data = generate_dirty_tables() if dataset_name == "awkward" else {}
        folder = write_dataset(tmp_path_factory.mktemp(dataset_name), **table_data)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [
        case["name"]
        for case in cases
        if case["checks"] == dataset_name and "name" in case
    ]
    settings_context = (
        large_data_paths(spark) if dataset_name == "awkward" else nullcontext()
    )
    with settings_context, ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, spark, name, folder) for name in query_names}


def test_executed_plans_have_no_cartesian_joins_or_python_udfs(spark, checks):
    """Check all executed plans, including writes and checkpoints run while building a query."""
    plans = get_executed_plans(spark, JOB_LABEL)
    assert (
        any("WriteFiles" in plan for plan in plans) or "batch_to_curated" not in checks
    )
    assert not [
        plan for plan in plans for operator in FORBIDDEN_OPERATORS if operator in plan
    ]
