"""Tests for run metrics and the number of input scans per run."""

from orderlake import schemas
from orderlake.dataset import Dataset
from orderlake.definitions import load_sql_definition
from orderlake.functions.queries import stamp_run_ts
from orderlake.plans import load, queries
from tests import shop
from tests.compare import assert_same_rows, get_executed_plans, rows, run_sql


def get_expected_counts(folder, fact_sql_name, rejects_sql_name):
    valid_count, rejected_count = (
        len(run_sql(load_sql_definition(name), folder))
        for name in (fact_sql_name, rejects_sql_name)
    )
    return valid_count + rejected_count, valid_count, rejected_count


def test_each_input_row_appears_once_across_fact_and_quarantine(
    spark, tables, at_any_size
):
    dataset = Dataset(spark, str(tables / "sf0.001"))
    run = load.load_batch(lake := dataset.new_lake(), dataset.inputs())
    fact_df = lake.fact.read().select(schemas.ORDER.names)
    rejects_df = lake.quarantine.read().select(schemas.ORDER.names)
    assert_same_rows(fact_df.union(rejects_df), dataset.orders())
    assert (run.total_valid, run.total_invalid) == (fact_df.count(), rejects_df.count())


def test_rebuild_scans_raw_input_once_and_writes_one_intermediate(spark, raw_lake):
    shop.write_both_increments(raw_lake.raw.increments)
    spark.sparkContext.setJobDescription(raw_lake.root)
    try:
        load.rebuild(raw_lake)
    finally:
        spark.sparkContext.setJobDescription(None)

    plans = get_executed_plans(spark, raw_lake.root)
    [scan_plan] = [plan for plan in plans if "Scan csv" in plan]
    assert scan_plan.count("Location: InMemoryFileIndex") == 2
    outputs = ["outcomes", "fact", "quarantine", "report"]
    assert sum("WriteFiles" in plan for plan in plans) == len(outputs)
    assert not [
        plan for plan in plans if "ExistingRDD" in plan or "rangepartitioning" in plan
    ]
