"""Tests for skew-handling operators that distribute a hot key's rows across tasks."""

import itertools
import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from orderlake.operators import key_set, running, skew
from orderlake.operators.key_set import KeySet
from orderlake.operators.versions import flag_latest_version
from tests.compare import row_multiset, make_dataframe, plan_of, rows
from tests.settings import session_settings

ROW_COUNT = 600_000


@pytest.fixture
def crowded(spark):
    """Yield a skewed DataFrame (key 0 has a third of the rows) with auto-broadcast and AQE off."""
    key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(1 + F.col("id") % 4_999).alias("key")
    )
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, overrides | {"spark.sql.shuffle.partitions": "32"}):
        yield spark.range(ROW_COUNT, numPartitions=16).select(key, "id")


def largest_task_share(df):
    partition_sizes = [
        size for _, size in rows(df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == ROW_COUNT
    return max(partition_sizes) / ROW_COUNT


def test_detects_hot_keys_including_null(crowded):
    assert skew.detect_hot_keys(crowded, "key") == [0]
    assert skew.detect_hot_keys(crowded.replace(0, None), "key") == [None]
    assert skew.detect_hot_keys(crowded, "id") == []


def test_detects_hot_keys_from_sampled_splits(spark):
    def find_hot_keys(key_expr):
        partition_guard = F.assert_true(
            F.spark_partition_id().isin(5, 15, 25, 35)
        ).isNull()
        df = spark.range(4_000_000, numPartitions=40).filter(partition_guard)
        return skew.detect_hot_keys_from_splits(
            skew.sample_for_skew(df).selectExpr(f"{key_expr} AS key"), "key"
        )

    assert find_hot_keys("if(id % 3 = 0, 'a, \"b\"', string(id))") == ['a, "b"']
    assert find_hot_keys("if(id < 1300000, NULL, string(id))") == [None]
    assert find_hot_keys("string(id)") == []


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_distributes_hot_key(spark, crowded, hot_key):
    lookup_df = spark.range(5_000).selectExpr("id AS key", "-id AS label")
    joined_df = skew.lookup_join(
        crowded.replace(0, hot_key, "key"), lookup_df, "key", "left"
    )
    assert largest_task_share(joined_df.filter("label <=> -key")) < 0.2


def test_salted_join_is_correct_after_shuffle_output_loss(spark, crowded):
    shuffled_df = crowded.filter("id < 30000").repartition(5, "id")
    joined_df = skew.salted_join(
        shuffled_df, spark.range(5_000).toDF("key"), "key", hot=[0]
    )
    ids_rdd = joined_df.select("id").rdd
    sc = spark.sparkContext
    partition_ids = list(range(ids_rdd.getNumPartitions()))

    before_loss = sc.runJob(ids_rdd, list, partition_ids[::2])
    # Simulate executor loss by unregistering its map outputs, as Spark does.
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    after_loss = sc.runJob(ids_rdd, list, partition_ids[1::2])
    assert sorted(row.id for row in before_loss + after_loss) == list(range(30_000))


def test_flag_latest_version_distributes_hot_key(crowded):
    flagged_df = flag_latest_version(crowded, "key", ["id"], "is_last", hot=[0])
    assert largest_task_share(flagged_df) < 0.2
    assert rows(flagged_df.filter("is_last AND key = 0").select("id")) == [
        (ROW_COUNT - 3,)
    ]


def test_window_measures_distribute_hot_key(crowded):
    numbered_df = running.add_window_measures(
        crowded, ["key"], ["id"], {"n": running.row_number()}
    )
    assert largest_task_share(numbered_df.filter("key <> 0 OR n = id / 3 + 1")) < 0.2


@pytest.mark.parametrize("group", [["team"], []])
def test_window_measures_match_python_reference(spark, at_any_size, group):
    rng = random.Random(1)
    positions = rng.sample([None, *range(199)], 200)
    input_rows = [
        (rng.choice([None, None, "a", "b"]), position, rng.choice([None, 1, 5]))
        for position in positions
    ]
    input_rows.append(("alone", 500, None))

    def get_group_key(row):
        return str(row[0]) if group else ""

    expected = []
    sorted_rows = sorted(
        input_rows, key=lambda row: (get_group_key(row), row[1] is not None, row[1])
    )
    for _, group_rows in itertools.groupby(sorted_rows, get_group_key):
        group_rows = list(group_rows)
        values = [None, *(value for _, _, value in group_rows), None]
        for n, row in enumerate(group_rows, start=1):
            running_sum, group_sum = (
                sum(filter(None, frame)) or None for frame in (values[: n + 1], values)
            )
            expected.append(
                (*row, n, running_sum, group_sum, values[n - 1], values[n + 1])
            )

    measures = {
        "n": running.row_number(),
        "so_far": running.running_sum("value"),
        "total": running.group_sum("value"),
        "before": running.lag_value("value"),
        "after": running.lead_value("value"),
    }
    input_df = make_dataframe(spark, "team string, place int, value int", input_rows)
    assert row_multiset(
        running.add_window_measures(input_df, group, ["place"], measures)
    ) == row_multiset(expected)


@pytest.mark.parametrize("size", [0, 5, 300])
def test_key_set_splits_matched_and_unmatched_rows_exactly(spark, at_any_size, size):
    all_rows = [(None,), ("",), *((str(i),) for i in range(3_000))]
    selected_rows = all_rows[::7][:size]
    keys = KeySet.of(make_dataframe(spark, "id string", selected_rows * 2), "id")
    df = make_dataframe(spark, "id string", all_rows)
    assert row_multiset(keys.matching(df)) == row_multiset(selected_rows)
    assert row_multiset(keys.others(df)) == row_multiset(all_rows) - row_multiset(
        selected_rows
    )
    assert keys.candidates(df).count() < size + 60


def test_key_set_is_exact_beyond_max_filter_size(spark, as_if_large):
    with patch.object(key_set, "MAX_FILTER_WORDS", 2):
        matched_df = KeySet.of(spark.range(0, 500, 5), "id").matching(spark.range(500))
        assert "Broadcast" not in plan_of(matched_df)
        assert row_multiset(matched_df) == row_multiset((i,) for i in range(0, 500, 5))


def test_small_key_set_is_pushed_down_to_file_scan(spark, fact_lake):
    keys = KeySet.of(
        make_dataframe(spark, "order_id string", [("3",), ("4",)]), "order_id"
    )
    assert (
        "In(order_id"
        in plan_of(keys.matching(fact_lake.fact.read())).split("PushedFilters")[1]
    )


def test_key_set_does_not_broadcast_when_auto_broadcast_is_disabled(spark, crowded):
    matched_df = KeySet.of(spark.range(0, 500, 5), "id").matching(spark.range(500))
    assert "Broadcast" not in plan_of(matched_df) and matched_df.count() == 100
