"""Tests for the lake's table types and the shared checkpoint directory."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlake import schemas
from orderlake.audits.storage import file_layout
from orderlake.checkpoints import get_checkpoint_dir
from orderlake.operators.cleaning import current_orders
from orderlake.session import CHECKPOINT_DIR_KEY, ensure_local_checkpoint_dir
from orderlake.sources.bucketed import BucketedTable
from orderlake.sources.tables import RunLog, SnapshotTable
from tests.compare import (
    row_multiset,
    get_data_file_mtimes,
    make_dataframe,
    plan_of,
    rows,
)
from tests.settings import session_settings
from tests.shop import Order

ID_SCHEMA = StructType([StructField("id", LongType())])


def test_read_range_lists_and_reads_only_partitions_in_range(fact_lake):
    partitions_in_range = ("year=2023/month=12/day=31/", "year=2024/month=1/day=1/")
    for name in get_data_file_mtimes(fact_lake.fact.path):
        if not name.startswith(partitions_in_range):
            Path(fact_lake.fact.path, name).write_text("damage made up for the test")
    range_df = fact_lake.fact.read_range(date(2023, 12, 24), date(2024, 1, 1))
    assert row_multiset(range_df.select("order_id")) == row_multiset(
        [("1",), ("2",), (None,)]
    )
    assert len(range_df.inputFiles()) == 2 and "InMemoryFileIndex(2 paths)" in plan_of(
        range_df
    )
    assert (
        fact_lake.fact.read_range(date.min, date(2000, 1, 1)).schema == range_df.schema
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake):
    orders = [Order(str(i)) for i in range(4_000)]
    orders.append(Order("quiet", order_ts="2024-01-03T00:00:00Z"))
    fact_df = (
        current_orders(make_dataframe(spark, schemas.ORDER, orders))
        .repartition(8)
        .checkpoint()
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}
    ):
        lake.fact.replace(fact_df)

    large_partition, small_partition = rows(
        file_layout(lake.fact.read()).orderBy("order_date")
    )
    file_sizes = [
        path.stat().st_size for path in Path(lake.fact.path).glob("*/*/day=2/part-*")
    ]
    assert large_partition == (
        date(2024, 1, 2),
        4_000,
        8,
        sum(file_sizes),
        max(file_sizes),
    )
    assert small_partition[1:3] == (1, 1)


def test_replace_days_drops_emptied_partitions_and_preserves_others(spark, fact_lake):
    fact = fact_lake.fact
    mtimes_before = get_data_file_mtimes(fact_lake.fact.path)
    staging_table = replace(fact, path=fact_lake.path("staged"))
    staging_table.replace(
        current_orders(make_dataframe(spark, schemas.ORDER, [Order("new")]))
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        fact.replace_days(
            staging_table, {None, date(2024, 1, 1), date(2024, 1, 2), date(1999, 1, 1)}
        )

    assert fact.stored_days() == {
        date(2023, 12, 31),
        date(2024, 1, 2),
        date(2024, 2, 29),
    }
    assert row_multiset(fact.read().select("order_id")) == row_multiset(
        [("1",), ("new",), ("13",)]
    )
    assert len(mtimes_before.items() & get_data_file_mtimes(fact.path).items()) == 2


def test_run_log_retry_overwrites_only_its_own_run(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"), ID_SCHEMA)
    assert log.read().isEmpty() and not log.has_run("007")
    for i, run_id in enumerate(["007", "b", "b"]):
        log.append(spark.range(i, i + 1), run_id)
    assert row_multiset(log.read()) == row_multiset([(0, "007"), (2, "b")])
    assert log.has_run("007")


@pytest.mark.parametrize("run_id", ["", "..", "a/../b", "*"])
def test_run_log_rejects_path_unsafe_run_ids(spark, tmp_path, run_id):
    with pytest.raises(ValueError, match="run id"):
        RunLog(spark, str(tmp_path), ID_SCHEMA).append(spark.range(1), run_id)


def test_snapshot_table_builds_on_previous_version_and_survives_failed_write(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), ID_SCHEMA)
    for i in range(4):
        table.replace(table.read().union(spark.range(i, i + 1)), last=i)
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().filter(F.assert_true(F.col("id") < 3, "stopped").isNull())
        )

    version, snapshot_df, metadata = table.current()
    assert (version, metadata) == (4, {"last": 3})
    assert row_multiset(snapshot_df) == row_multiset([(0,), (1,), (2,), (3,)])


def test_bucketed_table_rewrites_only_specified_buckets(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path), ID_SCHEMA, workings=StructType(), key="id"
    )
    table.replace(spark.range(100))
    files_before = set(table.read().inputFiles())
    buckets = table.buckets_of(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        table.replace_buckets(
            spark.range(1).filter(F.raise_error("stopped").isNull()), buckets
        )
    for _ in range(2):
        table.replace_buckets(table.read_buckets(buckets).filter("id > 0"), buckets)
    assert row_multiset(table.read()) == row_multiset(spark.range(1, 100))
    assert len(files_before - set(table.read().inputFiles())) == 1

    # The bucket's next subdirectory still holds stale data from the first write; it must not reappear.
    table.replace_buckets(table.read_buckets(buckets).filter("id < 0"), buckets)
    assert table.read_buckets(buckets).isEmpty() and not table.read().isEmpty()


def test_local_session_gets_temporary_checkpoint_dir_only_on_request():
    local_spark = Mock(conf={})
    local_spark.sparkContext.master = "local[2]"
    local_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(local_spark)
    with patch("tempfile.mkdtemp", return_value="a new folder"):
        ensure_local_checkpoint_dir(local_spark)
    local_spark.sparkContext.setCheckpointDir.assert_called_once_with("a new folder")


def test_cluster_session_requires_configured_checkpoint_dir():
    cluster_spark = Mock(conf={})
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    ensure_local_checkpoint_dir(cluster_spark)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_spark)

    cluster_spark.conf[CHECKPOINT_DIR_KEY] = "hdfs:///shared"
    with patch("orderlake.checkpoints.qualified", return_value="hdfs://cluster/shared"):
        get_checkpoint_dir(cluster_spark)
    cluster_spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
