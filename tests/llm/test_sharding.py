"""Tests for shard balance, contiguous positions and minimal data movement on rebalance."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.numbering import with_position
from orderlake.llm.sharding import (
    ShardMaps,
    rebalance_slots,
    shard_manifest,
    write_shards,
)
from tests.compare import row_multiset, make_dataframe, plan_of, rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    PYTHON_OPERATORS,
    make_documents,
    generate_prose,
)
from tests.settings import session_settings


def assert_balanced_and_contiguous(assignments_df, num_shards):
    sizes, positions = Counter(), defaultdict(list)
    for shard, position, size in rows(assignments_df):
        sizes[shard] += size
        positions[shard].append(position)
    assert sorted(sizes) == list(range(num_shards))
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(
        sorted(indices) == list(range(len(indices))) for indices in positions.values()
    )


def test_document_shards_balances_eight_shards_without_python_udfs(spark, tables):
    data_dir = str(tables / "sf0.01")
    assignments_df = queries.document_shards(spark, data_dir)
    assert not [name for name in PYTHON_OPERATORS if name in plan_of(assignments_df)]
    assert_balanced_and_contiguous(assignments_df.select("shard", "slot", "size"), 8)
    assert row_multiset(
        assignments_df.select("doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == row_multiset(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in corpus.read_rows(data_dir, "documents", "doc_id", "text")
    )
    assert len(row_multiset(assignments_df.select("text_crc32", "shard"))) == len(
        row_multiset(assignments_df.select("text_crc32"))
    )


def test_heavily_duplicated_text_is_split_across_shards(spark, tmp_path):
    texts = [generate_prose(30, i if i % 3 else "copied") for i in range(3_000)]
    manifest_df = shard_manifest(
        make_documents(spark, texts), ShardMaps(spark, str(tmp_path)), 8
    )
    assert_balanced_and_contiguous(manifest_df.select("shard", "position", "size"), 8)


def test_adding_shard_moves_minimal_data_and_preserves_map_history(spark, tmp_path):
    docs_df = make_documents(
        spark, [generate_prose(5 + i % 50, i) for i in range(3_000)]
    )
    shard_maps = ShardMaps(spark, str(tmp_path))
    initial_df, rerun_df, expanded_df = (
        shard_manifest(docs_df, shard_maps, num_shards) for num_shards in (8, 8, 9)
    )
    assert row_multiset(initial_df.drop("map_version")) == row_multiset(
        rerun_df.drop("map_version")
    )
    assert_balanced_and_contiguous(expanded_df.select("shard", "position", "size"), 9)
    old_assignments, new_assignments = (
        row_multiset(df.select("doc_id", "shard", "size"))
        for df in (initial_df, expanded_df)
    )
    moved = new_assignments - old_assignments
    assert (
        sum(size for *_, size in moved)
        < 0.13 * initial_df.groupBy().sum("size").first()[0]
    )
    assert (
        shard_maps.read(1).shards,
        shard_maps.latest().version,
        shard_maps.read(4),
    ) == (8, 3, None)


def test_rebalance_reassigns_only_slots_of_removed_shards():
    rng = random.Random(0)
    sizes = [rng.randrange(1_000) for _ in range(4_096)]
    before = rebalance_slots([slot % 8 for slot in range(4_096)], sizes, 8)
    after = rebalance_slots(before, sizes, 5)
    assert set(after) == set(range(5))
    assert all(old == new for old, new in zip(before, after) if old < 5)


def test_written_shards_match_manifest_for_edge_case_rows(spark, tmp_path):
    input_rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "same"),
        (3, "same"),
        (4, "long " * 500_000),
    ]
    docs_df = make_dataframe(spark, DOCUMENT_SCHEMA, input_rows)
    docs_df = corpus.add_placeholder_columns(docs_df, "size shard position _lane count")
    shard_maps = ShardMaps(spark, str(tmp_path / "maps"))
    manifest_df = shard_manifest(docs_df, shard_maps, 3)
    assert row_multiset(manifest_df.select("doc_id", "size")) == row_multiset(
        [(1, 1), (2, 1), (None, 3), (3, 5), (3, 5), (4, 2_500_001)]
    )
    assert len(row_multiset(manifest_df.select("shard", "position"))) == len(input_rows)

    write_shards(docs_df, shard_maps.latest(), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(written_df.select("doc_id", "shard")) == row_multiset(
        manifest_df.select("doc_id", "shard")
    )
    with pytest.raises(ValueError, match="at least one shard"):
        shard_manifest(docs_df, shard_maps, 0)


def test_with_position_avoids_skew_and_is_independent_of_partitioning(spark):
    df = spark.range(30_000).withColumn("team", F.least(F.col("id"), F.lit(2)))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_position(df, "team", 3, ["id"])
        partition_sizes = row_multiset(
            numbered_df.filter("position >= 0").select(F.spark_partition_id())
        )
        assert max(partition_sizes.values()) < 6_000
    assert row_multiset(numbered_df) == row_multiset(
        with_position(df.repartition(5), "team", 3, ["id"])
    )
