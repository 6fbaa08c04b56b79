"""Detect hot keys and mitigate data skew in joins."""

import json
from collections import Counter
from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    get_max_partition_bytes,
)

# A key is hot if it has at least half the rows of an average partition, and at least this many.
MIN_HOT_ROWS = 20_000
# Any key outside the 10,000 most frequent accounts for under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
SAMPLE_FRACTION = 0.001
SPLIT_FRACTION = 0.01
_FEWEST_SPLITS, _MOST_SPLITS = 4, 500


def detect_hot_keys(rows: DataFrame, key: str) -> list[Any]:
    """Return the values of `key`, including null, estimated to have too many rows for one task.

    The estimate comes from a sample. It affects only partitioning, never query results.
    """
    row_count, key_counts = estimate_key_counts(rows, key)
    rows_per_partition = row_count / get_shuffle_partitions(rows.sparkSession)
    return [
        value for value, count in key_counts.items() if count >= rows_per_partition / 2
    ]


def estimate_key_counts(rows: DataFrame, key: str) -> tuple[int, dict[Any, int]]:
    """Estimate the total row count and the count of each key with at least `MIN_HOT_ROWS` rows.

    Both come from a sample. A table below that threshold is reported as empty.
    """
    top_counts = (
        sample_for_skew(rows.select(key))
        .rollup(key)
        .agg(F.count("*").alias("_rows"), F.grouping(key).alias("_is_total"))
        .filter(F.col("_rows") >= SAMPLE_FRACTION * MIN_HOT_ROWS)
        .orderBy(F.desc("_is_total"), F.desc("_rows"))
        .take(1 + MAX_HOT_KEYS)
    )
    if not top_counts:
        return 0, {}
    total_row, *key_rows = top_counts
    key_counts = {row[key]: round(row["_rows"] / SAMPLE_FRACTION) for row in key_rows}
    return round(total_row["_rows"] / SAMPLE_FRACTION), key_counts


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. Call this before any expensive parsing."""
    return rows.sample(SAMPLE_FRACTION, seed=0)


def detect_hot_keys_from_splits(sample: DataFrame, key: str) -> list[Any]:
    """Detect hot values of a string key from a few splits of a `sample_for_skew` sample.

    Row sampling saves no I/O on text files, so only evenly spaced splits of the scan are read.
    """
    key_counts, sampled_fraction = _count_keys_in_sampled_splits(sample, key)
    rows_per_partition = key_counts.total() / get_shuffle_partitions(
        sample.sparkSession
    )
    threshold = max(2, sampled_fraction * MIN_HOT_ROWS, rows_per_partition / 2)
    return [
        value
        for value, count in key_counts.most_common(MAX_HOT_KEYS)
        if count >= threshold
    ]


def estimate_row_count_from_splits(sample: DataFrame, key: str) -> int:
    """Estimate a scan's row count using the same sampling as `detect_hot_keys_from_splits`."""
    key_counts, sampled_fraction = _count_keys_in_sampled_splits(sample, key)
    return round(key_counts.total() / sampled_fraction)


def _count_keys_in_sampled_splits(sample: DataFrame, key: str) -> tuple[Counter, float]:
    """Return sampled key counts from evenly spaced splits and the fraction of all rows sampled."""
    spark = sample.sparkSession
    json_rdd = sample.select(key)._jdf.toJSON().toJavaRDD()
    if not (num_splits := json_rdd.getNumPartitions()):
        return Counter(), SAMPLE_FRACTION
    num_sampled = min(
        num_splits,
        _MOST_SPLITS,
        max(_FEWEST_SPLITS, round(num_splits * SPLIT_FRACTION)),
    )
    partition_ids = spark.sparkContext._gateway.new_array(spark._jvm.int, num_sampled)
    for i in range(num_sampled):
        partition_ids[i] = (2 * i + 1) * num_splits // (2 * num_sampled)
    key_counts = Counter(
        record.get(key)
        for split in json_rdd.collectPartitions(partition_ids)
        for record in json.loads(split.toString())
    )
    return key_counts, SAMPLE_FRACTION * num_sampled / num_splits


def isin_null_safe(column: Column, values: Collection[Any]) -> Column:
    """Build an `isin` predicate in which null matches null. The result is never null."""
    non_null_values = [value for value in values if value is not None]
    is_match = column.isNotNull() & column.isin(non_null_values)
    return is_match | column.isNull() if None in values else is_match


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the auto-broadcast threshold."""
    return _estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def fits_one_task(*scans: DataFrame) -> bool:
    """Return whether the scans' combined files fit in one split, so that no key can be hot."""
    return sum(map(_estimate_size_bytes, scans)) <= get_max_partition_bytes(
        scans[0].sparkSession
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup table with few rows per `key`.

    Spark broadcasts a table within the session's threshold, which avoids a shuffle. For larger
    tables, hot keys are salted. Detecting them takes an extra scan of the key column, so pass
    materialized rows, or set `keys_like` to a materialized table with the same key distribution.
    """
    sample_source = rows if keys_like is None else keys_like
    hot_keys = [] if fits_broadcast(table) else detect_hot_keys(sample_source, key)
    return salted_join(rows, table, key, hot_keys, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    hot: Collection[Any],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join `rows` to `table`, salting the `hot` keys to distribute them across all partitions."""
    columns = [*rows.columns, *(name for name in table.columns if name != key)]
    if not hot:
        return rows.join(table, key, how).select(columns)
    num_buckets = F.when(
        isin_null_safe(F.col(key), hot), get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_buckets)
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).select(columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
