"""Repartition by row count, so that more data means more partitions rather than larger ones.

Spark sizes tasks by compressed bytes. Narrow rows compress so well that a single task may end up
sorting or hashing many millions of them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.skew import estimate_key_counts
from orderlake.session import get_shuffle_partitions

ROWS_PER_TASK = 500_000
# Ranking this many orders uses about 550 MB per task.
ROWS_PER_SORT = 1_500_000


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys` into enough partitions for about `row_count` rows."""
    num_partitions = math.ceil(row_count / ROWS_PER_TASK)
    if num_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_partitions, get_shuffle_partitions(rows.sparkSession)), *keys
    )


def spread_for_sort(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition for a window over `keys` if the session's shuffle partitions would spill."""
    num_partitions = math.ceil(row_count / ROWS_PER_SORT)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > get_shuffle_partitions(rows.sparkSession)
        else rows
    )


def repartition_for_aggregation(
    rows: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    *,
    fan_out: int = 1,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Repartition by size for summing `sum_cols`, each row into `fan_out` groups within its key.

    To avoid skew, rows of frequent keys are pre-aggregated by all other columns before the
    shuffle. The remaining rows are not, since that needs a hash table as large as their split.
    The input is read up to three times; see `skew.lookup_join` for `keys_like`.
    """
    key_hash = F.xxhash64(*keys)
    sample_source = rows if keys_like is None else keys_like
    row_count, frequent_hashes = estimate_key_counts(
        sample_source.select(key_hash.alias("digest")), "digest"
    )
    if frequent_hashes:
        is_frequent = key_hash.isin(list(frequent_hashes))
        grouped = rows.filter(is_frequent).groupBy(rows.drop(*sum_cols).columns)
        pre_aggregated = grouped.agg(*(F.sum(name).alias(name) for name in sum_cols))
        rows = rows.filter(~is_frequent).unionByName(pre_aggregated)
    return repartition_by_size(rows, keys, fan_out * row_count)
