"""Select the highest-sorting row per key. Nulls sort lowest, and null keys form one group."""

from collections.abc import Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize
from orderlake.operators.extras import EXTRAS_COLUMN, get_extras_sort_keys
from orderlake.operators.sizing import spread_for_sort
from orderlake.operators.skew import isin_null_safe
from orderlake.session import get_shuffle_partitions

CANDIDATE_COLUMN = "_finalist"
_SALT_BUCKETS_PER_TASK = 8

SortKeys = Sequence[Column | str]


def max_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return each key's maximum row by `order_by`, with `key`, `order_by` and any packed extras.

    Partial aggregation shuffles at most one row per key per input task, regardless of skew.
    """
    max_row = F.max(F.struct(*order_by))
    if EXTRAS_COLUMN in df.columns:
        max_row = F.max_by(
            F.struct(*order_by, EXTRAS_COLUMN),
            F.struct(*order_by, *get_extras_sort_keys(df)),
        )
    return df.groupBy(key).agg(max_row.alias("_greatest")).select(key, "_greatest.*")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key` deterministically, keeping the maximum row by the other columns."""
    return max_row_per_key(
        df, key, [name for name in df.columns if name not in (key, EXTRAS_COLUMN)]
    )


def flag_latest_version(
    df: DataFrame, key: str, order_by: SortKeys, flag_col: str, hot: Collection[Any]
) -> DataFrame:
    """Add `flag_col`, true for exactly one latest row per key, even among exact duplicates.

    The rows are shuffled once, and the `hot` keys (see `skew.detect_hot_keys`) are salted.
    """
    ranked = flag_latest_version_salted(df, key, order_by, flag_col, hot)
    if hot:
        ranked = materialize(ranked)
        ranked = ranked.withColumn(
            flag_col,
            F.col(flag_col) & resolve_candidates(ranked, key, order_by).is_unbeaten,
        )
    return ranked.drop(CANDIDATE_COLUMN)


def flag_latest_version_salted(
    df: DataFrame,
    key: str,
    order_by: SortKeys,
    flag_col: str,
    hot: Collection[Any],
    row_count: int = 0,
) -> DataFrame:
    """Like `flag_latest_version`, but rank hot keys within salt buckets across all partitions.

    The latest row in each bucket is flagged and gets an ID in `CANDIDATE_COLUMN`. Materialize the
    result before calling `resolve_candidates`. An estimated `row_count`, if available, keeps
    partitions small enough to sort in memory.
    """
    if not hot:
        repartitioned = spread_for_sort(df, [key], row_count)
        flagged = repartitioned.withColumn(
            flag_col, _is_latest_version([key], order_by)
        )
        return flagged.withColumn(CANDIDATE_COLUMN, F.lit(None).cast("long"))
    is_hot = isin_null_safe(F.col(key), hot)
    return (
        df.withColumn(
            "_piece", F.when(is_hot, _deterministic_salt(df.sparkSession, order_by))
        )
        .transform(spread_for_sort, [key, "_piece"], row_count)
        .withColumn(flag_col, _is_latest_version([key, "_piece"], order_by))
        .withColumn(
            CANDIDATE_COLUMN,
            F.when(F.col(flag_col) & is_hot, F.monotonically_increasing_id()),
        )
        .drop("_piece")
    )


class CandidateResolution(NamedTuple):
    """A predicate that is false only for superseded candidates, and the count of those rows."""

    is_unbeaten: Column
    losers: int


def resolve_candidates(
    materialized_df: DataFrame, key: str, order_by: SortKeys
) -> CandidateResolution:
    """Select the latest candidate across salt buckets, collecting one row per hot key."""
    candidate_id = F.col(CANDIDATE_COLUMN)
    by_key = materialized_df.filter(candidate_id.isNotNull()).groupBy(key)
    results = by_key.agg(
        F.max_by(candidate_id, F.struct(*order_by)), F.count("*") - 1
    ).collect()
    is_retained = candidate_id.isNull() | candidate_id.isin(
        [latest_id for _, latest_id, _ in results]
    )
    return CandidateResolution(
        is_retained, sum(num_superseded for *_, num_superseded in results)
    )


def _deterministic_salt(spark: SparkSession, order_by: SortKeys) -> Column:
    """Derive a salt from the sort keys and, to spread exact duplicates, the input partition ID.

    Unlike a random salt, this is stable across task retries.
    """
    num_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    return F.pmod(F.hash(*order_by, F.spark_partition_id()), num_buckets)


def _is_latest_version(group_cols: Sequence[str], order_by: SortKeys) -> Column:
    window = Window.partitionBy(*group_cols).orderBy(*map(F.desc, order_by))
    return F.row_number().over(window) == 1
