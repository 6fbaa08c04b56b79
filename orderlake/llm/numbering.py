"""Assign row numbers within a few very large groups without shuffling a group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TOTAL_BUCKETS = 1 << 15


def with_position(
    df: DataFrame, group_col: str, num_groups: int, key_cols: Sequence[str]
) -> DataFrame:
    """Add a consecutive, 0-based `position` within each of the `num_groups` groups in `group_col`.

    Rows are ordered deterministically by a hash of `key_cols`, regardless of input order or
    partitioning. Each group is hashed into buckets that are numbered independently and then offset
    by the sizes of the preceding buckets. The broadcast has one row per bucket, so its size does
    not depend on `df`. The input is read twice.
    """
    key_hash = F.xxhash64(F.lit("position"), *key_cols)
    bucketed = df.withColumn(
        "_lane", F.pmod(key_hash, max(1, _TOTAL_BUCKETS // num_groups))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_lane")
    )
    offsets = bucketed.groupBy(group_col, "_lane").count()
    offsets = offsets.select(
        group_col, "_lane", (cumulative_count - F.col("count")).alias("_start")
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "_lane").orderBy(key_hash, *key_cols)
    )
    with_offsets = bucketed.join(F.broadcast(offsets), [group_col, "_lane"])
    return with_offsets.select(
        *df.columns, (F.col("_start") + row_number - 1).alias("position")
    )
