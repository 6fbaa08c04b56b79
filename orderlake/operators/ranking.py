"""Sort and rank report rows by an amount, with deterministic handling of ties and nulls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import round_money


def order_by_amount_desc(amount_col: str, key: str) -> list[Column]:
    """Return sort expressions for amount descending, then key ascending, both with nulls last."""
    return [round_money(amount_col).desc_nulls_last(), F.asc_nulls_last(key)]


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `position` column.

    Spark also applies the limit before the shuffle, so a group receives at most `k` rows from
    each input task.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)
