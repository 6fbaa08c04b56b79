"""Lookup tables of per-document results, which are joined back to the much larger text data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize_parquet_with_metrics
from orderlake.session import get_broadcast_threshold

MAX_BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 64


def materialize_lookup_table(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Materialize a narrow table, adding a broadcast hint if it fits in `MAX_BROADCAST_BYTES`.

    A broadcast join avoids shuffling the texts. Larger tables, and sessions with broadcasting
    disabled, use a shuffle join. Adaptive query execution (AQE) splits that join's skewed
    partitions, which it would not do if the input came directly from an aggregation.
    `extra_bytes` is the size of a row's arrays and strings.
    """
    lookup, metrics = materialize_parquet_with_metrics(
        df, bytes=F.sum(F.lit(_ROW_BYTES) + extra_bytes)
    )
    is_small = (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES
    return (
        F.broadcast(lookup)
        if is_small and get_broadcast_threshold(df.sparkSession) > 0
        else lookup
    )
