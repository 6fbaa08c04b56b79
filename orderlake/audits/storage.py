"""Integrity checks and file layout statistics for the stored fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.sources.tables import partition_day


def compare_daily_partitions(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return stored and expected row counts per daily partition, and whether it is `intact`.

    Each partition is reduced to a count and a 64-bit checksum of all columns, so no order rows
    are shuffled.
    """
    is_stored = F.col("is_stored")
    combined = _fingerprints(stored, is_stored=True).union(
        _fingerprints(expected, is_stored=False)
    )
    stored_rows = F.count_if(is_stored)
    expected_rows = F.count_if(~is_stored)
    return combined.groupBy("order_date").agg(
        stored_rows.alias("stored_rows"),
        expected_rows.alias("expected_rows"),
        ((stored_rows == expected_rows) & (F.bit_xor("fingerprint") == 0)).alias(
            "intact"
        ),
    )


def _fingerprints(fact: DataFrame, is_stored: bool) -> DataFrame:
    return fact.select(
        partition_day().alias("order_date"),
        _fingerprint(schemas.FACT.names).alias("fingerprint"),
        F.lit(is_stored).alias("is_stored"),
    )


def _fingerprint(columns: list[str]) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))


def file_layout(stored: DataFrame) -> DataFrame:
    """Return row counts, file counts and sizes per daily partition of the fact table.

    `stored` must come directly from a Parquet scan. The byte total is the cost of scanning the
    partition; many small files indicate that it needs compaction.
    """
    per_file = stored.groupBy(
        partition_day().alias("order_date"),
        "_metadata.file_path",
        "_metadata.file_size",
    ).count()
    return per_file.groupBy("order_date").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
        F.max("file_size").alias("largest_file_bytes"),
    )
