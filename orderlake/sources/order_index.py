"""Index each order's date partition in the fact table, so batches avoid a full table scan."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlake import schemas
from orderlake.operators.key_set import KeySet
from orderlake.session import get_shuffle_partitions
from orderlake.sources import files
from orderlake.sources.tables import (
    DailyTable,
    Day,
    PartitionedTable,
    Table,
    collect_order_dates,
    empty_dataframe,
)

# Ids that differ only in this many trailing characters share a bucket. Orders from the same hour
# have nearby ids, so a batch reads only a few buckets.
_SERIAL_DIGITS = 4
# Batches append to the `recent` folder, which is compacted into the buckets at this file count.
MAX_RECENT_FILES = 64


@dataclass(frozen=True)
class OrderIndex:
    """An index from `order_id` to `order_date` for one load of the `fact` table.

    The index is append-only. The entries with an order's latest `batch_no` are current (the load
    is batch 0), so duplicates written by a retry are harmless.
    """

    fact: DailyTable
    path: str

    def prepare(self) -> int:
        """Build the index unless it matches the latest fact load, and return its bucket count."""
        spark = self.fact.spark
        marker_path = f"{self.path}/_index.json"
        marker = files.read_marker(spark, marker_path)
        last_load = self.fact.last_load()
        generation = last_load and last_load.generation
        if marker is None or marker["generation"] != generation:
            marker = {
                "generation": generation,
                "buckets": get_shuffle_partitions(spark),
            }
            entries = self.fact.read().withColumn("batch_no", F.lit(0))
            self._buckets.replace(self._bucketed(entries, marker["buckets"]))
            files.write_marker(spark, marker_path, marker)
        return marker["buckets"]

    def forget(self) -> None:
        """Invalidate the index. Call before any change to the fact table other than an upsert."""
        if self._buckets.exists():
            self._buckets.replace(
                empty_dataframe(self.fact.spark, self._buckets.schema)
            )

    def days_holding(self, ids: KeySet) -> set[Day]:
        """Return the dates of the fact partitions that contain any of `ids`."""
        spark = self.fact.spark
        bucket = _bucket(self.prepare())
        bucket_dirs = [
            f"bucket={bucket_id}"
            for (bucket_id,) in ids.keys.select(bucket).distinct().collect()
        ]
        existing_dirs = set(files.list_names(spark, self.path)).intersection(
            [*bucket_dirs, "recent"]
        )
        if not existing_dirs:
            return set()
        paths = [f"{self.path}/{name}" for name in sorted(existing_dirs)]
        entries = ids.matching(spark.read.schema(schemas.ORDER_DAY).parquet(*paths))
        recency_rank = F.rank().over(
            Window.partitionBy("order_id").orderBy(F.desc("batch_no"))
        )
        return collect_order_dates(
            entries.withColumn("age", recency_rank).filter("age = 1")
        )

    def add(self, orders: DataFrame, batch_no: int) -> None:
        """Append index entries for the orders written by an upsert."""
        spark = self.fact.spark
        recent = Table(spark, f"{self.path}/recent", schemas.ORDER_DAY)
        buckets = self.prepare()
        recent.append(orders.withColumn("batch_no", F.lit(batch_no)))
        if len(files.glob_paths(spark, recent.path, "part-*")) >= MAX_RECENT_FILES:
            self._buckets.append(self._bucketed(recent.read(), buckets))
            recent.replace(empty_dataframe(spark, recent.schema))

    @property
    def _buckets(self) -> PartitionedTable:
        schema = StructType([*schemas.ORDER_DAY, StructField("bucket", LongType())])
        return PartitionedTable(self.fact.spark, self.path, schema, ("bucket",))

    def _bucketed(self, orders: DataFrame, buckets: int) -> DataFrame:
        entries = orders.select(
            *schemas.ORDER_DAY.names, _bucket(buckets).alias("bucket")
        )
        return self._buckets.clustered(entries).sortWithinPartitions(
            "bucket", "order_id"
        )


def _bucket(buckets: int) -> Column:
    return F.pmod(
        F.xxhash64(F.left("order_id", F.length("order_id") - _SERIAL_DIGITS)), buckets
    )
