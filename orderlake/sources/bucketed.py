"""A keyed table that is updated in place, one hash bucket at a time."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orderlake.checkpoints import observe
from orderlake.session import get_shuffle_partitions
from orderlake.sources.tables import PartitionedTable, SnapshotTable, empty_dataframe

_PARTITION_COLUMNS = ("bucket", "slot")


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed by `key`, storing `schema` plus internal columns (`workings`) for updates.

    Each bucket rotates through slot directories, and a manifest tracks the active slot. As with
    `SnapshotTable`, updates are atomic for readers and an interrupted write loses no data.
    """

    spark: SparkSession
    path: str
    schema: StructType
    workings: StructType
    key: str

    def exists(self) -> bool:
        return self._manifest.exists()

    def read(self) -> DataFrame:
        """Read all rows, excluding internal columns. The result is empty before the first write."""
        return self.read_buckets(self._notes()["filled"]).select(self.schema.names)

    def buckets_of(self, keys: DataFrame) -> set[int]:
        bucket = self._bucket(len(self._notes()["slots"]))
        return {bucket_id for (bucket_id,) in keys.select(bucket).distinct().collect()}

    def within(self, rows: DataFrame, buckets: Collection[int]) -> DataFrame:
        """Filter `rows` to those whose key hashes to one of `buckets`."""
        return rows.filter(
            self._bucket(len(self._notes()["slots"])).isin(list(buckets))
        )

    def read_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets, including internal columns."""
        metadata = self._notes()
        schema = StructType([*self.schema, *self.workings])
        nonempty = sorted(set(buckets).intersection(metadata["filled"]))
        paths = [
            f"{self.path}/rows/bucket={n}/slot={metadata['slots'][n]}" for n in nonempty
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table, using at least one bucket per shuffle partition."""
        slots = self._notes()["slots"]
        slots += [0] * (get_shuffle_partitions(self.spark) - len(slots))
        self._write(rows, slots, set(range(len(slots))))

    def replace_buckets(self, rows: DataFrame, buckets: set[int]) -> None:
        """Overwrite `buckets` with `rows`, which may be derived from their current contents."""
        self._write(rows, self._notes()["slots"], buckets)

    def _write(self, rows: DataFrame, slots: list[int], buckets: set[int]) -> None:
        slots = [
            (slot + (n in buckets)) % SnapshotTable.SLOTS
            for n, slot in enumerate(slots)
        ]
        slot = F.substr(
            F.lit("".join(map(str, slots))), F.col("bucket") + 1, F.lit(1)
        ).cast("int")
        bucketed = rows.withColumn("bucket", self._bucket(len(slots))).withColumn(
            "slot", slot
        )

        partition_fields = [
            StructField(name, IntegerType()) for name in _PARTITION_COLUMNS
        ]
        schema = StructType([*self.schema, *self.workings, *partition_fields])
        table = PartitionedTable(
            self.spark, f"{self.path}/rows", schema, _PARTITION_COLUMNS
        )
        bucketed, observation = observe(
            table.clustered(bucketed), {"buckets": F.collect_set("bucket")}
        )
        table.replace_partitions(bucketed)
        nonempty = set(self._notes()["filled"]) - buckets | set(
            observation.get["buckets"]
        )
        self._manifest.replace(
            empty_dataframe(self.spark, self.schema),
            slots=slots,
            filled=sorted(nonempty),
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), num_buckets).cast("int")

    def _notes(self) -> dict[str, Any]:
        return self._manifest.notes() or {"slots": [], "filled": []}

    @property
    def _manifest(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/manifest", self.schema)
