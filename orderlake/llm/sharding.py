"""Balance shards by byte size, using fixed virtual slots and a versioned slot-to-shard map.

A record hashes to one of thousands of slots, and the map assigns each slot to a shard. Rebalancing
updates the map, so only records in reassigned slots change shards. Records are processed with
built-in functions only; just the byte totals per slot are collected to the driver.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize_parquet
from orderlake.llm.numbering import with_position
from orderlake.sources import files

VIRTUAL_SLOTS = 4096
# Rebalancing stops once all shards differ by at most this fraction of the mean shard size.
TOLERANCE = 0.002


@dataclass(frozen=True)
class ShardMap:
    """One version of the slot-to-shard map: `owners[slot]` is a shard id in `range(shards)`.

    Records are hashed by text, so duplicates share a shard. Skewed groups that would fill over
    half a shard are hashed by id instead; `scattered` lists their text hashes.
    """

    version: int
    shards: int
    owners: list[int]
    scattered: list[int]

    def slot_of(self, doc_id: Column, text_hash: Column) -> Column:
        shard_key = F.when(
            text_hash.isin(self.scattered), F.xxhash64(doc_id)
        ).otherwise(text_hash)
        return F.pmod(shard_key, len(self.owners)).cast("int")

    def shard_of(self, slot: Column) -> Column:
        return F.from_json(F.lit(json.dumps(self.owners)), "array<int>")[slot]


@dataclass(frozen=True)
class ShardMaps:
    """Versioned shard maps stored as JSON in `folder`. The first version fixes the slot count."""

    spark: SparkSession
    folder: str
    slots: int = VIRTUAL_SLOTS

    def read(self, version: int) -> ShardMap | None:
        """Read the given version (starting at 1), or return None if it does not exist."""
        content = files.read_marker(self.spark, self._file(version))
        return ShardMap(**content) if content else None

    def latest(self) -> ShardMap | None:
        paths = files.glob_paths(self.spark, self.folder, "version-*.json")
        return ShardMap(**files.read_marker(self.spark, max(paths))) if paths else None

    def rebalance(self, records: DataFrame, shards: int) -> ShardMap:
        """Rebalance the latest map for materialized `shard_records` and save the next version."""
        current = self.latest()
        if not 0 < shards <= (len(current.owners) if current else self.slots):
            raise ValueError(
                "There must be at least one shard, and no more shards than slots."
            )
        current = current or ShardMap(
            0, shards, [slot % shards for slot in range(self.slots)], []
        )

        draft = ShardMap(
            current.version + 1,
            shards,
            current.owners,
            _find_skewed_groups(records, shards),
        )
        slot = draft.slot_of(F.col("doc_id"), F.col("text_hash"))
        bytes_by_slot = dict(records.groupBy(slot).sum("size").collect())
        sizes = [bytes_by_slot.get(slot, 0) for slot in range(len(draft.owners))]
        rebalanced = replace(draft, owners=rebalance_slots(draft.owners, sizes, shards))
        files.write_marker(
            self.spark, self._file(rebalanced.version), asdict(rebalanced)
        )
        return rebalanced

    def _file(self, version: int) -> str:
        return f"{self.folder}/version-{version:08d}.json"


def shard_records(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `size` (UTF-8 bytes + 1), `text_crc32` and `text_hash`. Null text is ''."""
    text = _text_or_empty()
    return docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )


def shard_manifest(docs: DataFrame, map_store: ShardMaps, shards: int) -> DataFrame:
    """Rebalance the shard map and return each document's shard assignment.

    The output has the `shard_records` columns plus `virtual_slot`, `shard`, `map_version` and a
    contiguous `position` within the shard. Every row gets its own position, even with a null or
    duplicate id. Empty input yields an empty manifest and a map with evenly distributed slots.
    Texts are never split, so a very long one may oversize its shard. Other columns are ignored.
    """
    records = materialize_parquet(shard_records(docs))
    shard_map = map_store.rebalance(records, shards)
    sharded = _with_shard(records, F.col("text_hash"), shard_map)
    sharded = sharded.withColumn("map_version", F.lit(shard_map.version))
    return with_position(sharded, "shard", shards, ["doc_id", "text_hash"])


def shard_documents(
    docs: DataFrame, map_store: ShardMaps, shards: int, path: str
) -> ShardMap:
    """Rebalance the shard map, write the documents with `write_shards` and return the new map."""
    shard_map = map_store.rebalance(materialize_parquet(shard_records(docs)), shards)
    write_shards(docs, shard_map, path)
    return shard_map


def write_shards(docs: DataFrame, shard_map: ShardMap, path: str) -> None:
    """Write the documents to a new Parquet dataset at `path`, partitioned by shard.

    Existing `virtual_slot` and `shard` columns are replaced. Multiple tasks write each large shard.
    """
    sharded = _with_shard(docs, F.xxhash64(_text_or_empty()), shard_map)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def rebalance_slots(
    owners: Sequence[int], sizes: Sequence[int], shards: int
) -> list[int]:
    """Return new slot assignments that roughly balance shard sizes while moving few slots."""
    shard_slots: list[set[int]] = [set() for _ in range(shards)]
    loads = [0] * shards

    def get_least_loaded_shard() -> int:
        return min(
            range(shards), key=lambda shard: (loads[shard], len(shard_slots[shard]))
        )

    # Assign the slots of removed shards last, in descending order of size.
    for slot in sorted(
        range(len(owners)), key=lambda slot: (owners[slot] >= shards, -sizes[slot])
    ):
        shard = owners[slot] if owners[slot] < shards else get_least_loaded_shard()
        shard_slots[shard].add(slot)
        loads[shard] += sizes[slot]

    mean_load = sum(sizes) / shards
    source_shards = set(range(shards))
    while source_shards:
        source, target = (
            max(source_shards, key=loads.__getitem__),
            get_least_loaded_shard(),
        )
        imbalance = loads[source] - loads[target]
        candidates = [
            slot for slot in shard_slots[source] if 0 < sizes[slot] < imbalance
        ]
        if imbalance <= TOLERANCE * mean_load or not candidates:
            source_shards.remove(source)
            continue
        best_slot = min(
            candidates, key=lambda slot: (abs(imbalance - 2 * sizes[slot]), slot)
        )
        shard_slots[source].remove(best_slot)
        shard_slots[target].add(best_slot)
        loads[source] -= sizes[best_slot]
        loads[target] += sizes[best_slot]
        source_shards.add(target)

    shard_by_slot = {
        slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
    }
    return [shard_by_slot[slot] for slot in range(len(owners))]


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _with_shard(df: DataFrame, text_hash: Column, shard_map: ShardMap) -> DataFrame:
    with_slot = df.withColumn(
        "virtual_slot", shard_map.slot_of(F.col("doc_id"), text_hash)
    )
    return with_slot.withColumn("shard", shard_map.shard_of(F.col("virtual_slot")))


def _find_skewed_groups(records: DataFrame, shards: int) -> list[int]:
    """Return the text hashes whose rows total over half a shard; fewer than `2 * shards` can."""
    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    groups = records.groupBy("text_hash").agg(F.sum("size").alias("size"))
    skewed = groups.filter(F.col("size") > total_bytes / (2 * shards))
    return sorted(row["text_hash"] for row in skewed.collect())
