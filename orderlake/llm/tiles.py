"""Exact search for the remaining near-duplicate edges in each group, as a block nested loop join.

Every missing edge touches a text whose cluster label differs from its group id. Those texts form
the probe side (`guests`), and all texts in the group form the build side (`hosts`). Both sides are
hash-partitioned into blocks. Each task compares one pair of blocks (a tile) and emits only edges
that merge two clusters, never rejected pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.order_minhash import occurrence_hashes, shingle_hashes
from orderlake.llm.side_tables import materialize_lookup_table
from orderlake.llm.similarity import Similarity

# A text's weight is its shingle count plus a fixed overhead, which also bounds the texts per block.
BLOCK_WEIGHT = 1 << 18
_TEXT_WEIGHT = 256


class Tiling:
    """Block partitioning of a materialized table of `group`, `node`, `label` and `length`."""

    def __init__(self, members: DataFrame) -> None:
        weight = F.col("length") + _TEXT_WEIGHT
        is_probe = F.col("label") != F.col("group")
        group_sizes = members.groupBy("group").agg(
            F.count("*").alias("hosts"),
            F.count_if(is_probe).alias("guests"),
            F.ceil(F.sum(weight) / BLOCK_WEIGHT).alias("host_blocks"),
            F.ceil(F.sum(F.when(is_probe, weight)) / BLOCK_WEIGHT).alias(
                "guest_blocks"
            ),
            (F.min("label") < F.max("label")).alias("is_open"),
        )
        self._sizes = materialize_lookup_table(group_sizes.filter("is_open"))
        self._hosts = members.join(self._sizes, "group")
        self._guests = self._hosts.filter(is_probe)

    def copies(self) -> int:
        """Count the text copies that the search would shuffle to tasks."""
        copies = F.expr("hosts * guest_blocks + guests * host_blocks")
        return self._sizes.agg(F.sum(copies)).first()[0] or 0

    def links(self, texts: DataFrame, similarity: Similarity) -> DataFrame:
        """Return edges (`a`, `b`) connecting all clusters that share near-duplicates in a group."""
        build = _assign_to_tiles(
            self._hosts,
            False,
            _hash_to_block("host_blocks"),
            _explode_blocks("guest_blocks"),
        )
        probe = _assign_to_tiles(
            self._guests,
            True,
            _explode_blocks("host_blocks"),
            _hash_to_block("guest_blocks"),
        )
        tiled_texts = texts.join(materialize_lookup_table(build.union(probe)), "node")
        tiles = tiled_texts.groupBy("group", "host_block", "guest_block")
        return tiles.applyInArrow(
            lambda tile: _find_tile_links(tile, similarity), "a long, b long"
        )


def _assign_to_tiles(
    df: DataFrame, is_probe: bool, build_block: Column, probe_block: Column
) -> DataFrame:
    tile_key = [
        "group",
        build_block.alias("host_block"),
        probe_block.alias("guest_block"),
    ]
    return df.select(*tile_key, "node", "label", F.lit(is_probe).alias("is_guest"))


def _hash_to_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks))


def _explode_blocks(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _find_tile_links(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Align each probe with build-side texts in other clusters that share enough shingles."""
    tile = tile.sort_by([("is_guest", "ascending"), ("node", "ascending")])
    num_build = len(tile) - np.count_nonzero(tile["is_guest"])
    nodes = tile["node"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    shingles, offsets = shingle_hashes(
        tile["text"].to_pylist(), similarity.shingle_words
    )
    codes = np.unique_inverse(occurrence_hashes(shingles, offsets)).inverse_indices
    sequences = np.split(shingles, offsets[1:-1])
    lengths = np.diff(offsets)

    edges = []
    for probe in range(num_build, len(tile) if num_build else 0):
        in_probe = np.zeros(len(codes), np.int8)
        in_probe[codes[offsets[probe] : offsets[probe + 1]]] = 1
        overlap = np.add.reduceat(
            in_probe[codes[: offsets[num_build]]], offsets[:num_build], dtype=np.int32
        )
        max_len = np.maximum(lengths[:num_build], lengths[probe])
        for candidate in np.flatnonzero(
            max_len - overlap <= similarity.allowed_edits(max_len)
        ):
            is_cross_cluster = labels[candidate] != labels[probe]
            if is_cross_cluster and similarity.aligns(
                sequences[candidate], sequences[probe]
            ):
                edges.append((nodes[candidate], nodes[probe]))
                labels[labels == labels[probe]] = labels[candidate]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
