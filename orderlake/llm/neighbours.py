"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to a cell. A query probes cells in descending score order until it has
enough candidates, which are then reranked on the original vectors. The candidate budget is
calibrated against brute-force search, so recall holds whether or not the data is clustered.

Cells are concatenated and split into equal-sized blocks, so a skewed cell spans several blocks.
Each task scores one block against one bounded group of the queries that probe it.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.checkpoints import materialize_parquet, materialize_parquet_with_metrics
from orderlake.llm.batches import map_slices, lengths_to_offsets, iter_slices
from orderlake.llm.codebooks import Codebooks
from orderlake.llm.reranking import (
    HITS_SCHEMA,
    as_matrix,
    top_k_in_cells,
    top_k_exhaustive,
)
from orderlake.llm.side_tables import materialize_lookup_table
from orderlake.session import get_shuffle_partitions
from orderlake.sources import files
from orderlake.sources.tables import empty_dataframe

FIT_ROWS = 32_768
SAMPLE_QUERIES = 256
ENTRIES_PER_CELL = 32
MAX_CENTROIDS = 1024
# Size bounds for a block, the part of the index that one task processes. Larger blocks reduce
# query replication, and larger query groups reduce block replication.
MIN_BLOCK_ENTRIES = 4096
MAX_BLOCK_COMPONENTS = 1 << 22
ENTRIES_PER_QUERY = 4

_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, sample_recall double"
)
_QUERY_SLICE_BYTES = 1 << 16


class SearchBudget(NamedTuple):
    """The number of entries to scan per query, and the recall it achieved on sample queries."""

    visits: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    fit_rows: int = FIT_ROWS,
    sample_queries: int = SAMPLE_QUERIES,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query, excluding its own id.

    Both inputs have `vec_id` and `embedding`. The result has `query_id`, 1-based `rank`, `vec_id`,
    `score` (the inner product in double precision; ties go to the smaller id) and `sample_recall`.
    Centroids are fitted on about `fit_rows` vectors, and the search budget for `recall` is
    calibrated on about `sample_queries` queries. Every vector is indexed and every query searched.

    Rows are dropped if their id is null, or their vector is null, zero, has a null or non-finite
    component, or is not of the most common dimension. Rows are deduplicated by id, keeping the
    greatest vector. Other columns are ignored. With no vectors or no queries the result is empty.
    """
    if (index := MultiIndex.build(vectors, fit_rows)) is None:
        return empty_dataframe(vectors.sparkSession, StructType.fromDDL(_RESULT_SCHEMA))
    return index.nearest(queries, k, recall, sample_queries)


@dataclass(frozen=True, eq=False)
class MultiIndex:
    """An index of materialized `entries` (`vec_id`, `embedding`, `cell`) with per-cell counts.

    Only the codebooks and the cell sizes are sent to tasks; `MAX_CENTROIDS` bounds both.
    """

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, fit_rows: int) -> "MultiIndex | None":
        """Build an index of all valid vectors, or return None if there are none."""
        vectors = materialize_parquet(_valid_vectors(vectors))
        dim_counts = vectors.groupBy(F.size("embedding").alias("dimension")).count()
        if (
            mode_row := dim_counts.orderBy(F.desc("count"), "dimension").first()
        ) is None:
            return None
        vectors = vectors.where(F.size("embedding") == mode_row["dimension"])
        n_centroids = min(
            MAX_CENTROIDS, math.ceil(math.sqrt(mode_row["count"] / ENTRIES_PER_CELL))
        )
        sample = _sample(vectors, mode_row["count"], fit_rows)
        codebooks = Codebooks.fit(as_matrix(sample["embedding"]), n_centroids)

        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells_of(as_matrix(embeddings)))

        cell = map_slices(F.col("embedding"), lambda: assign_cells, "int")
        return cls._of(codebooks, materialize_parquet(vectors.withColumn("cell", cell)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MultiIndex":
        """Load the index that `save` wrote to `folder`."""
        if (centroids := files.read_marker(spark, f"{folder}/codebooks.json")) is None:
            raise FileNotFoundError(f"There is no complete index at {folder}.")
        codebooks = Codebooks(
            np.array(centroids["first"]), np.array(centroids["second"])
        )
        return cls._of(codebooks, spark.read.parquet(f"{folder}/entries"))

    @classmethod
    def _of(cls, codebooks: Codebooks, entries: DataFrame) -> "MultiIndex":
        counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.cell_count, np.int64)
        cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        return cls(codebooks, entries, cell_sizes)

    def save(self, folder: str) -> None:
        """Write the index to a new folder. The codebooks file is the completion marker."""
        self.entries.write.parquet(f"{folder}/entries")
        centroids = {
            "first": self.codebooks.first.tolist(),
            "second": self.codebooks.second.tolist(),
        }
        files.write_marker(
            self.entries.sparkSession, f"{folder}/codebooks.json", centroids
        )

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        sample_queries: int = SAMPLE_QUERIES,
    ) -> DataFrame:
        """Search this index for each query's neighbours; see `nearest_neighbours` for details."""
        queries = _valid_vectors(queries).where(
            F.size("embedding") == self.codebooks.dimension
        )
        queries, metrics = materialize_parquet_with_metrics(
            queries.toDF("query_id", "embedding"), queries=F.count("*")
        )
        if not metrics["queries"]:
            return empty_dataframe(
                queries.sparkSession, StructType.fromDDL(_RESULT_SCHEMA)
            )
        budget = self.effort_for(
            _sample(queries, metrics["queries"], sample_queries), k, recall
        )
        hits = self.search(queries, k, budget.visits)
        return hits.withColumn("sample_recall", F.lit(budget.recall))

    def effort_for(self, queries: pa.Table, k: int, recall: float) -> SearchBudget:
        """Find the smallest search budget that reaches the target `recall` on sample queries."""
        true_cells: defaultdict[int, Counter[int]] = defaultdict(Counter)
        for hit in self.exact_search(queries, k).collect():
            true_cells[hit["query_id"]][hit["cell"]] += 1

        sizes = self.cell_sizes.tolist()
        required_visits = []
        query_ids = queries["query_id"].to_pylist()
        for query_id, query in zip(query_ids, as_matrix(queries["embedding"])):
            remaining_hits = true_cells[query_id]
            visited = 0
            cells = self.codebooks.traverse(query)
            while remaining_hits:
                cell = next(cells)
                required_visits += [visited + 1] * remaining_hits.pop(cell, 0)
                visited += sizes[cell]
        required_visits = np.array(required_visits or [0])
        visits = max(
            k + 1, int(np.quantile(required_visits, recall, method="inverted_cdf"))
        )
        return SearchBudget(visits, float(np.mean(required_visits <= visits)))

    def exact_search(self, queries: pa.Table, k: int) -> DataFrame:
        """Brute-force the exact top `k`. Keep `queries` small, as it is sent to every task."""

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in pa.table(batch).to_batches(MIN_BLOCK_ENTRIES):
                    yield from top_k_exhaustive(
                        queries, pa.table(block), k
                    ).to_batches()

        return _top_k_hits(self.entries.mapInArrow(scan, HITS_SCHEMA), k)

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """For each (`query_id`, `embedding`), rerank the top cells that cover `visits` entries."""
        num_tasks = get_shuffle_partitions(queries.sparkSession)
        layout = _BlockLayout(self.codebooks, self.cell_sizes, num_tasks)

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query_slice in iter_slices(batch, _QUERY_SLICE_BYTES):
                    yield layout.probes(query_slice, visits)

        probe_schema = StructType(
            [*queries.schema, *StructType.fromDDL(_BlockLayout.PROBE)]
        )
        probes = materialize_parquet(
            queries.repartition(num_tasks, "query_id").mapInArrow(
                generate_probes, probe_schema
            )
        )
        num_groups = F.ceil(F.count("*") * ENTRIES_PER_QUERY / layout.block_size).alias(
            "groups"
        )
        group_counts = materialize_lookup_table(probes.groupBy("block").agg(num_groups))
        query_salt = F.pmod(F.xxhash64("query_id"), F.col("groups"))
        probes = (
            probes.join(group_counts, "block")
            .withColumn("group", query_salt)
            .drop("groups")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
        entries = self.entries.withColumn("block", layout.block_of_entry())
        entries = (
            entries.join(group_counts, "block")
            .withColumn("group", all_salts)
            .drop("groups")
        )

        empty_hits = to_arrow_schema(StructType.fromDDL(HITS_SCHEMA)).empty_table()

        def rerank(query_group: pa.Table, block: pa.Table) -> pa.Table:
            return (
                top_k_in_cells(query_group, block, k)
                if len(query_group) and len(block)
                else empty_hits
            )

        cogrouped = probes.groupBy("block", "group").cogroup(
            entries.groupBy("block", "group")
        )
        hits = _top_k_hits(cogrouped.applyInArrow(rerank, HITS_SCHEMA), k)
        return hits.select("query_id", "rank", "vec_id", "score")


class _BlockLayout:
    """Maps cells to blocks by concatenating the cells and splitting them into equal ranges."""

    PROBE = "block long, cells array<int>"

    def __init__(
        self, codebooks: Codebooks, cell_sizes: np.ndarray, num_tasks: int
    ) -> None:
        self._codebooks = codebooks
        self._sizes = cell_sizes
        self._starts = lengths_to_offsets(cell_sizes)
        num_entries = int(self._starts[-1])
        target_size = min(
            num_entries / num_tasks, MAX_BLOCK_COMPONENTS / codebooks.dimension
        )
        self.block_size = math.ceil(
            num_entries / math.ceil(num_entries / max(MIN_BLOCK_ENTRIES, target_size))
        )

    def block_of_entry(self) -> Column:
        """Compute each entry's block from its `cell` and an in-cell offset hashed from `vec_id`."""

        def assign_blocks(entries: pa.StructArray) -> pa.Array:
            cells, hashes = (field.to_numpy() for field in entries.flatten())
            return pa.array(
                (self._starts[cells] + hashes % self._sizes[cells]) // self.block_size
            )

        return map_slices(
            F.struct("cell", F.xxhash64("vec_id")), lambda: assign_blocks, "long"
        )

    def probes(self, queries: pa.RecordBatch, visits: int) -> pa.RecordBatch:
        """Return one row per query and probed `block`, with the `cells` to scan in that block."""
        row_indices, blocks, cells = [], [], []
        for row_index, query in enumerate(as_matrix(queries["embedding"])):
            block_cells = self._cells_by_block(query, visits)
            row_indices += [row_index] * len(block_cells)
            blocks += block_cells.keys()
            cells += block_cells.values()
        probes = queries.take(row_indices).append_column(
            "block", pa.array(blocks, pa.int64())
        )
        return probes.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    def _cells_by_block(self, query: np.ndarray, visits: int) -> dict[int, list[int]]:
        block_cells = defaultdict(list)
        for cell in self._codebooks.traverse(query):
            if size := self._sizes.item(cell):
                start = self._starts.item(cell)
                block_size = self.block_size
                for block in range(
                    start // block_size, (start + size - 1) // block_size + 1
                ):
                    block_cells[block].append(cell)
                if (visits := visits - size) <= 0:
                    break
        return block_cells


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors with a non-null id, and deduplicate them by id."""
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = vectors.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding"))


def _sample(rows: DataFrame, count: int, sample_size: int) -> pa.Table:
    """Sample about `sample_size` of `count` rows by hashing the first column.

    The result has between one and `2 * sample_size` rows.
    """
    key = rows.columns[0]
    sampled_df = rows.where(
        F.pmod(F.xxhash64(F.lit("sample"), key), count) < sample_size
    )
    sample = sampled_df.limit(2 * sample_size).toArrow()
    return sample.sort_by(key) if len(sample) else rows.orderBy(key).limit(1).toArrow()


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per query. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)
