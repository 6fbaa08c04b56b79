"""Track each line's document frequency incrementally, in LSM-style sorted runs of line hashes.

A run is a Parquet table bucketed and sorted by hash, so sort-merge joins only need to shuffle the
new batch. Each batch adds a run to level 0. A full level is compacted into the next level's single
run, which keeps the number of runs logarithmic.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import get_shuffle_partitions
from orderlake.sources import files

LINE_HASH = ["hash_high", "hash_low"]
# Number of level 0 runs that triggers compaction, and the batch capacity ratio between levels.
FANOUT = 4

_RUN_SCHEMA = "hash_high long, hash_low long, documents long, keeper long"


class Run(NamedTuple):
    """A run's folder name, level, and the number of batches it aggregates."""

    name: str
    level: int
    batches: int


@dataclass(frozen=True)
class _Manifest:
    min_documents: int
    buckets: int
    batch_ids: list[str] = field(default_factory=list)
    runs: list[Run] = field(default_factory=list)


class LineRuns:
    """A single-writer store of sorted runs in `folder`.

    A line is common once it occurs in `min_documents` documents. The first batch fixes both that
    threshold and `buckets` (default: the session's shuffle partition count). Files are immutable:
    a batch is committed by writing its manifest, so an earlier failure leaves the state unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 3,
        buckets: int | None = None,
    ) -> None:
        self.spark, self.folder = spark, folder
        self._manifest = _Manifest(
            min_documents, buckets or get_shuffle_partitions(spark)
        )
        self._refresh()

    @property
    def runs(self) -> list[Run]:
        """The active runs. Any other run in the folder can be expired."""
        return [Run(*run) for run in self._manifest.runs]

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Add a batch of `LINE_HASH` and `doc_id` rows, unless `batch_id` is already committed.

        A document must not span batches. A line is omitted from the new run if it is already
        common in an existing run with an equal or larger `keeper` id.
        """
        self._refresh()
        if batch_id in self._manifest.batch_ids:
            return
        new_entries = lines.groupBy(*LINE_HASH).agg(
            F.count_distinct("doc_id").alias("documents"),
            F.max("doc_id").alias("keeper"),
        )
        new_entries = new_entries.repartition(self._manifest.buckets, *LINE_HASH).alias(
            "new"
        )
        same_hash = [F.col(f"new.{name}") == F.col(f"old.{name}") for name in LINE_HASH]
        for run in self.runs:
            already_common = self._common(self._read(run)).alias("old").hint("merge")
            new_entries = new_entries.join(
                already_common,
                [*same_hash, F.expr("new.keeper <= old.keeper")],
                "left_anti",
            )

        runs = self._compacted(
            [*self.runs, self._write(new_entries, level=0, batches=1)]
        )
        batch_ids = [*self._manifest.batch_ids, batch_id]
        manifest = replace(self._manifest, batch_ids=batch_ids, runs=runs)
        path = f"{self.folder}/manifest-{len(batch_ids):010d}.json"
        files.write_marker(self.spark, path, asdict(manifest))
        self._manifest = manifest

    def common_lines(self) -> DataFrame:
        """Return each common line's `LINE_HASH` and `keeper`, the largest `doc_id` containing it."""
        self._refresh()
        return self._common(self._merged(self.runs)).select(*LINE_HASH, "keeper")

    def _refresh(self) -> None:
        if manifest_paths := files.glob_paths(
            self.spark, self.folder, "manifest-*.json"
        ):
            latest = _Manifest(**files.read_marker(self.spark, max(manifest_paths)))
            if latest.min_documents != self._manifest.min_documents:
                raise ValueError(
                    f"{self.folder} counts up to {latest.min_documents} documents."
                )
            self._manifest = latest

    def _common(self, entries: DataFrame) -> DataFrame:
        return entries.filter(F.col("documents") >= self._manifest.min_documents)

    def _compacted(self, runs: Sequence[Run]) -> list[Run]:
        """Compact all full levels in one pass into the first level with enough capacity."""

        def cumulative_batches(level: int) -> int:
            return sum(run.batches for run in runs if run.level <= level)

        level = 0
        while cumulative_batches(level) >= FANOUT ** (level + 1):
            level += 1
        if level == 0:
            return list(runs)
        merged = self._merged([run for run in runs if run.level <= level])
        higher_level_runs = [run for run in runs if run.level > level]
        return [
            *higher_level_runs,
            self._write(merged, level, cumulative_batches(level)),
        ]

    def _merged(self, runs: Sequence[Run]) -> DataFrame:
        if len(runs) == 1:
            return self._read(runs[0])
        # Read the runs as plain Parquet. Spark 4.1 incorrectly treats a union of bucketed scans
        # as partitioned by bucket, and would aggregate each run separately.
        entries = self.spark.read.schema(_RUN_SCHEMA).parquet(*map(self._path, runs))
        by_line = entries.repartition(self._manifest.buckets, *LINE_HASH).groupBy(
            *LINE_HASH
        )
        return by_line.agg(
            F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")
        )

    def _write(self, entries: DataFrame, level: int, batches: int) -> Run:
        run = Run(f"run-{uuid.uuid4().hex}", level, batches)
        writer = entries.write.bucketBy(self._manifest.buckets, *LINE_HASH).sortBy(
            *LINE_HASH
        )
        with self._table_name() as table:
            writer.saveAsTable(table, format="parquet", path=self._path(run))
        return run

    def _read(self, run: Run) -> DataFrame:
        key = ", ".join(LINE_HASH)
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet OPTIONS (path {{path}}) "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._manifest.buckets} BUCKETS",
                path=self._path(run),
            )
            return self.spark.table(table)

    def _path(self, run: Run) -> str:
        return files.qualified(self.spark, f"{self.folder}/{run.name}")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        A table is needed because Spark only stores bucketing metadata in the catalog.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
