"""Directory-based tables with a declared schema, with one class per write pattern.

Data is only ever overwritten through Spark's writers. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import chain, groupby
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.operators.extras import (
    EMPTY_EXTRAS_SCHEMA,
    pack_extras,
    get_extras_schema,
    quoted,
    unpack_extras,
)
from orderlake.sources import files

DAY_PARTITION_COLUMNS = ("year", "month", "day")
_DAY_PARTITION_GLOB = "/".join(f"{name}=*" for name in DAY_PARTITION_COLUMNS)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# None represents the null partition, which holds orders with no parseable timestamp.
Day = date | None

# Disable dictionary encoding for high-cardinality columns, where Parquet would fall back anyway.
_PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("order_id", "order_ts", "order_ts_parsed")
}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with compression and encoding tuned for order data."""
    return rows.write.format("parquet").options(compression="zstd", **_PARQUET_OPTIONS)


@dataclass(frozen=True)
class Table:
    """A Parquet table that is overwritten in full. Packed extra columns are stored as well."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def extras(self) -> StructType:
        """Return the schema of the stored columns that are not in the declared schema."""
        marker = files.read_marker(self.spark, self._extras_marker)
        return StructType.fromJson(marker) if marker else EMPTY_EXTRAS_SCHEMA

    def stored_schema(self) -> StructType:
        return StructType([*self.schema, *self.extras()])

    def read(self) -> DataFrame:
        """Read all rows. Raises if the table has never been written."""
        return self._read([self.path])

    def replace(self, rows: DataFrame) -> None:
        self._writer(rows).save(self.path)
        if extras_schema := get_extras_schema(rows):
            files.write_marker(
                self.spark, self._extras_marker, extras_schema.jsonValue()
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows. Not idempotent: retrying after a failure may write duplicates."""
        self._writer(rows).mode("append").save(self.path)

    @property
    def _extras_marker(self) -> str:
        return f"{self.path}/_extra_columns.json"

    def _read(self, paths: Sequence[str], **options: bool) -> DataFrame:
        schema = self.stored_schema()
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).options(basePath=self.path, **options)
        df = reader.parquet(*paths)
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return parquet_writer(unpack_extras(rows, self.schema.names)).mode("overwrite")


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table with Hive-style partition directories.

    Each task writes one file per partition it has rows for, so call `clustered` before writing
    to avoid small files.
    """

    partition_by: tuple[str, ...]

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that small partitions get one file and large ones are split."""
        return rows.hint("rebalance", *self.partition_by)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        self._writer(rows).option("partitionOverwriteMode", "dynamic").save(self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = super()._writer(rows).partitionBy(*self.partition_by)
        return writer.option("partitionOverwriteMode", "static")


class LoadMetadata(NamedTuple):
    """The unique id of a `DailyTable` full load, and whether the load included all increments."""

    generation: str = "unnamed"
    has_increments: bool = False


@dataclass(frozen=True)
class DailyTable(PartitionedTable):
    """A table of one row per `order_id`, partitioned by the year, month and day of `order_date`."""

    partition_by: tuple[str, ...] = DAY_PARTITION_COLUMNS

    def replace(self, rows: DataFrame, has_increments: bool = False) -> None:
        self.replace_clustered(self.clustered(rows), has_increments)

    def replace_clustered(self, rows: DataFrame, has_increments: bool = False) -> None:
        """Overwrite the table like `replace`, with rows that are already `clustered`."""
        super().replace(rows)
        metadata = LoadMetadata(uuid.uuid4().hex, has_increments)
        files.write_marker(self.spark, self._completion_marker, metadata._asdict())

    def last_load(self) -> LoadMetadata | None:
        """Return the latest `replace` metadata, or None if none has run or it is incomplete."""
        marker = files.read_marker(self.spark, self._completion_marker)
        return None if marker is None else LoadMetadata(**marker)

    @property
    def _completion_marker(self) -> str:
        return f"{self.path}/_complete.json"

    def read_range(self, start: date, end: date) -> DataFrame:
        """Read `start` to `end` inclusive, without listing or opening other partitions' files."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return self._read(sorted(map(self.folder_of, self.stored_range(start, end))))

    def read_days(self, days: Collection[Day], skip_damaged: bool = False) -> DataFrame:
        """Read the given days, without listing or opening other partitions' files."""
        paths = [
            path for path in map(self.folder_of, days) if files.exists(self.spark, path)
        ]
        return self._read(sorted(paths), ignoreCorruptFiles=skip_damaged)

    def stored_days(self) -> set[Day]:
        """Return the days that have a partition directory, without validating its files."""
        return set(
            map(
                _parse_day_from_partition_path,
                files.glob_paths(self.spark, self.path, _DAY_PARTITION_GLOB),
            )
        )

    def stored_range(self, start: date, end: date) -> set[date]:
        """Return the `stored_days` from `start` to `end` inclusive."""
        if start > end:
            raise ValueError(f"The range from {start} to {end} ends before it starts.")
        return {day for day in self.stored_days() if day and start <= day <= end}

    def folder_of(self, day: Day) -> str:
        segments = (
            f"{name}={getattr(day, name, _NULL_PARTITION)}"
            for name in DAY_PARTITION_COLUMNS
        )
        return "/".join([self.path, *segments])

    def replace_days(self, staged: "DailyTable", days: Collection[Day]) -> None:
        """Overwrite the partitions for `days` from `staged`, dropping those missing from it.

        One file per partition is copied with an overwrite, which clears the partition, and the
        remaining files are moved. A marker prevents a retry from clearing the partitions again.
        """
        paths_by_day = staged._files_by_day()
        marker_path = f"{staged.path}/_days_cleared.json"
        if not files.exists(self.spark, marker_path):
            if first_files := [first for first, *_ in paths_by_day.values()]:
                self.replace_partitions(
                    pack_extras(staged._read(first_files), self.extras())
                )
            for day in set(days).difference(paths_by_day):
                self._overwrite_with_nothing(day)
            files.write_marker(self.spark, marker_path, {})
        files.for_each(
            self._adopt, [path for _, *rest in paths_by_day.values() for path in rest]
        )

    def adopt_files(self, staged: "DailyTable") -> None:
        """Append the files of `staged` by moving them into the matching partitions. Idempotent."""
        # A task reuses one file name across partitions, so add a prefix to avoid colliding with
        # files moved by `replace_days`.
        move_file = partial(self._adopt, prefix="part-added-")
        files.for_each(
            move_file, list(chain.from_iterable(staged._files_by_day().values()))
        )

    def _files_by_day(self) -> dict[Day, list[str]]:
        paths = sorted(
            files.glob_paths(self.spark, self.path, f"{_DAY_PARTITION_GLOB}/part-*")
        )
        return {
            day: list(day_paths)
            for day, day_paths in groupby(paths, _parse_day_from_file_path)
        }

    def _adopt(self, path: str, prefix: str = "part-") -> None:
        partition_path = self.folder_of(_parse_day_from_file_path(path))
        file_name = prefix + path.rpartition("/")[2].removeprefix("part-")
        files.make_folder(self.spark, partition_path)
        if not files.exists(self.spark, target_path := f"{partition_path}/{file_name}"):
            files.rename(self.spark, path, target_path)

    def _overwrite_with_nothing(self, day: Day) -> None:
        # Dynamic overwrite skips partitions that get no rows, so a static partition spec is needed.
        if not files.glob_paths(self.spark, self.folder_of(day), "[!_.]*"):
            return
        # Spark lists the target directory, so use the closest ancestor that can address the
        # partition. The last value in the spec cannot be null, but a null month implies a null day.
        static_col, spec = (
            ("day", f"day = {day.day}") if day else ("month", "month = NULL, day")
        )
        parent = self.folder_of(day).rpartition(f"/{static_col}=")[0]
        view = f"days_{uuid.uuid4().hex}"
        reader = self.spark.read.schema(self.schema).option(
            "partitionOverwriteMode", "static"
        )
        reader.parquet(parent).createTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {view} PARTITION ({spec}) SELECT * FROM {{nothing}}",
                nothing=empty_dataframe(self.spark, self.schema).drop(static_col),
            )
        finally:
            self.spark.catalog.dropTempView(view)


def partition_day() -> Column:
    """Build a date column from the year, month and day partition columns."""
    return F.make_date(*DAY_PARTITION_COLUMNS)


def collect_order_dates(rows: DataFrame) -> set[Day]:
    """Collect the distinct `order_date` values. Dates have low cardinality, so this is bounded."""
    return {day for (day,) in rows.select("order_date").distinct().collect()}


def _parse_day_from_file_path(path: str) -> Day:
    return _parse_day_from_partition_path(path.rpartition("/")[0])


def _parse_day_from_partition_path(path: str) -> Day:
    values = [
        segment.partition("=")[2]
        for segment in path.split("/")[-len(DAY_PARTITION_COLUMNS) :]
    ]
    return date(*map(int, values)) if values[0].isdigit() else None


@dataclass(frozen=True)
class RunLog:
    """An append-only table partitioned by `run_id`.

    Rerunning with the same id overwrites that run's partition, so retries are idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType
    format: Literal["parquet", "json"] = "parquet"

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField("run_id", StringType())])

    def read(self) -> DataFrame:
        """Read all runs, including the `run_id` column. Empty before the first run."""
        return self._load(self.path, self.stored_schema)

    def has_run(self, run_id: str) -> bool:
        """Return whether the run has committed a data file."""
        return bool(files.glob_paths(self.spark, self._folder(run_id), "part-*"))

    def read_run(self, run_id: str) -> DataFrame:
        """Read one run, including any extra columns it wrote, without listing other runs."""
        if self.format == "parquet" and self.has_run(run_id):
            return self.spark.read.parquet(self._folder(run_id))
        return self._load(self._folder(run_id), self.schema)

    def append(self, rows: DataFrame, run_id: str) -> None:
        rows = unpack_extras(rows, self.schema.names)
        writer = (
            rows.write.format("json") if self.format == "json" else parquet_writer(rows)
        )
        if self.format == "json":
            writer = writer.options(
                timeZone="UTC", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"
            )
        writer.mode("overwrite").save(self._folder(run_id))

    def _folder(self, run_id: str) -> str:
        return f"{self.path}/run_id={validate_run_id(run_id)}"

    def _load(self, path: str, schema: StructType) -> DataFrame:
        if not files.exists(self.spark, path):
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).format(self.format).load(path)


def validate_run_id(run_id: str) -> str:
    """Return `run_id`, or raise ValueError if it is not safe to use as a directory name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", run_id):
        raise ValueError(
            f"A run id is made of letters, digits, '.', '_' and '-', not {run_id!r}."
        )
    return run_id


class Snapshot(NamedTuple):
    """A committed version of a `SnapshotTable`, with its commit metadata in `notes`."""

    version: int
    rows: DataFrame
    notes: dict[str, Any]


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table whose next snapshot is computed from the current one.

    Versions rotate through a fixed set of subdirectories and are committed by writing a marker.
    Readers never see a partial version, an interrupted write loses no data, and storage is bounded.
    """

    spark: SparkSession
    path: str
    schema: StructType

    SLOTS = 3

    def exists(self) -> bool:
        return self._newest_marker() is not None

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty version 0 before the first write."""
        marker = self._newest_marker()
        if marker is None:
            return Snapshot(0, empty_dataframe(self.spark, self.schema), {})
        return Snapshot(
            marker["version"], self._slot(marker["version"]).read(), marker["notes"]
        )

    def read(self) -> DataFrame:
        return self.current().rows

    def notes(self) -> dict[str, Any]:
        """Return the `current` snapshot's commit metadata without accessing its data files."""
        return (self._newest_marker() or {}).get("notes", {})

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Commit `rows`, which may derive from the current snapshot, with `notes` as metadata."""
        marker = self._newest_marker()
        version = marker["version"] + 1 if marker else 1
        self._slot(version).replace(rows)
        files.write_marker(
            self.spark, self._marker(version), {"version": version, "notes": notes}
        )

    def _slot(self, version: int) -> Table:
        return Table(
            self.spark, f"{self.path}/slot-{version % self.SLOTS}", self.schema
        )

    def _marker(self, version: int) -> str:
        return f"{self._slot(version).path}/_version.json"

    def _newest_marker(self) -> dict[str, Any] | None:
        markers = (
            files.read_marker(self.spark, self._marker(slot))
            for slot in range(self.SLOTS)
        )
        return max(
            filter(None, markers), key=lambda marker: marker["version"], default=None
        )
