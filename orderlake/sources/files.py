"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 16
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists. File system errors are propagated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the entries directly inside `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count the entries directly inside `folder`, or return 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def is_missing(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a literal path that does not exist. Globs are left to Spark."""
    return not _GLOB_CHAR_PATTERN.search(location) and not exists(spark, location)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match a glob. A missing folder yields an empty list."""
    escaped_folder = _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. `target` must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _path(spark, target)):
        raise OSError(f"Could not rename {source} to {target}.")


def for_each(action: Callable[[str], object], paths: Iterable[str]) -> None:
    """Apply `action` to the paths concurrently, since the calls are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        list(pool.map(action, paths))


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield an output path in a hidden staging folder under `parent` that is deleted on exit.

    Spark's readers skip names that start with an underscore. Only the randomly named folder
    created here is ever deleted.
    """
    staging_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield f"{staging_dir}/output"
    finally:
        fs.delete(hadoop_path, True)


def write_marker(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Atomically create a small JSON marker file."""
    temp_path = f"{path}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_marker(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a file created by `write_marker`, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _path(spark: SparkSession, path: str) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
