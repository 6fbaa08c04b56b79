"""Materialize intermediate results to shared storage so that they survive executor loss."""

import threading
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderlake.session import CHECKPOINT_DIR_KEY
from orderlake.sources.files import qualified

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's shared directory under `spark.checkpoint.dir`, setting it if needed."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            qualified(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and save the result as a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect the given aggregate metrics in the same pass."""
    observed, observation = observe(rows, metrics)
    return materialize(observed), observation.get


def materialize_parquet(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. Prefer this to `materialize` for join inputs.

    A checkpoint inherits its plan's size estimate, which aggregates overstate and repeated joins
    inflate without limit. Parquet reports its actual size, so Spark picks the right join strategy.
    """
    path = new_temp_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_parquet_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` as Parquet and collect the given aggregate metrics in the same pass."""
    observed, observation = observe(rows, metrics)
    return materialize_parquet(observed), observation.get


def observe(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach an Observation to `rows` that collects `metrics` during the next action.

    Do not shuffle between the observation and the action: Spark avoids double-counting retried
    tasks only in a job's final stage.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_columns), observation
