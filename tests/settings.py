"""Context managers that temporarily override Spark session config and library thresholds."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from orderlake.operators import running, skew


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: salting, segmentation and no broadcast joins."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "0",
        "spark.sql.files.maxPartitionBytes": "8k",
    }
    with (
        session_settings(spark, overrides),
        patch.multiple(skew, SAMPLE_FRACTION=0.5, MIN_HOT_ROWS=4),
        patch.multiple(running, MIN_SEGMENT_ROWS=3),
    ):
        yield
