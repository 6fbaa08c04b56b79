"""Record the rejected rows and the quality report of each cleaning run."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.lake import Lake
from orderlake.operators.cleaning import Outcomes
from orderlake.operators.conform import cast_columns


@dataclass(frozen=True)
class Run:
    """A cleaning run's id and its counts of order rows read, kept and quarantined."""

    run_id: str
    total_raw: int
    total_valid: int
    total_invalid: int


def new_run_id() -> str:
    """Generate a unique run id that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def quarantine_rejects(lake: Lake, outcomes: Outcomes, run_id: str) -> Run:
    """Append the run's rejected rows, if any, to the quarantine table."""
    run = Run(run_id, **outcomes.counts)
    if run.total_invalid:
        append_rejects(lake, outcomes.rejected, run_id)
    return run


def append_rejects(lake: Lake, rejects_df: DataFrame, run_id: str) -> None:
    """Quarantine `schemas.REJECT` rows, including any extra and malformed-record columns."""
    lake.quarantine.append(cast_columns(rejects_df, schemas.MALFORMED_RECORD), run_id)


def add_run_timestamp(df: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Add a `run_ts` column, defaulting to the current timestamp."""
    return df.withColumn(
        "run_ts", F.current_timestamp() if run_ts is None else F.lit(run_ts)
    )


def report_run(lake: Lake, run: Run) -> None:
    """Append the run's quality report. Call after writing the fact and quarantine tables."""
    metric_names = ("total_raw", "total_valid", "total_invalid")
    metric_cols = [
        F.lit(getattr(run, name)).cast("long").alias(name) for name in metric_names
    ]
    report_df = lake.spark.range(1, numPartitions=1).select(metric_cols)
    lake.quality_reports.append(add_run_timestamp(report_df), run.run_id)
