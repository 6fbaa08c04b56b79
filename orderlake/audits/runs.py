"""Audits of cleaning runs, based on the quality report history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators.running import lag_value, row_number, add_window_measures

# Row counts break ties between runs with the same timestamp.
RUN_ORDER = ("run_ts", "total_raw", "total_valid", "total_invalid")


def latest_quality_report(reports: DataFrame) -> DataFrame:
    """Return the quality report for the latest run."""
    latest_first = [F.desc(name) for name in RUN_ORDER]
    return reports.select(schemas.QUALITY_REPORT.names).orderBy(latest_first).limit(1)


def quality_trend(reports: DataFrame) -> DataFrame:
    """Number distinct runs and report reject rate, unaccounted rows and change in valid rows."""
    measures = {"run_no": row_number(), "valid_before": lag_value("total_valid")}
    runs = add_window_measures(
        reports.select(*RUN_ORDER).distinct(), [], RUN_ORDER, measures
    )
    valid_change = F.col("total_valid") - F.col("valid_before")
    return runs.select(
        "run_no",
        *RUN_ORDER,
        F.try_divide("total_invalid", "total_raw").alias("reject_rate"),
        (F.col("total_raw") - F.col("total_valid") - F.col("total_invalid")).alias(
            "unaccounted"
        ),
        valid_change.alias("valid_change"),
        (valid_change < 0).eqNullSafe(True).alias("shrank"),
    )
