"""Streaming jobs that maintain small order monitoring tables, independent of the fact table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.checkpoints import materialize_with_metrics
from orderlake.functions.numbers import line_revenue
from orderlake.functions.text import PENDING, normalize_status
from orderlake.functions.times import utc_hour
from orderlake.lake import Lake
from orderlake.operators.cleaning import VERSION_ORDER, valid_versions
from orderlake.operators.conform import cast_orders, with_order_time
from orderlake.operators.validate import DEFAULT_POLICY
from orderlake.reports.standard import merge_state_totals, totals_per_state
from orderlake.streaming.batches import for_each_batch


def track_hourly_intake(
    orders: DataFrame, lake: Lake, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `lake.hourly_intake`: totals of valid, timestamped rows per hour of order time.

    These are gross totals that include every order version and duplicate.
    """
    totals_df = (
        valid_versions(cast_orders(orders))
        .filter(F.col("order_ts_parsed").isNotNull())
        .groupBy(utc_hour(F.col("order_ts_parsed")).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("qty").alias("units"),
            F.sum(line_revenue()).alias("revenue"),
        )
    )

    def write_totals(hourly_totals_df: DataFrame, run_id: str) -> None:
        lake.hourly_intake.replace(hourly_totals_df, run_id=run_id)

    return for_each_batch(totals_df, write_totals, checkpoint, interval, "complete")


def track_state_intake(
    orders: DataFrame,
    customers: DataFrame,
    lake: Lake,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `lake.state_intake`: raw row counts and revenue per customer state.

    Each batch is pre-aggregated by customer, joined to the customer dimension and merged into the
    table. The table records the last `run_id` it applied, so replays are idempotent.
    """

    def merge_batch(batch_df: DataFrame, run_id: str) -> None:
        snapshot = lake.state_intake.current()
        if snapshot.notes.get("run_id") != run_id:
            totals_df = snapshot.rows.unionByName(totals_per_state(batch_df, customers))
            lake.state_intake.replace(merge_state_totals(totals_df), run_id=run_id)

    return for_each_batch(cast_orders(orders), merge_batch, checkpoint, interval)


def track_pending_orders(
    orders: DataFrame,
    lake: Lake,
    checkpoint: str,
    overdue_after: timedelta = timedelta(hours=24),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `lake.pending_orders`, flagging orders pending past `overdue_after` as `overdue`.

    Age is measured against the maximum `landed_at` seen so far, so replays are deterministic. State
    also keeps the latest version of non-pending orders, so a stale version cannot reopen them.
    """
    # Invalid rows still advance the clock. They are grouped under a null id that is never output.
    version = F.struct(*VERSION_ORDER)
    latest_df = (
        with_order_time(cast_orders(orders, keep=["landed_at"]))
        .groupBy(F.when(DEFAULT_POLICY.passes(), F.col("order_id")).alias("order_id"))
        .agg(F.max(version).alias("version"), F.max("landed_at").alias("landed_at"))
        .select("order_id", "version.*", "landed_at")
    )

    def merge_batch(updates_df: DataFrame, run_id: str) -> None:
        updates_df, metrics = materialize_with_metrics(
            updates_df, clock=F.unix_micros(F.max("landed_at"))
        )
        snapshot = lake.pending_orders.current()
        timestamps = [
            ts
            for ts in (metrics["clock"], snapshot.notes.get("clock"))
            if ts is not None
        ]
        clock_micros = max(timestamps, default=None)

        is_pending = F.col("order_id").isNotNull() & (
            normalize_status(F.col("status")) == PENDING
        )
        pending_df = updates_df.filter(is_pending).select(
            "order_id",
            "customer_id",
            F.col("order_ts_parsed").alias("pending_since"),
            line_revenue().alias("revenue"),
        )
        unchanged_df = snapshot.rows.drop("overdue").join(
            updates_df, "order_id", "left_anti"
        )
        age_micros = F.lit(clock_micros).cast("long") - F.unix_micros("pending_since")
        is_overdue = (
            age_micros > overdue_after // timedelta(microseconds=1)
        ).eqNullSafe(True)
        merged_df = unchanged_df.unionByName(pending_df).withColumn(
            "overdue", is_overdue
        )
        lake.pending_orders.replace(merged_df, run_id=run_id, clock=clock_micros)

    return for_each_batch(latest_df, merge_batch, checkpoint, interval, "update")


def overdue_orders(lake: Lake) -> DataFrame:
    """Return the orders that `track_pending_orders` has flagged as overdue."""
    return lake.pending_orders.read().filter("overdue").drop("overdue")
