"""Streaming jobs that ingest increments into the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas
from orderlake.checkpoints import materialize
from orderlake.lake import Lake
from orderlake.operators.conform import conform, with_order_time
from orderlake.operators.validate import DEFAULT_POLICY, Policy
from orderlake.plans.upsert import upsert_orders
from orderlake.session import run_concurrently
from orderlake.sources import files
from orderlake.sources.json_lines import parse_json_orders
from orderlake.sources.lines import add_line_numbers
from orderlake.streaming.batches import for_each_batch
from orderlake.streaming.feeds import increment_files


def upsert_stream(
    orders: DataFrame,
    lake: Lake,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into the fact table, writing its rejects, report and running totals.

    The fact table is the only state, so the latest version wins however late it arrives. Raises if
    a batch load has since overwritten the table and discarded this checkpoint's upserts.
    """

    def upsert_batch(batch_df: DataFrame, run_id: str) -> None:
        _bind_checkpoint_to_load(lake, checkpoint)
        upsert_orders(lake, batch_df, run_id, policy)
        _bind_checkpoint_to_load(lake, checkpoint)

    _bind_checkpoint_to_load(lake, checkpoint)
    return for_each_batch(orders, upsert_batch, checkpoint, interval)


def _bind_checkpoint_to_load(lake: Lake, checkpoint: str) -> None:
    """Record in the checkpoint which fact table load, if any, the stream is based on."""
    spark = lake.spark
    marker_dir = f"{checkpoint}/fact-loads"
    load = lake.fact.last_load()
    if load is None or files.exists(
        spark, marker_path := f"{marker_dir}/{load.generation}.json"
    ):
        return
    if not load.has_increments and files.glob_paths(spark, marker_dir, "*.json"):
        raise RuntimeError(
            f"A batch load has replaced the fact that {checkpoint} belongs to, so the increments "
            "it has seen are missing. Run a rebuild, or start over with a new checkpoint."
        )
    files.write_marker(spark, marker_path, {})


def upsert_available_increments(
    lake: Lake,
    checkpoint: str,
    folder: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    **reader_options: str | int,
) -> None:
    """Upsert the increment files this checkpoint has not yet processed, blocking until done."""
    orders = increment_files(
        lake.spark, folder or lake.raw.increments, **reader_options
    )
    upsert_stream(orders, lake, checkpoint, policy).awaitTermination()


def screen_lines(
    lines: DataFrame,
    lake: Lake,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate each non-blank JSON line and route it to exactly one of two tables.

    Valid orders go to `lake.accepted_lines`. The rest go to `lake.rejected_lines` with their raw
    text and reject reason. `lines` must have a `line_no` column or come from `feeds.text_lines`.
    """

    def validate_batch(batch_df: DataFrame, run_id: str) -> None:
        numbered_df = (
            batch_df if "line_no" in batch_df.columns else add_line_numbers(batch_df)
        )
        failed_rules = F.when(~policy.passes(), policy.failed_rules())
        reject_reason = F.when(F.col("malformed"), "malformed").otherwise(failed_rules)
        is_rejected = F.col("reject_reason").isNotNull()
        flagged_df = materialize(
            with_order_time(parse_json_orders(numbered_df))
            .withColumn("reject_reason", reject_reason)
            .withColumn("line_text", F.when(is_rejected, F.col("line_text")))
        )
        run_concurrently(
            lake.spark,
            lambda: lake.accepted_lines.append(flagged_df.filter(~is_rejected), run_id),
            lambda: lake.rejected_lines.append(
                flagged_df.filter(is_rejected).hint("rebalance"), run_id
            ),
        )

    return for_each_batch(lines, validate_batch, checkpoint, interval)


def drop_redeliveries(
    records: DataFrame, lake: Lake, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate records, appending each to `lake.first_deliveries` when it first arrives.

    Uses an aggregation because `dropDuplicates` would shuffle every copy of a record to one task.
    In a stream, `current_timestamp` is the batch timestamp, even on replay, so a record is new when
    its first-seen and last-seen timestamps are equal. State is never evicted.
    """
    deduplicated_df = (
        conform(records, schemas.INCREMENT)
        .withColumn("seen", F.current_timestamp())
        .groupBy(schemas.INCREMENT.names)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
    )
    new_df = deduplicated_df.filter("is_new")
    return for_each_batch(
        new_df, lake.first_deliveries.append, checkpoint, interval, "update"
    )
