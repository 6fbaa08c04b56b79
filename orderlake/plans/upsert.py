"""Upsert a batch of orders into the fact table, at a cost that scales with the affected data.

The order index identifies the daily partitions containing the batch's orders; no others are listed
or read. A partition that loses a row is rewritten; an insert-only partition gets a file appended.
Plain Parquet cannot swap multiple partitions atomically, so an upsert runs in two phases:

1. Prepare. Quarantine the rejects, write the changes to the staging zone, and write a commit
   marker. The fact table is not modified yet.
2. Publish. Apply the staged rows to the fact table, refresh the index, totals and catalog, write
   the quality report, record the batch as applied and rename the commit marker to mark it
   published. Everything before that rename is idempotent.

An upsert with a pending commit marker is completed by the next job that writes the fact table.
Commit markers and applied run ids are scoped to one load generation and invalidated by the next
load. Readers may see duplicate or missing orders while partitions are being published.
"""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.checkpoints import materialize_with_metrics
from orderlake.lake import Lake
from orderlake.operators import skew
from orderlake.operators.cleaning import Outcomes, materialize_outcomes, valid_versions
from orderlake.operators.extras import get_passthrough_columns, pack_extras
from orderlake.operators.key_set import KeySet
from orderlake.operators.slim import cluster_orders
from orderlake.operators.validate import DEFAULT_POLICY, Policy
from orderlake.plans.runs import Run, quarantine_rejects, report_run
from orderlake.plans.totals import refresh_customer_totals, refresh_daily_totals
from orderlake.session import run_concurrently
from orderlake.sources import catalog, files
from orderlake.sources.raw import OrderFeed
from orderlake.sources.tables import (
    DAY_PARTITION_COLUMNS,
    DailyTable,
    Day,
    validate_run_id,
    empty_dataframe,
)

# Staged rows overwrite a partition, are appended to one, or log an inserted or deleted row.
_REWRITTEN = "rewritten"
_ADDED = "added"
_CAME = "came"
_WENT = "went"
# Publishing copies overwrite files but moves append files. For partitions with at least this many
# rows, only a small fraction is therefore staged as the overwrite and the rest as appends.
LARGE_DAY_ROWS = 10_000
_ROWS_PER_COPIED_ROW = 100


@dataclass(frozen=True)
class _PreparedUpsert:
    """A staged upsert, its batch number since the load, and a rewrite flag per affected partition."""

    run: Run
    generation: str
    batch_no: int
    days: dict[Day, bool]


def upsert_orders(
    lake: Lake, batch: DataFrame, run_id: str, policy: Policy = DEFAULT_POLICY
) -> Run:
    """Merge `batch` into the fact table, producing the same result as a full rebuild.

    `run_id` is the batch's idempotency key, e.g. its file name: an id already applied since the
    last load is a no-op. The run's `total_raw` counts the batch plus the matching existing orders.
    Extra columns of the fact table are preserved, and populated from the batch if it has them.
    """
    if not lake.fact.exists():
        lake.fact.replace(empty_dataframe(lake.spark, schemas.FACT))
    if lake.fact.last_load() is None:
        raise RuntimeError(
            f"The last load of {lake.fact.path} did not finish. Rebuild it first."
        )
    resume_interrupted_upsert(lake)
    if applied_marker := files.read_marker(
        lake.spark, _applied_marker_path(lake, run_id)
    ):
        return Run(**applied_marker)
    prepared = _prepare_upsert(lake, batch, run_id, policy)
    _publish(lake, prepared)
    return prepared.run


def resume_interrupted_upsert(lake: Lake) -> None:
    """Republish the last upsert if it was interrupted after writing its commit marker."""
    prepared = _read_commit_marker(lake)
    last_load = lake.fact.last_load()
    if prepared and last_load and prepared.generation == last_load.generation:
        _publish(lake, prepared)


def _prepare_upsert(
    lake: Lake, batch: DataFrame, run_id: str, policy: Policy
) -> _PreparedUpsert:
    (batch, ids, hot_ids), _ = run_concurrently(
        lake.spark, lambda: _ingest_batch(lake, batch, policy), lake.order_index.prepare
    )
    existing_df = OrderFeed(
        ids.matching(_read_orders_for_days(lake, lake.order_index.days_holding(ids)))
    ).orders()
    versions_df = batch.withColumn("stored", F.lit(False)).unionByName(
        existing_df.withColumn("stored", F.lit(True)), allowMissingColumns=True
    )
    # Break ties in favor of the existing version, so a redelivery modifies no partitions.
    outcomes = materialize_outcomes(versions_df, policy, hot_ids, tie_break=["stored"])
    run, days = run_concurrently(
        lake.spark,
        lambda: quarantine_rejects(lake, outcomes, run_id),
        lambda: _stage_changes(lake, outcomes, ids),
    )
    batch_no = 1 + files.count_entries(lake.spark, _applied_markers_folder(lake))
    prepared = _PreparedUpsert(run, lake.fact.last_load().generation, batch_no, days)
    _write_commit_marker(lake, prepared)
    return prepared


def _ingest_batch(
    lake: Lake, batch: DataFrame, policy: Policy
) -> tuple[DataFrame, KeySet, list]:
    """Return the typed, materialized batch, the order ids of its valid rows, and its hot keys."""
    typed_df = OrderFeed(batch).orders(lake.fact.extras())
    orders_df, metrics = materialize_with_metrics(typed_df, size=F.count("*"))
    ids, hot_ids = run_concurrently(
        lake.spark,
        lambda: KeySet.of(valid_versions(orders_df, policy), "order_id"),
        lambda: (
            skew.detect_hot_keys(orders_df, "order_id")
            if metrics["size"] >= skew.MIN_HOT_ROWS
            else []
        ),
    )
    return orders_df, ids, hot_ids


def _read_orders_for_days(lake: Lake, days: set[Day]) -> DataFrame:
    return pack_extras(lake.fact.read_days(days), lake.fact.extras())


def _stage_changes(lake: Lake, outcomes: Outcomes, ids: KeySet) -> dict[Day, bool]:
    """Stage the changes and return, for each affected partition, whether it loses an existing row."""
    changes_df = outcomes.kept.filter("NOT stored").unionByName(
        outcomes.rejected.filter("stored")
    )
    days = dict(changes_df.groupBy("order_date").agg(F.max("stored")).collect())
    days_to_rewrite = {day for day, has_deletes in days.items() if has_deletes}

    existing_df = _read_orders_for_days(lake, days_to_rewrite)
    unaffected_df = ids.others(existing_df)
    is_rewritten = skew.isin_null_safe(F.col("order_date"), days_to_rewrite)
    latest_df = outcomes.kept.filter(is_rewritten | ~F.col("stored"))
    change_log_df = changes_df.withColumns(
        dict.fromkeys(DAY_PARTITION_COLUMNS, F.lit(None).cast("int"))
    )

    is_large_partition = skew.isin_null_safe(
        F.col("order_date"), _find_large_days(existing_df)
    )
    is_moved = is_large_partition & (F.xxhash64("order_id") % _ROWS_PER_COPIED_ROW != 0)
    staged_as = F.when(is_rewritten & ~is_moved, _REWRITTEN).otherwise(_ADDED)
    columns = [*schemas.FACT.names, *get_passthrough_columns(unaffected_df)]
    staged_df = (
        unaffected_df.select(*columns, staged_as.alias("staged_as"))
        .union(latest_df.select(*columns, staged_as))
        .union(
            change_log_df.select(
                *columns, F.when(F.col("stored"), _WENT).otherwise(_CAME)
            )
        )
    )
    lake.staged_upsert.replace(cluster_orders(lake.staged_upsert, staged_df))
    return days


def _find_large_days(existing_df: DataFrame) -> set[Day]:
    if skew.fits_one_task(existing_df):
        return set()
    daily_counts = existing_df.groupBy("order_date").count().collect()
    return {day for day, row_count in daily_counts if row_count >= LARGE_DAY_ROWS}


def _publish(lake: Lake, prepared: _PreparedUpsert) -> None:
    spark, days = lake.spark, set(prepared.days)
    if days:
        days_to_rewrite = [day for day in days if prepared.days[day]]
        inserts_df, deletes_df = (
            _get_staging_table(lake, staged_as).read_days([None])
            for staged_as in (_CAME, _WENT)
        )
        lake.fact.replace_days(_get_staging_table(lake, _REWRITTEN), days_to_rewrite)
        lake.fact.adopt_files(_get_staging_table(lake, _ADDED))
        run_concurrently(
            spark,
            lambda: lake.order_index.add(inserts_df, prepared.batch_no),
            lambda: refresh_daily_totals(lake, days),
            lambda: refresh_customer_totals(lake, days, inserts_df.union(deletes_df)),
        )
    report_run(lake, prepared.run)
    catalog.follow_upsert(lake, days, prepared.run.run_id)
    if not files.exists(
        spark, marker_path := _applied_marker_path(lake, prepared.run.run_id)
    ):
        files.write_marker(spark, marker_path, asdict(prepared.run))
    files.rename(
        spark,
        _staging_marker_path(lake, "sealed"),
        _staging_marker_path(lake, "published"),
    )


def _get_staging_table(lake: Lake, staged_as: str) -> DailyTable:
    path = f"{lake.staged_upsert.path}/staged_as={staged_as}"
    return DailyTable(lake.spark, path, lake.fact.stored_schema())


def _applied_markers_folder(lake: Lake) -> str:
    # Stored under the fact table, so the next load clears the markers along with the batches' rows.
    return f"{lake.fact.path}/_applied"


def _applied_marker_path(lake: Lake, run_id: str) -> str:
    return f"{_applied_markers_folder(lake)}/{validate_run_id(run_id)}.json"


def _staging_marker_path(lake: Lake, name: str) -> str:
    # Stored under the staging table, so staging the next batch clears the marker.
    return f"{lake.staged_upsert.path}/_{name}.json"


def _write_commit_marker(lake: Lake, prepared: _PreparedUpsert) -> None:
    days = [
        (day and day.isoformat(), is_rewritten)
        for day, is_rewritten in prepared.days.items()
    ]
    marker = asdict(prepared) | {"days": days}
    files.write_marker(lake.spark, _staging_marker_path(lake, "sealed"), marker)


def _read_commit_marker(lake: Lake) -> _PreparedUpsert | None:
    marker = files.read_marker(lake.spark, _staging_marker_path(lake, "sealed"))
    if marker is None:
        return None
    days = {
        day and date.fromisoformat(day): is_rewritten
        for day, is_rewritten in marker["days"]
    }
    return _PreparedUpsert(
        Run(**marker["run"]), marker["generation"], marker["batch_no"], days
    )
