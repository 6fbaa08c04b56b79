"""Jobs that build the fact table from the full history: batch load, rebuilds and backfill.

None of them depends on the rows it overwrites, so an interrupted job can simply be rerun.
`inputs` defaults to the lake's raw zone.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.audits.storage import compare_daily_partitions
from orderlake.checkpoints import materialize_parquet
from orderlake.lake import Lake, RawInputs
from orderlake.operators.cleaning import (
    current_orders,
    matching_order_ids,
    materialize_outcomes,
)
from orderlake.operators.conform import conform
from orderlake.operators.extras import (
    EMPTY_EXTRAS_SCHEMA,
    get_passthrough_columns,
    pack_extras,
    get_undeclared_columns,
)
from orderlake.operators.skew import fits_one_task, detect_hot_keys_from_splits
from orderlake.operators.validate import DEFAULT_POLICY, Policy
from orderlake.operators.versions import deduplicate_by_key
from orderlake.plans.compaction import get_all_increment_feeds
from orderlake.plans.runs import Run, new_run_id, quarantine_rejects, report_run
from orderlake.plans.totals import recompute_totals
from orderlake.plans.upsert import resume_interrupted_upsert
from orderlake.session import run_concurrently
from orderlake.sources import catalog
from orderlake.sources.raw import OrderFeed, csv_line_feed, read_export
from orderlake.sources.tables import (
    Day,
    RunLog,
    Table,
    validate_run_id,
    collect_order_dates,
)

_RESERVED_COLUMNS = frozenset([*schemas.QUARANTINED_ORDER.names, "run_id"])


def load_batch(
    lake: Lake,
    inputs: RawInputs | None = None,
    policy: Policy = DEFAULT_POLICY,
    run_id: str | None = None,
) -> Run:
    """Build the star schema from the order, customer and product exports.

    The fact table is overwritten using only the order export. Run `rebuild` afterwards to
    restore previously merged increments.
    """
    inputs, run_id = inputs or lake.raw, validate_run_id(run_id or new_run_id())
    export_feed, extras_schema = _read_order_export(lake, inputs)
    run, _, _ = run_concurrently(
        lake.spark,
        lambda: _replace_fact(lake, export_feed, [], extras_schema, policy, run_id),
        lambda: load_customers(lake, inputs, run_id),
        lambda: load_products(lake, inputs, run_id),
    )
    return _finalize_run(lake, run)


def load_customers(
    lake: Lake, inputs: RawInputs | None = None, run_id: str | None = None
) -> None:
    """Overwrite the customer dimension with the export, deduplicated by id with values unchanged."""
    inputs = inputs or lake.raw
    _load_dimension(
        lake.dim_customers, inputs.customers, inputs, lake.malformed_customers, run_id
    )


def load_products(
    lake: Lake, inputs: RawInputs | None = None, run_id: str | None = None
) -> None:
    """Overwrite the product dimension with the export, deduplicated by id with values unchanged."""
    inputs = inputs or lake.raw
    _load_dimension(
        lake.dim_products, inputs.products, inputs, lake.malformed_products, run_id
    )


def rebuild(
    lake: Lake,
    inputs: RawInputs | None = None,
    policy: Policy = DEFAULT_POLICY,
    run_id: str | None = None,
) -> Run:
    """Rebuild the fact table from the export and all increments, compacted or not.

    Neither source takes precedence during deduplication.
    """
    inputs = inputs or lake.raw
    export_feed, extras_schema = _read_order_export(lake, inputs)
    increment_feeds = get_all_increment_feeds(lake, inputs.increments)
    return _finalize_run(
        lake,
        _replace_fact(
            lake, export_feed, increment_feeds, extras_schema, policy, run_id
        ),
    )


def rebuild_from_lines(
    lake: Lake,
    csv_location: str,
    json_location: str,
    policy: Policy = DEFAULT_POLICY,
    run_id: str | None = None,
) -> Run:
    """Like `rebuild`, for CSV files whose headers may be missing and for tables of raw lines."""
    export_feed = csv_line_feed(lake.spark, csv_location)
    increment_feeds = get_all_increment_feeds(lake, json_location)
    return _finalize_run(
        lake,
        _replace_fact(
            lake, export_feed, increment_feeds, EMPTY_EXTRAS_SCHEMA, policy, run_id
        ),
    )


def verify_fact(
    lake: Lake, inputs: RawInputs | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report whether each daily partition is `intact`, i.e. matches what `rebuild` would write."""
    return compare_daily_partitions(
        lake.fact.read(), current_orders(_read_order_history(lake, inputs), policy)
    )


def backfill(
    lake: Lake,
    first: date,
    last: date,
    inputs: RawInputs | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> set[Day]:
    """Rebuild only the daily partitions from `first` through `last` from the raw inputs.

    Their existing files are never opened, so corrupt files are tolerated. The full history is
    scanned because an order's latest version may fall outside the range, but only orders with a
    version inside it are shuffled.

    Returns the dates of other partitions that are stale for those orders. Until they are also
    backfilled, the fact table and its totals may double-count or miss those orders.
    """
    spark = lake.spark
    fact = lake.fact
    staging_table = lake.staged_backfill
    resume_interrupted_upsert(lake)
    days_to_replace = fact.stored_range(first, last)
    in_range = F.col("order_date").between(first, last)
    history_df = _read_order_history(lake, inputs)
    ids = matching_order_ids(history_df, in_range)
    latest_df = materialize_parquet(
        ids.confirmed(current_orders(ids.candidates(history_df), policy))
    )

    out_of_range_df = ids.matching(
        fact.read_days(fact.stored_days() - days_to_replace, skip_damaged=True)
    )
    comparison_df = compare_daily_partitions(
        out_of_range_df, latest_df.filter(~in_range.eqNullSafe(True))
    )
    _, stale_days = run_concurrently(
        spark,
        lambda: staging_table.replace(latest_df.filter(in_range)),
        lambda: collect_order_dates(comparison_df.filter("NOT intact")),
    )
    lake.order_index.forget()
    fact.replace_days(staging_table, days_to_replace)
    recompute_totals(lake)
    catalog.sync_catalog_after_load(lake)
    return stale_days


def _read_order_export(lake: Lake, inputs: RawInputs) -> tuple[OrderFeed, StructType]:
    export_df = read_export(lake.spark, inputs.orders, schemas.ORDER, inputs.multiline)
    extras_schema = _resolve_extra_columns(export_df, schemas.ORDER, inputs)
    if conflicting_columns := _RESERVED_COLUMNS.intersection(
        map(str.lower, extras_schema.names)
    ):
        raise ValueError(
            f"The lake has columns of its own named {', '.join(sorted(conflicting_columns))}."
        )
    return OrderFeed(export_df), extras_schema


def _resolve_extra_columns(
    export_df: DataFrame, schema: StructType, inputs: RawInputs
) -> StructType:
    extras_schema = get_undeclared_columns(export_df, schema)
    if extras_schema and not inputs.keep_extra_columns:
        logging.getLogger(__name__).warning(
            "Leaving out the undeclared columns %s.", extras_schema.names
        )
        return EMPTY_EXTRAS_SCHEMA
    return extras_schema


def _load_dimension(
    table: Table,
    location: str,
    inputs: RawInputs,
    malformed_log: RunLog,
    run_id: str | None,
) -> None:
    export_df = read_export(table.spark, location, table.schema, inputs.multiline)
    if "malformed_text" in export_df.columns:
        is_malformed = F.col("malformed_text").isNotNull()
        if not export_df.filter(is_malformed).isEmpty():
            malformed_log.append(
                export_df.filter(is_malformed).hint("rebalance"), run_id or new_run_id()
            )
        export_df = export_df.filter(~is_malformed).drop(
            *schemas.MALFORMED_RECORD.names
        )
    export_df = pack_extras(
        export_df, _resolve_extra_columns(export_df, table.schema, inputs)
    )
    conformed_df = conform(
        export_df, table.schema, keep=get_passthrough_columns(export_df)
    )
    table.replace(deduplicate_by_key(conformed_df, table.schema.names[0]))


def _read_order_history(lake: Lake, inputs: RawInputs | None) -> DataFrame:
    """Read all order versions as typed rows, including the existing fact table's extra columns."""
    inputs = inputs or lake.raw
    export_feed = OrderFeed(
        read_export(lake.spark, inputs.orders, schemas.ORDER, inputs.multiline)
    )
    return _union_feeds(
        [export_feed, *get_all_increment_feeds(lake, inputs.increments)],
        lake.fact.extras(),
    )


def _union_feeds(feeds: Sequence[OrderFeed], extras_schema: StructType) -> DataFrame:
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, (feed.orders(extras_schema) for feed in feeds))


def _detect_hot_order_ids(feeds: Sequence[OrderFeed]) -> list[str | None]:
    if fits_one_task(*(feed.stored for feed in feeds)):
        return []
    sample_df = reduce(DataFrame.union, (feed.id_sample() for feed in feeds))
    return detect_hot_keys_from_splits(sample_df, "order_id")


def _estimate_row_count(feeds: Sequence[OrderFeed]) -> int:
    if fits_one_task(*(feed.stored for feed in feeds)):
        return 0
    return sum(feed.rough_count() for feed in feeds)


def _replace_fact(
    lake: Lake,
    export_feed: OrderFeed,
    increment_feeds: Sequence[OrderFeed],
    extras_schema: StructType,
    policy: Policy,
    run_id: str | None,
) -> Run:
    run_id, feeds = validate_run_id(run_id or new_run_id()), [
        export_feed,
        *increment_feeds,
    ]
    orders_df = _union_feeds(feeds, extras_schema)
    # This scans all input, so an unreadable source fails before the fact table is modified.
    outcomes = materialize_outcomes(
        orders_df,
        policy,
        _detect_hot_order_ids(feeds),
        row_count=_estimate_row_count(feeds),
    )
    resume_interrupted_upsert(lake)
    _, run = run_concurrently(
        lake.spark,
        lambda: lake.replace_fact(outcomes.kept, has_increments=bool(increment_feeds)),
        lambda: quarantine_rejects(lake, outcomes, run_id),
    )
    recompute_totals(lake)
    return run


def _finalize_run(lake: Lake, run: Run) -> Run:
    report_run(lake, run)
    catalog.sync_catalog_after_load(lake)
    return run
