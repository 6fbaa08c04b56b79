"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from dataclasses import fields, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from orderlake.lake import Lake, RawInputs
from orderlake.lake_reports import lake_reports
from orderlake.plans import compaction, load, refresh, replay, totals
from orderlake.plans.runs import Run
from orderlake.plans.upsert import resume_interrupted_upsert, upsert_orders
from orderlake.sources import catalog, landing, synthetic
from orderlake.sources.raw import read_batch
from orderlake.streaming import feeds, ingest, monitors

LIVE_TOTALS = {
    "daily": totals.enable_daily_totals,
    "customers": totals.enable_customer_totals,
}
MONITORS = ("lines", "redeliveries", "hourly", "states", "pending")


def batch_load(lake: Lake, args: Namespace) -> Run:
    """Build the fact table and both dimension tables from the three raw exports."""
    return load.load_batch(lake, _resolve_inputs(lake, args), args.policy, args.run_id)


def rebuild(lake: Lake, args: Namespace) -> Run:
    """Rebuild the fact table from the order export and all increments."""
    return load.rebuild(lake, _resolve_inputs(lake, args), args.policy, args.run_id)


def rebuild_from_lines(lake: Lake, args: Namespace) -> Run:
    """Rebuild from CSV files whose headers may be missing, or from tables of archived lines."""
    raw = _resolve_inputs(lake, args)
    return load.rebuild_from_lines(
        lake, raw.orders, raw.increments, args.policy, args.run_id
    )


def upsert(lake: Lake, args: Namespace) -> Run:
    """Upsert one incremental batch into the fact table, rewriting only changed partitions."""
    return upsert_orders(
        lake, read_batch(lake.spark, args.batch), args.run_id, args.policy
    )


def stream(lake: Lake, args: Namespace) -> None:
    """Upsert the increment files not yet recorded in the checkpoint."""
    orders = feeds.increment_files(
        lake.spark, _resolve_inputs(lake, args).increments, **_rate_limit_options(args)
    )
    query = ingest.upsert_stream(
        orders, lake, args.checkpoint, args.policy, args.interval
    )
    query.awaitTermination()


def monitor(lake: Lake, args: Namespace) -> None:
    """Maintain a monitoring table from the increment stream without modifying the fact table."""
    read_stream = feeds.text_lines if args.kind == "lines" else feeds.increment_files
    stream_df = read_stream(
        lake.spark, _resolve_inputs(lake, args).increments, **_rate_limit_options(args)
    )
    sink_options = {
        "lake": lake,
        "checkpoint": args.checkpoint,
        "interval": args.interval,
    }
    match args.kind:
        case "lines":
            query = ingest.screen_lines(stream_df, **sink_options)
        case "redeliveries":
            query = ingest.drop_redeliveries(stream_df, **sink_options)
        case "hourly":
            query = monitors.track_hourly_intake(stream_df, **sink_options)
        case "states":
            query = monitors.track_state_intake(
                stream_df, lake.dim_customers.read(), **sink_options
            )
        case _:
            query = monitors.track_pending_orders(stream_df, **sink_options)
    query.awaitTermination()


def enable_totals(lake: Lake, args: Namespace) -> None:
    """Initialize live totals from the fact table. Subsequent jobs keep them up to date."""
    resume_interrupted_upsert(lake)
    for kind in args.kinds:
        LIVE_TOTALS[kind](lake)


def verify(lake: Lake, args: Namespace) -> DataFrame:
    """List the dates on which the stored fact table differs from a full rebuild."""
    daily_checks = load.verify_fact(lake, _resolve_inputs(lake, args), args.policy)
    return daily_checks.filter("NOT intact").drop("intact").orderBy("order_date")


def backfill(lake: Lake, args: Namespace) -> str | None:
    """Backfill a date range from the raw inputs and report any other stale partitions."""
    stale_days = load.backfill(
        lake, args.first, args.last, _resolve_inputs(lake, args), args.policy
    )
    if not stale_days:
        return None
    days = ", ".join(sorted(str(day or "undated") for day in stale_days))
    return (
        f"Some orders are doubled or missing until these days are restored too: {days}"
    )


def replay_quarantine(lake: Lake, args: Namespace) -> Run:
    """Upsert quarantined rows whose missing customer or product is found on the same order."""
    return replay.replay_quarantine(lake, args.policy)


def compact_increments(lake: Lake, args: Namespace) -> None:
    """Compact new increment files into typed Parquet, partitioned by landing date, for rebuilds."""
    compaction.compact_increments(lake, _resolve_inputs(lake, args).increments)


def compact_quarantine(lake: Lake, args: Namespace) -> None:
    """Deduplicate quarantined rows across all runs and write them with occurrence counts."""
    compaction.compact_quarantine(lake)


def publish(lake: Lake, args: Namespace) -> None:
    """Overwrite the denormalized order table and the daily buyer sketches."""
    refresh.publish_wide_orders(lake)
    refresh.publish_buyer_sketches(lake)


def register(lake: Lake, args: Namespace) -> str:
    """Register the lake's tables in the catalog."""
    table_specs = catalog.all_table_specs(lake, args.multiline)
    return "\n".join(catalog.register(lake, args.database, table_specs))


def refresh_all(lake: Lake, args: Namespace) -> DataFrame:
    """Load, merge the increments, register the curated tables and write the standard reports."""
    results = refresh.refresh_lake(
        lake, args.database, _resolve_inputs(lake, args), args.policy
    )
    return refresh.union_reports(results).orderBy("report", "position")


def report(lake: Lake, args: Namespace) -> DataFrame | str:
    """Run a report, audit or model on the lake, or list them if no name is given."""
    as_of = args.as_of or datetime.now(UTC).date()
    reports = lake_reports(
        lake, _resolve_inputs(lake, args), as_of, args.first, args.last
    )
    if args.name is None:
        return "\n".join(reports)
    if args.name not in reports:
        raise SystemExit(
            f"There is no report {args.name}. Choose from: {', '.join(reports)}."
        )
    return reports[args.name]()


def sql(lake: Lake, args: Namespace) -> DataFrame:
    """Register the lake's tables and run one Spark SQL statement on them."""
    register(lake, args)
    lake.spark.sql(f"USE {catalog.quoted(args.database)}")
    return lake.spark.sql(args.statement)


def generate(lake: Lake, args: Namespace) -> str:
    """Write a batch of synthetic orders to the increments directory."""
    now = datetime.now(UTC)
    batch_options = {
        "count": args.count,
        "ordered_at": now,
        "first_id": args.first_id,
        "seed": args.seed,
    }
    if args.from_dimensions:
        dimensions = lake.dim_customers.read(), lake.dim_products.read()
        orders = synthetic.generate_orders_for(*dimensions, **batch_options)
    else:
        orders = synthetic.generate_orders(lake.spark, **batch_options)
    return landing.land_batch(orders, _resolve_inputs(lake, args).increments, now)


def _resolve_inputs(lake: Lake, args: Namespace) -> RawInputs:
    """Return the lake's raw inputs with any command-line overrides applied."""
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(RawInputs)
    }
    return replace(
        lake.raw, **{name: value for name, value in overrides.items() if value}
    )


def _rate_limit_options(args: Namespace) -> dict[str, int]:
    return {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
