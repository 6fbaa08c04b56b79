"""Cleaning shared by all jobs: validate typed orders, then deduplicate to the latest version."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.checkpoints import observe, new_temp_path
from orderlake.operators.conform import add_fact_columns, with_order_time
from orderlake.operators.extras import get_passthrough_columns, get_extras_sort_keys
from orderlake.operators.key_set import KeySet
from orderlake.operators.skew import detect_hot_keys
from orderlake.operators.slim import from_slim_orders, to_slim_sort_keys, to_slim_orders
from orderlake.operators.validate import DEFAULT_POLICY, Policy, passing
from orderlake.operators.versions import (
    CANDIDATE_COLUMN,
    SortKeys,
    resolve_candidates,
    flag_latest_version,
    flag_latest_version_salted,
    max_row_per_key,
)
from orderlake.sources.tables import DAY_PARTITION_COLUMNS, parquet_writer

# Versions sort by timestamp. The other columns break ties, so input order never affects the result.
VERSION_ORDER = (
    "order_ts_parsed",
    "customer_id",
    "product_id",
    "qty",
    "unit_price",
    "status",
    "order_ts",
)
# The two string columns are the last tie-breakers, so omitting them cannot change numeric results.
SALE_ORDER = VERSION_ORDER[:-2]

KEPT = "kept"
SUPERSEDED = "superseded"
INVALID = "invalid"
LOST = "lost"
DUPLICATE_REASON = "duplicate"
MALFORMED_REASON = "malformed"
_FINAL_CANDIDATE_COLUMN = "finalist"


def valid_versions(orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the typed orders that pass validation, with `order_ts_parsed` added."""
    return passing(with_order_time(orders), policy)


def current_orders(orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the fact table from the latest valid version of each order.

    An invalid version never supersedes a valid one.
    """
    versions = to_slim_orders(valid_versions(orders, policy))
    latest_orders = from_slim_orders(
        max_row_per_key(versions, "order_id", to_slim_sort_keys(VERSION_ORDER))
    )
    return add_fact_columns(latest_orders).select(
        *schemas.FACT.names, *get_passthrough_columns(latest_orders)
    )


def matching_order_ids(orders: DataFrame, predicate: Column) -> KeySet:
    """Return the IDs of typed orders that match a predicate on fact table columns."""
    return KeySet.of(
        add_fact_columns(with_order_time(orders)).filter(predicate), "order_id"
    )


def current_orders_where(
    orders: DataFrame, predicate: Column, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the fact rows matching a selective predicate without shuffling all other orders.

    An order can only qualify if one of its versions matches, so a first pass finds those IDs.
    """
    order_ids = matching_order_ids(orders, predicate)
    return current_orders(order_ids.candidates(orders), policy).filter(predicate)


def current_sales(orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the fact table without `status` and `order_ts`, nearly halving the shuffle size."""
    return add_fact_columns(
        max_row_per_key(valid_versions(orders, policy), "order_id", SALE_ORDER)
    )


def classify_orders(
    orders: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    *,
    tie_break: Sequence[str] = (),
    hot_ids: Collection[str | None] | None = None,
) -> DataFrame:
    """Add the fact columns, `outcome` and `reject_reason`, returning one row per input row.

    Among otherwise equal duplicates, the row with the highest `tie_break` values is kept. `hot_ids`
    are skewed order IDs to spread across tasks; by default they are detected from `orders`.
    """
    if hot_ids is None:
        hot_ids = detect_hot_keys(orders, "order_id")
    validated, sort_keys = _prepare_for_ranking(orders, policy, tie_break)
    flagged = flag_latest_version(validated, "order_id", sort_keys, "_newest", hot_ids)
    return _with_outcome(flagged, policy).drop("_valid")


class Outcomes(NamedTuple):
    """The materialized fact rows and quarantined rows, with their `outcome_counters` values."""

    kept: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def materialize_outcomes(
    orders: DataFrame,
    policy: Policy,
    hot_ids: Collection[str | None],
    tie_break: Sequence[str] = (),
    row_count: int = 0,
) -> Outcomes:
    """Classify orders like `classify_orders` and write them to Parquet in a single pass.

    The table is partitioned by outcome, so each output reads only its own partitions. `row_count`
    is an estimate used only to choose the number of ranking tasks.
    """
    spark = orders.sparkSession
    outcome = F.col("outcome")
    validated, sort_keys = _prepare_for_ranking(orders, policy, tie_break)
    sort_keys = to_slim_sort_keys(sort_keys)
    flagged = flag_latest_version_salted(
        to_slim_orders(validated), "order_id", sort_keys, "_newest", hot_ids, row_count
    )
    classified = to_slim_orders(_with_outcome(from_slim_orders(flagged), policy)).drop(
        *DAY_PARTITION_COLUMNS
    )
    observed, observation = observe(classified, outcome_counters())
    provisional_outcome = F.when(
        is_kept() & F.col(CANDIDATE_COLUMN).isNotNull(), _FINAL_CANDIDATE_COLUMN
    ).otherwise(outcome)
    path = new_temp_path(spark, "outcomes")
    parquet_writer(observed.withColumn("outcome", provisional_outcome)).partitionBy(
        "outcome"
    ).save(path)

    staged = spark.read.schema(classified.schema).parquet(path)
    counts = dict(observation.get)
    accepted, rejected = staged.filter(is_kept()), staged.filter(is_rejected())
    if hot_ids:
        candidates = staged.filter(outcome == _FINAL_CANDIDATE_COLUMN)
        is_latest, duplicate_count = resolve_candidates(
            candidates, "order_id", sort_keys
        )
        duplicates = candidates.filter(~is_latest).withColumn(
            "reject_reason", F.lit(DUPLICATE_REASON)
        )
        accepted, rejected = accepted.union(
            candidates.filter(is_latest)
        ), rejected.union(duplicates)
        counts["total_valid"] -= duplicate_count
        counts["total_invalid"] += duplicate_count
    outputs = (
        add_fact_columns(from_slim_orders(df.drop("outcome")))
        for df in (accepted, rejected)
    )
    return Outcomes(*outputs, counts)


def _prepare_for_ranking(
    orders: DataFrame, policy: Policy, tie_break: Sequence[str]
) -> tuple[DataFrame, SortKeys]:
    """Return the orders with a `_valid` flag, and sort keys that rank the version to keep highest."""
    validated = with_order_time(orders).withColumn(
        "_valid", policy.passes() & ~_is_malformed(orders)
    )
    return validated, [
        "_valid",
        *VERSION_ORDER,
        *get_extras_sort_keys(orders),
        *tie_break,
    ]


def _with_outcome(flagged: DataFrame, policy: Policy) -> DataFrame:
    is_valid = F.col("_valid")
    is_latest = F.col("_newest")
    outcome = (
        F.when(is_valid & is_latest, KEPT)
        .when(is_valid, SUPERSEDED)
        .when(policy.loses(), LOST)
    )
    reject_reason = (
        F.when(_is_malformed(flagged), MALFORMED_REASON)
        .when(~is_valid, policy.failed_rules())
        .when(~is_latest, DUPLICATE_REASON)
    )
    return (
        add_fact_columns(flagged)
        .withColumns(
            {"outcome": outcome.otherwise(INVALID), "reject_reason": reject_reason}
        )
        .drop("_newest")
    )


def _is_malformed(orders: DataFrame) -> Column:
    has_malformed_column = "malformed_text" in orders.columns
    return F.col("malformed_text").isNotNull() if has_malformed_column else F.lit(False)


def is_kept() -> Column:
    """Return a predicate matching classified rows that belong in the fact table."""
    return F.col("outcome") == KEPT


def is_rejected() -> Column:
    """Return a predicate matching classified rows that belong in the quarantine table."""
    return F.col("outcome").isin(INVALID, SUPERSEDED)


def filter_rejected(classified: DataFrame) -> DataFrame:
    """Return the rows to quarantine: validation failures and superseded versions."""
    return classified.filter(is_rejected()).select(schemas.REJECT.names)


def outcome_counters() -> dict[str, Column]:
    """Return aggregate expressions that count input, accepted and quarantined rows."""
    return {
        "total_raw": F.count("*"),
        "total_valid": F.count_if(is_kept()),
        "total_invalid": F.count_if(is_rejected()),
    }


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Compute the `outcome_counters` as a single-row DataFrame."""
    return classified.agg(
        *(expr.alias(name) for name, expr in outcome_counters().items())
    )
