"""Replay quarantined order versions whose missing foreign keys can be filled from other versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.checkpoints import materialize_parquet_with_metrics
from orderlake.lake import Lake
from orderlake.operators.cleaning import DUPLICATE_REASON
from orderlake.operators.key_set import KeySet
from orderlake.operators.skew import lookup_join
from orderlake.operators.validate import DEFAULT_POLICY, Policy
from orderlake.plans.runs import Run
from orderlake.plans.upsert import resume_interrupted_upsert, upsert_orders

_FOREIGN_KEYS = ("customer_id", "product_id")
_REPAIRABLE_REASONS = (*_FOREIGN_KEYS, ",".join(_FOREIGN_KEYS))


def replay_quarantine(lake: Lake, policy: Policy = DEFAULT_POLICY) -> Run:
    """Upsert the output of `repair_rejects`. No rows are removed from the quarantine table.

    The run id is derived from a checksum of the repaired rows, so replaying them is idempotent.
    """
    resume_interrupted_upsert(lake)
    checksum = F.bit_xor(F.xxhash64(F.to_json(F.struct(schemas.ORDER.names))))
    repaired_df, metrics = materialize_parquet_with_metrics(
        repair_rejects(lake.quarantine.read(), lake.fact.read()),
        checksum=F.hex(checksum),
    )
    return upsert_orders(
        lake, repaired_df, f"replay-{metrics['checksum'] or 0}", policy
    )


def filter_missing_key_rejects(quarantine_df: DataFrame) -> DataFrame:
    """Return rejects missing only a customer or product id. A replay affects only these orders."""
    is_missing_key = F.col("reject_reason").isin(*_REPAIRABLE_REASONS)
    return quarantine_df.filter(is_missing_key & F.col("order_id").isNotNull())


def repair_rejects(quarantine_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return distinct rejects missing only foreign keys, filled from the order's valid versions.

    All valid versions, current or superseded, must have the same customer and product id, and
    the reject's non-null keys must match them. Rows without an order id are never repaired.
    """
    reason = F.col("reject_reason")
    missing_key_df = filter_missing_key_rejects(quarantine_df)
    ids = KeySet.of(missing_key_df, "order_id")
    superseded_df = quarantine_df.filter(reason == DUPLICATE_REASON).select(
        "order_id", *_FOREIGN_KEYS
    )
    versions_df = ids.candidates(
        fact_df.select("order_id", *_FOREIGN_KEYS).union(superseded_df)
    )
    key_lookup_df = versions_df.groupBy("order_id").agg(
        *(
            F.when(F.min(key) == F.max(key), F.min(key)).alias(f"known_{key}")
            for key in _FOREIGN_KEYS
        )
    )

    repaired_df = lookup_join(
        missing_key_df.select(schemas.ORDER.names), key_lookup_df.dropna(), "order_id"
    )
    for key in _FOREIGN_KEYS:
        known_value = F.col(f"known_{key}")
        repaired_df = repaired_df.filter(
            F.coalesce(key, known_value) == known_value
        ).withColumn(key, known_value)
    return repaired_df.select(schemas.ORDER.names).distinct()
