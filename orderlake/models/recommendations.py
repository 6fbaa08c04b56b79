"""Recommend products that a customer has not yet purchased.

Each product appears in two popularity rankings (the `shelf` column), one for its category and one
global, both ordered by buyer count. Its score is its share of a ranking's buyers times the
customer's affinity for that ranking. Only the top unpurchased products in each ranking can be
recommended, which avoids a cross join between customers and the full catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.checkpoints import (
    materialize,
    materialize_with_metrics,
    materialize_parquet,
)
from orderlake.functions.text import normalize_category
from orderlake.operators.ranking import top_k_per_group
from orderlake.operators.running import row_number, add_window_measures
from orderlake.operators.sizing import repartition_by_size
from orderlake.operators.skew import lookup_join
from orderlake.operators.star import filter_orders_before

# Fixed affinity for the global ranking. Category affinity is the customer's order count in it.
GENERAL_INTEREST = 1.5
# Rankings are searched in blocks, each with a 64-bit bitmask of its purchased slots.
_BLOCK = 64
_ALL_PRODUCTS = "all"


def product_recommendations(
    fact: DataFrame, products: DataFrame, as_of: date, k: int = 10
) -> DataFrame:
    """Return the top `k` unpurchased products for each customer with orders before `as_of`.

    Only products that other customers have purchased are eligible.
    """
    by_customer_product = filter_orders_before(fact, as_of).groupBy(
        "customer_id", "product_id"
    )
    purchases, purchase_metrics = materialize_with_metrics(
        by_customer_product.agg(F.count("*").alias("orders")), pairs=F.count("*")
    )
    slots = _assign_ranking_slots(purchases, products)
    candidate_blocks, block_metrics = materialize_with_metrics(
        _blocks_to_search(purchases, purchase_metrics["pairs"], slots, k),
        blocks=F.count("*"),
    )
    candidates = repartition_by_size(
        _score_candidates(candidate_blocks, slots, k),
        ["customer_id"],
        k * block_metrics["blocks"],
    )
    # A product appears at most twice, so the top 2k candidates contain the top k distinct products.
    sort_keys = [F.desc("score"), F.asc("product_id")]
    deduplicated = (
        top_k_per_group(candidates, "customer_id", sort_keys, 2 * k)
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    top_products = top_k_per_group(deduplicated, "customer_id", sort_keys, k)
    return top_products.select("customer_id", "position", "product_id")


def _assign_ranking_slots(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Assign a unique `slot` to each ranking entry. A ranking spans slots `first` to `last`."""
    category_key = F.concat(F.lit("/"), normalize_category(F.col("category")))
    ranking_keys = F.array(F.lit(_ALL_PRODUCTS), category_key)
    popularity = (
        purchases.groupBy("product_id")
        .agg(F.count("*").alias("buyers"))
        .join(products, "product_id", "left")
        .select("product_id", "buyers", F.explode(ranking_keys).alias("shelf"))
        .withColumn("minus", -F.col("buyers"))
    )
    ranked = add_window_measures(
        popularity, [], ["shelf", "minus", "product_id"], {"slot": row_number()}
    )
    slot_ranges = ranked.groupBy("shelf").agg(
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
        F.sum("buyers").alias("total"),
    )
    return materialize_parquet(
        lookup_join(ranked, slot_ranges, "shelf").select(
            "product_id",
            "slot",
            "first",
            "last",
            (F.col("buyers") / F.col("total")).alias("share"),
            F.when(F.col("shelf") == _ALL_PRODUCTS, GENERAL_INTEREST).alias(
                "fixed_interest"
            ),
        )
    )


def _blocks_to_search(
    purchases: DataFrame, pairs: int, slots: DataFrame, k: int
) -> DataFrame:
    """Return the blocks covering the first `k` unpurchased slots per customer and ranking.

    Only rankings that the customer has purchased from are included. With `n` products purchased
    from a ranking, these slots are among its first `n + k`.
    """
    group_keys = ["customer_id", "first", "last"]
    block_index = F.expr(f"(slot - first) div {_BLOCK}")
    bit_offset_sql = f"int((slot - first) % {_BLOCK})"
    purchased_slots = lookup_join(purchases, slots, "product_id").select(
        *group_keys, "slot", "orders"
    )
    purchase_masks = materialize(
        repartition_by_size(
            purchased_slots.withColumn("block", block_index),
            [*group_keys, "block"],
            2 * pairs,
        )
        .groupBy(*group_keys, "block")
        .agg(
            F.expr(f"bit_or(shiftleft(1L, {bit_offset_sql})) AS taken"),
            F.sum("orders").alias("orders"),
        )
    )
    search_bounds = purchase_masks.groupBy(group_keys).agg(
        F.least(F.col("first") + F.sum(F.bit_count("taken")) + (k - 1), "last").alias(
            "end"
        ),
        F.sum("orders").alias("orders"),
    )
    block_indices = F.sequence(
        F.lit(0), F.floor((F.col("end") - F.col("first")) / _BLOCK)
    )
    block_start = F.col("first") + F.col("block") * _BLOCK
    return (
        search_bounds.withColumn("block", F.explode(block_indices))
        .join(purchase_masks.drop("orders"), [*group_keys, "block"], "left")
        .fillna({"taken": 0})
        .select("customer_id", "orders", "taken", block_start.alias("start"), "end")
    )


def _score_candidates(
    candidate_blocks: DataFrame, slots: DataFrame, k: int
) -> DataFrame:
    """Score the first `k` unpurchased products in each candidate block.

    Joining at block level means the join sorts only one row per `k` candidates.
    """
    block_start = F.col("slot") - (F.col("slot") - F.col("first")) % _BLOCK
    sorted_products = F.sort_array(
        F.collect_list(F.struct("slot", "product_id", "share"))
    )
    product_blocks = materialize_parquet(
        slots.groupBy(block_start.alias("start"), "fixed_interest").agg(
            sorted_products.alias("goods")
        )
    )

    products_in_range = F.slice(
        "goods", 1, (F.col("end") - F.col("start") + 1).cast("int")
    )
    unpurchased = F.filter(
        products_in_range,
        lambda product: F.bit_get(
            "taken", (product["slot"] - F.col("start")).cast("int")
        )
        == 0,
    )
    affinity = F.coalesce("fixed_interest", "orders").alias("interest")
    return (
        lookup_join(candidate_blocks, product_blocks, "start")
        .select("customer_id", affinity, F.inline(F.slice(unpurchased, 1, k)))
        .select(
            "customer_id",
            "product_id",
            (F.col("interest") * F.col("share")).alias("score"),
        )
    )
