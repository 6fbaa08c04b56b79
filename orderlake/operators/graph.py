"""Connected components and PageRank, implemented with iterative joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize_parquet_with_metrics
from orderlake.operators.skew import detect_hot_keys, lookup_join, salted_join

_ITERATIONS_PER_CHECK = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each non-isolated `node`, given undirected edges (`a`, `b`).

    A component is identified by one of its nodes. Each iteration merges every node into the
    neighbour with the lowest hash, shrinking the graph by a constant factor regardless of topology,
    so even a long chain takes only O(log n) iterations. (Randomised contraction:
    Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.)
    """
    mappings = []
    edges, edge_count = _materialize_and_count(_simplify_graph(edges))
    if not edge_count:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    while edge_count:
        mapping, _ = _materialize_and_count(
            _find_min_neighbours(edges, iteration=len(mappings))
        )
        mappings.append(mapping)
        contracted_edges = _relabel(
            _relabel(edges, "a", mapping, edges), "b", mapping, edges
        )
        edges, edge_count = _materialize_and_count(_simplify_graph(contracted_edges))

    # Compose the mappings from the smallest graph to the largest so each is processed only once.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components, _ = _materialize_and_count(
            _relabel(mapping, "component", components, mapping)
        )
    return components


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    df, metrics = materialize_parquet_with_metrics(df, row_count=F.count("*"))
    return df, metrics["row_count"]


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""
    # The first iteration ranks by raw ID, so a star centred on its lowest ID contracts in one step.
    endpoints = F.col("a"), F.col("b")
    rank_a, rank_b = (
        (F.xxhash64(F.lit(iteration), endpoint) for endpoint in endpoints)
        if iteration
        else endpoints
    )
    candidates = edges.select(
        F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b")).alias("lower"),
        F.least(rank_a, rank_b).alias("rank"),
        F.explode(F.array("a", "b")).alias("node"),
    )
    return candidates.groupBy("node").agg(F.min_by("lower", "rank").alias("component"))


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, materialized_df: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its mapped component, leaving unmapped nodes unchanged."""
    labels = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_into")
    )
    joined = lookup_join(df, labels, column, "left", keys_like=materialized_df)
    return joined.withColumn(column, F.coalesce("_into", column)).drop("_into")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each `node` with its PageRank `score`, its stationary probability in a random walk.

    `nodes` has one row per `node`; `edges` has one row per `source` and `target`, with a positive
    `weight`. With probability `damping` the walk follows an edge, chosen by weight. Otherwise, and
    from dangling nodes, it teleports to a random node. The relative error of each score is at most
    `tolerance`.

    The loop solves `visits = 1 + damping * inflow`, to which the scores are proportional. If an
    iteration changes no value by more than `d`, each value's relative error is at most `d`, and
    normalising at most doubles that.
    """
    transitions, graph_metrics = materialize_parquet_with_metrics(
        _build_transitions(nodes, edges, damping), nodes=F.count_if("is_self")
    )
    ranks = transitions.filter("is_self").select(
        F.col("target").alias("node"), "passes_on"
    )
    if not graph_metrics["nodes"]:
        return ranks.select("node", F.lit(0.0).alias("score"))
    ranks = ranks.withColumn("visits", F.lit(1 / (1 - damping)))
    hot_keys = detect_hot_keys(transitions, "source")

    while True:
        for _ in range(_ITERATIONS_PER_CHECK):
            ranks = _run_page_rank_iteration(transitions, ranks, hot_keys)
        ranks, rank_metrics = materialize_parquet_with_metrics(
            ranks,
            change=F.max(F.abs(F.col("visits") - F.col("before"))),
            total=F.sum("visits"),
            jumping=F.sum(F.col("visits") * (1 - F.col("passes_on"))),
        )
        if rank_metrics["change"] <= tolerance / (2 + tolerance):
            break
        # At convergence, the total teleport mass equals the node count. Rescaling to restore this
        # invariant removes the slowest-decaying component of the error.
        ranks = ranks.withColumn(
            "visits",
            F.col("visits") * (graph_metrics["nodes"] / rank_metrics["jumping"]),
        )
    return ranks.select(
        "node", (F.col("visits") / rank_metrics["total"]).alias("score")
    )


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability (`share`) and add a self-loop per node.

    The self-loops have zero weight. They retain nodes with no incoming edges and carry each node's
    value into the next iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = lookup_join(edges, out_weights, "source").select(
        "source", "target", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    self_loops = (
        nodes.select(F.col("node").alias("source"))
        .join(out_weights, "source", "left")
        .select(
            "source",
            F.col("source").alias("target"),
            F.lit(0.0).alias("share"),
            F.lit(True).alias("is_self"),
            F.when(F.col("total").isNull(), 0.0).otherwise(damping).alias("passes_on"),
        )
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _run_page_rank_iteration(
    transitions: DataFrame, ranks: DataFrame, hot_keys: list
) -> DataFrame:
    source_ranks = ranks.select(F.col("node").alias("source"), "visits")
    return (
        salted_join(transitions, source_ranks, "source", hot_keys)
        .groupBy(F.col("target").alias("node"))
        .agg(
            (1 + F.sum(F.col("visits") * F.col("share"))).alias("visits"),
            F.max(F.when(F.col("is_self"), F.col("visits"))).alias("before"),
            F.max("passes_on").alias("passes_on"),
        )
    )
