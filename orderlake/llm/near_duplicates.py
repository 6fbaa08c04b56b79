"""Cluster near-duplicates using Order MinHash for candidates and banded alignment to verify them.

Near-duplicates that share a signature are never missed, and no bucket is capped or sampled. See
`buckets` for how most candidate pairs are resolved without comparing them. Each step is
materialized as a table in the shared checkpoint folder.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize_parquet, materialize_parquet_with_metrics
from orderlake.llm import buckets
from orderlake.llm.batches import sanitize_utf8
from orderlake.llm.link_classes import link_classes
from orderlake.llm.side_tables import materialize_lookup_table
from orderlake.llm.similarity import Similarity
from orderlake.llm.tiles import Tiling
from orderlake.operators.skew import lookup_join

_ROW_KEY = ["doc_id", "text_hash"]


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its near-duplicate cluster.

    Clustering is transitive. Null texts and texts with no words are duplicates of each other. A
    text shorter than a shingle only matches texts with the same words. Rows that share an id are
    each clustered by their own text, and rows with a null id are skipped and get a null `class_id`.
    Texts are compared in full regardless of length, the similarity threshold is inclusive, other
    columns are ignored, and empty input returns no rows.
    """
    return _assign_representatives(docs, similarity).select(
        "doc_id", F.col("kept.doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per `near_duplicate_classes` cluster, plus all rows with a null id.

    The row with the smallest `doc_id` is returned with all its columns, once even if duplicated.
    """
    is_representative = (F.struct(*_ROW_KEY) == F.col("kept")).alias("is_kept")
    key_counts = (
        _assign_representatives(docs, similarity)
        .groupBy(*_ROW_KEY, is_representative)
        .count()
    )
    duplicate_keys = materialize_lookup_table(
        key_counts.filter("NOT is_kept OR count > 1")
    )

    rows = _select_with_row_key(docs, F.struct("*").alias("row"))
    deduped = rows.join(duplicate_keys, _ROW_KEY, "left_anti")
    if not (repeated_representatives := duplicate_keys.filter("is_kept")).isEmpty():
        deduped = deduped.unionByName(
            rows.join(repeated_representatives, _ROW_KEY, "left_semi").dropDuplicates(
                _ROW_KEY
            )
        )
    return deduped.select("row.*")


def _select_with_row_key(docs: DataFrame, column: Column) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), column)


def _assign_representatives(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's key, with the key of its cluster's representative row in `kept`."""
    sketches = _select_with_row_key(
        docs, similarity.sketch(F.col("text")).alias("sketch")
    )
    sketches = materialize_parquet(sketches.select(*_ROW_KEY, "sketch.*"))
    has_id = F.col("doc_id").isNotNull()
    # Exact duplicates are combined before the shuffle and treated as a single node from here on.
    texts = sketches.filter(has_id).groupBy("digest")
    texts = texts.agg(
        F.min(F.struct(*_ROW_KEY)).alias("first"),
        *(F.first(name).alias(name) for name in ("length", "signatures")),
    )
    texts = materialize_parquet(
        texts.withColumn("node", F.monotonically_increasing_id())
    )

    clustered = texts.join(_compute_cluster_labels(docs, texts, similarity), "node")
    representatives = materialize_lookup_table(
        clustered.groupBy("label").agg(F.min("first").alias("kept"))
    )
    reassigned = materialize_lookup_table(
        clustered.join(representatives, "label")
        .filter("first != kept")
        .select("node", "kept")
    )
    by_digest = texts.join(reassigned, "node", "left").select("digest", "first", "kept")
    assignments = lookup_join(
        sketches.select(*_ROW_KEY, "digest"), by_digest, "digest", "left"
    )
    return assignments.select(
        *_ROW_KEY, F.when(has_id, F.coalesce("kept", "first")).alias("kept")
    )


def _compute_cluster_labels(
    docs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the cluster `label` of each `node` that has a near-duplicate."""
    members, copy_budget = buckets.build_candidate_buckets(texts)
    candidate_keys = texts.join(members.select("node").distinct(), "node").select(
        "node", "first.*"
    )
    node_texts = _select_with_row_key(docs, sanitize_utf8("text").alias("text")).join(
        materialize_lookup_table(candidate_keys), _ROW_KEY
    )
    node_texts = materialize_parquet(
        node_texts.select("node", "text").dropDuplicates(["node"])
    )

    graph = _DuplicateGraph()
    while True:
        pairs = buckets.likely_pairs(members, similarity)
        has_merged = graph.add(_verify_pairs(pairs, node_texts, similarity))
        members = buckets.apply_labels(members, graph.labels)
        unresolved = buckets.find_unresolved_groups(members)
        candidates = buckets.filter_link_candidates(unresolved, node_texts, similarity)
        tiling = Tiling(unresolved.join(candidates, "node", "left_semi"))
        # Keep trying likely pairs while they merge clusters and the exact search is over budget.
        if (num_copies := tiling.copies()) <= copy_budget or not has_merged:
            break
        members = materialize_parquet(members.join(candidates, "node", "left_semi"))
    if num_copies:
        graph.add(tiling.links(node_texts, similarity))
    return graph.labels


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Filter distinct node pairs (`a`, `b`) to those whose texts are near-duplicates."""
    endpoints = materialize_lookup_table(
        pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    )
    pair_texts = (
        node_texts.join(endpoints, "node")
        .groupBy("a", "b")
        .agg(F.collect_list("text").alias("texts"))
    )
    return pair_texts.filter(similarity.holds_between(F.col("texts"))).select("a", "b")


class _DuplicateGraph:
    """The edges verified so far and the `labels` of their connected components."""

    labels: DataFrame

    def __init__(self) -> None:
        self._tables: list[DataFrame] = []
        self._count = 0

    def add(self, edges: DataFrame) -> bool:
        """Add edges (`a`, `b`), recompute `labels`, and return whether any edges were added."""
        materialized, metrics = materialize_parquet_with_metrics(
            edges, links=F.count("*")
        )
        self._tables.append(materialized)
        self._count += metrics["links"]
        self.labels = materialize_lookup_table(
            link_classes(reduce(DataFrame.union, self._tables), self._count)
        )
        return metrics["links"] > 0
