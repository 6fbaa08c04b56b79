"""Select candidate pairs for alignment among texts that share an Order MinHash signature.

Texts with the same signature form a bucket. A bucket can hold millions of near-duplicates or texts
that quote the same passage, so its pairs are never enumerated. Instead, a few candidate pairs per
text connect the near-duplicates, a bound on shared shingles prunes texts that only share a quote,
and `tiles` runs an exact search over the rest.

A members table has one row per `bucket` and `node` (a distinct text), with the text's `length`, its
current cluster `label`, and `likeness`, a sort key built from two of its other signatures.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize_parquet, materialize_parquet_with_metrics
from orderlake.llm.side_tables import materialize_lookup_table
from orderlake.llm.similarity import Similarity

LIKELY_PARTNERS = 2

_MEMBER_COLUMNS = ["bucket", "node", "length", "likeness", "label"]


def build_candidate_buckets(texts: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the members of buckets with multiple texts and return them with their row count.

    Each node starts in its own cluster.
    """
    signatures = F.col("signatures")
    position = F.col("number")
    first, second = (
        signatures[(position + offset) % F.size(signatures)] for offset in (1, 2)
    )
    sort_key = F.shiftleft(F.pmod(first, 1 << 15), 15) + F.pmod(second, 1 << 15)
    members = texts.select("*", F.posexplode(signatures).alias("number", "bucket"))
    shared_buckets = materialize_lookup_table(
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = members.withColumns(
        {"likeness": sort_key.cast("int"), "label": F.col("node")}
    )
    members = members.join(shared_buckets, "bucket", "left_semi").select(
        _MEMBER_COLUMNS
    )
    members, metrics = materialize_parquet_with_metrics(members, members=F.count("*"))
    return members, metrics["members"]


def likely_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each node `b` with its most frequently adjacent lower-ID nodes `a` from other clusters.

    Sorting each bucket by `likeness` makes the most similar texts adjacent. Range partitioning on
    that order gives evenly sized partitions, so a skewed bucket is spread over many tasks.
    """
    sort_cols = ["bucket", "likeness", "length", "node"]
    sorted_members = (
        members.select(_MEMBER_COLUMNS)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    pairs = sorted_members.mapInArrow(
        _adjacent_pairs, "a long, b long, length long, next_length long"
    )
    pairs = pairs.filter(
        similarity.lengths_allow(F.col("length"), F.col("next_length"))
    )
    rank = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("count"), "a"))
    ranked = pairs.groupBy("a", "b").count().withColumn("choice", rank)
    return ranked.filter(F.col("choice") <= LIKELY_PARTNERS).select("a", "b")


def apply_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each row's `label` with the one in `labels`, defaulting to the node ID."""
    labelled = members.drop("label").join(labels, "node", "left")
    return labelled.withColumn("label", F.coalesce("label", "node"))


def find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Materialize `node`, `label` and `length` for each `group` of multi-cluster buckets.

    Buckets are grouped by their largest cluster, so the many buckets of one set of near-duplicates
    are searched together.
    """
    cluster_sizes = members.groupBy("bucket", "label").count()
    buckets = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "label"))["label"].alias("group"),
        F.count("*").alias("classes"),
    )
    grouped = members.join(
        materialize_lookup_table(buckets.filter("classes > 1")), "bucket"
    )
    return materialize_parquet(
        grouped.select("group", "node", "label", "length").distinct()
    )


def filter_link_candidates(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each `node` that shares enough shingles with other clusters to possibly match one.

    Every shingle absent from all other clusters costs an edit, so this filter loses no matches.
    """
    nodes = materialize_lookup_table(
        members.select("node", "label", "length").distinct()
    )
    shingle = F.explode(similarity.labelled_shingles(F.col("text"))).alias("shingle")
    shingles = texts.join(nodes, "node").select("node", "label", "length", shingle)
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("several")
    )
    shared_shingles = shingles.join(
        materialize_lookup_table(shingle_flags.filter("several")),
        "shingle",
        "left_semi",
    )
    candidates = shared_shingles.groupBy("node", "length").count()
    candidates = candidates.filter(
        similarity.lengths_allow(F.col("length"), F.col("count"))
    )
    return materialize_lookup_table(candidates.select("node"))


def _adjacent_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket, node, length, _, label = (
            batch[name].to_numpy() for name in _MEMBER_COLUMNS
        )
        idx = np.flatnonzero((bucket[:-1] == bucket[1:]) & (label[:-1] != label[1:]))
        a, b = np.sort([node[idx], node[idx + 1]], axis=0)
        yield pa.record_batch(
            {"a": a, "b": b, "length": length[idx], "next_length": length[idx + 1]}
        )
