"""Tests for approximate nearest neighbour search against brute-force results."""

import math
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from orderlake.llm import neighbours, queries, reranking
from orderlake.llm.codebooks import Codebooks
from orderlake.llm.neighbours import MultiIndex, nearest_neighbours
from tests.compare import make_dataframe, rows
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def collect_ranked_neighbours(result_df) -> dict[int, list[tuple[int, float]]]:
    hits_by_query = defaultdict(list)
    for query_id, rank, vec_id, score, *_ in sorted(rows(result_df)):
        hits_by_query[query_id].append((vec_id, score))
        assert rank == len(hits_by_query[query_id])
    return hits_by_query


def validate_and_compute_recall(
    result_df, vectors: dict[int, np.ndarray], query_ids, k=20
) -> float:
    """Assert that scores, ordering and result counts are exact, then return recall@k."""
    hits_by_query = collect_ranked_neighbours(result_df)
    true_positives = 0
    assert hits_by_query.keys() == set(query_ids)
    matrix = np.array(list(vectors.values()))
    for query_id, actual in hits_by_query.items():
        scores = dict(
            zip(vectors, np.cumsum(matrix * vectors[query_id], axis=1)[:, -1])
        )
        del scores[query_id]
        ground_truth = sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))
        assert len(actual) == k and actual == [
            hit for hit in ground_truth if hit in actual
        ]
        true_positives += len(set(actual) & set(ground_truth[:k]))
    return true_positives / (k * len(hits_by_query))


def test_traversal_visits_each_cell_once_by_descending_inner_product():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 7)), 9)
    query = rng.normal(size=7)
    scores = np.add.outer(codebooks.first @ query[:4], codebooks.second @ query[4:])
    assert list(codebooks.traverse(query)) == np.argsort(-scores.ravel()).tolist()


def test_meets_recall_target_on_sample_embeddings(spark, tables):
    data_dir = str(tables / "sf0.1")
    embedding_rows = corpus.read_rows(data_dir, "embeddings", "vec_id", "embedding")
    vectors = {vec_id: np.array(vector) for vec_id, vector in embedding_rows}
    result_df = queries.embedding_neighbours(spark, data_dir)
    assert (
        validate_and_compute_recall(
            result_df, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0]
        )
        >= 0.9
    )


def test_recall_generalizes_beyond_sample_with_varying_norms_and_cell_skew(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3_000, 15)) * rng.lognormal(sigma=0.5, size=(3_000, 1))
    matrix[::3] = 2 * matrix[0]
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    with (
        patch.multiple(
            neighbours, MIN_BLOCK_ENTRIES=100, MAX_BLOCK_COMPONENTS=15 * 256
        ),
        patch.object(reranking, "SCORES_AT_ONCE", 5_000),
    ):
        queries_df = vectors_df.filter("vec_id % 5 = 0")
        result_df = nearest_neighbours(
            vectors_df, queries_df, fit_rows=900, sample_queries=150
        )
        assert (
            validate_and_compute_recall(
                result_df, dict(enumerate(matrix)), range(0, 3_000, 5)
            )
            >= 0.9
        )


def test_clustered_vectors_meet_recall_target_with_few_visits(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 32))
    matrix = centroids[rng.integers(40, size=8_000)] + 0.2 * rng.normal(
        size=(8_000, 32)
    )
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    query_sample = (
        vectors_df.filter("vec_id < 100").toDF("query_id", "embedding").toArrow()
    )
    search_budget = MultiIndex.build(vectors_df, fit_rows=4_000).effort_for(
        query_sample, k=20, recall=0.95
    )
    assert search_budget.recall >= 0.95 and search_budget.visits < 1_000


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (-1, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = make_dataframe(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
    )
    vectors_df = corpus.add_placeholder_columns(
        vectors_df, "cell score rank query_id block"
    )
    hits_by_query = collect_ranked_neighbours(
        nearest_neighbours(vectors_df, vectors_df)
    )
    assert hits_by_query.keys() == {-1, 0, 2, 3}
    assert hits_by_query[0] == [(2, 2.0), (3, 2.0), (-1, -1.0)]


@pytest.mark.parametrize(
    ("vectors", "wanted"),
    [([], "true"), ([(0, [1.0])], "true"), ([(0, [1.0])], "false")],
)
def test_returns_empty_result_without_candidates_or_queries(spark, vectors, wanted):
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, vectors)
    result_df = nearest_neighbours(vectors_df, vectors_df.filter(wanted))
    assert result_df.columns == ["query_id", "rank", "vec_id", "score", "sample_recall"]
    assert rows(result_df) == []
