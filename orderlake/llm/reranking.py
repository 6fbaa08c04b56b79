"""Score a bounded set of queries against a bounded block of vectors, keeping top k per query."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HITS_SCHEMA = "query_id long, vec_id long, score double, cell int"
SCORES_AT_ONCE = 1 << 21

# Relative tolerance: matmul may round identical vectors' scores differently, by far less than this.
_EPSILON = 1e-12


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a float64 matrix, one row per list."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def top_k_exhaustive(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` among all candidates, as `HITS_SCHEMA` rows."""
    block = _Block(candidates)
    return block.best(queries, block.all_scores, k)


def top_k_in_cells(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` candidates within its probed `cells`, as `HITS_SCHEMA` rows."""
    block = _Block(candidates)
    return block.best(queries, block.scores_in_cells, k)


class _Block:
    """A block of candidate vectors sorted by cell."""

    def __init__(self, candidates: pa.Table) -> None:
        candidates = candidates.sort_by("cell")
        self._ids = candidates["vec_id"].to_numpy()
        self._cells = candidates["cell"].to_numpy()
        self._vectors = as_matrix(candidates["embedding"])
        self._largest_component = np.abs(self._vectors).max()

    def all_scores(self, queries: pa.RecordBatch) -> np.ndarray:
        return as_matrix(queries["embedding"]) @ self._vectors.T

    def scores_in_cells(self, queries: pa.RecordBatch) -> np.ndarray:
        """Score each cell against the queries that probe it. All other scores are -inf."""
        query_vecs = as_matrix(queries["embedding"])
        probes = queries["cells"].flatten().to_numpy()
        query_indices = np.arange(len(queries)).repeat(queries["cells"].value_lengths())
        order = np.argsort(probes, kind="stable")
        cells, offsets = np.unique(probes[order], return_index=True)

        scores = np.full((len(query_vecs), len(self._ids)), -np.inf)
        starts, ends = np.searchsorted(self._cells, [cells, cells + 1])
        for rows, start, end in zip(
            np.split(query_indices[order], offsets[1:]), starts, ends
        ):
            scores[rows, start:end] = query_vecs[rows] @ self._vectors[start:end].T
        return scores

    def best(
        self,
        queries: pa.Table,
        score_fn: Callable[[pa.RecordBatch], np.ndarray],
        k: int,
    ) -> pa.Table:
        """Return each query's top `k`, excluding self-matches and breaking ties by smallest id."""
        batches = queries.combine_chunks().to_batches(
            max(1, SCORES_AT_ONCE // len(self._ids))
        )
        return pa.concat_tables(
            self._best_of(batch, score_fn(batch), k) for batch in batches
        )

    def _best_of(self, queries: pa.RecordBatch, scores: np.ndarray, k: int) -> pa.Table:
        query_ids = queries["query_id"].to_numpy()
        query_vecs = as_matrix(queries["embedding"])
        scores[query_ids[:, None] == self._ids] = -np.inf
        kth_index = max(0, len(self._ids) - k)
        tolerance = _EPSILON * np.abs(query_vecs).sum(axis=1) * self._largest_component
        cutoff = np.partition(scores, kth_index, axis=1)[:, kth_index] - tolerance
        rows, columns = np.nonzero((scores >= cutoff[:, None]) & (scores > -np.inf))

        # Sum components in a fixed order so that a pair gets the same score in every block.
        rescored = np.zeros(len(rows))
        for query_component, candidate_component in zip(query_vecs.T, self._vectors.T):
            rescored += query_component[rows] * candidate_component[columns]
        order = np.lexsort((self._ids[columns], -rescored, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        hit_cols = columns[top_k]
        hits = [
            query_ids[rows[top_k]],
            self._ids[hit_cols],
            rescored[top_k],
            self._cells[hit_cols],
        ]
        return pa.table(hits, ["query_id", "vec_id", "score", "cell"])
