"""Compute connected components from an edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.graph import connected_components

LINKS_PER_TASK = 1 << 20


def link_classes(links: DataFrame, count: int) -> DataFrame:
    """Return each `node` with its `label`, a representative node of its connected component.

    `links` contains `count` edges with endpoints `a` and `b`. Each task contracts about
    `LINKS_PER_TASK` edges in memory. If there are multiple tasks, their results are merged by the
    distributed `connected_components`.
    """
    num_tasks = max(1, math.ceil(count / LINKS_PER_TASK))
    by_task = links.withColumn("task", F.pmod(F.xxhash64("a", "b"), num_tasks)).groupBy(
        "task"
    )
    contracted = by_task.applyInArrow(_contract_edges, "node long, label long")
    if num_tasks == 1:
        return contracted
    return connected_components(contracted.toDF("a", "b")).toDF("node", "label")


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while np.not_equal(*(endpoint_roots := roots[endpoints])).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.table({"node": nodes, "label": nodes[roots]})
