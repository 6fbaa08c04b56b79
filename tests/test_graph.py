"""Tests for connected components and PageRank against exact solutions on small graphs."""

import itertools
import random

import numpy as np
import pytest

from orderlake import schemas
from orderlake.operators.cleaning import current_sales
from orderlake.operators.graph import connected_components, page_rank
from orderlake.reports.products import product_flow_rank
from tests.compare import make_dataframe, rows
from tests.shop import Order


def compute_exact_scores(num_nodes, edges, damping=0.85):
    transitions = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transitions[source, target] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(enumerate(scores))


def test_connected_components_finds_chain_star_and_ring(spark):
    chain = random.Random(2).sample(range(300), 300)
    star = [-(2**63), *range(1_000, 1_200)]
    ring = [2**63 - 1, -1, -2]
    edges = [*itertools.pairwise(chain), *itertools.pairwise(ring * 2), (7_000, 7_000)]
    edges += [(leaf, star[0]) for leaf in star[1:]]

    nodes_by_component = {}
    for node, component in rows(
        connected_components(make_dataframe(spark, "a long, b long", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, ring])
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_page_rank_converges_with_hub_rank_sink_and_dangling_nodes(spark):
    rng = random.Random(3)
    edges = {
        (rng.randrange(20), rng.randrange(26)): rng.randint(1, 9) for _ in range(50)
    }
    edges |= {(0, target): 1 for target in range(1, 26)} | {(24, 25): 1, (25, 24): 1}
    weighted_edges = [(*edge, weight) for edge, weight in edges.items()]
    edges_df = make_dataframe(
        spark, "source long, target long, weight long", weighted_edges
    )

    scores = dict(rows(page_rank(spark.range(30).toDF("node"), edges_df)))
    assert scores == pytest.approx(compute_exact_scores(30, weighted_edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_product_flow_rank_uses_transitions_between_timestamped_orders(spark):
    purchases = {1: [0, 1, 1, 2, 0, 1], 2: [2, 1], 3: [3]}
    orders = [
        Order(f"{customer}-{position}", customer, product)
        for customer, products in purchases.items()
        for position, product in enumerate(products)
    ]
    orders.append(Order("undated", 1, 4, "soon"))
    scores = dict(
        rows(
            product_flow_rank(
                current_sales(make_dataframe(spark, schemas.ORDER, orders))
            )
        )
    )
    expected_edges = [(0, 1, 2), (1, 2, 1), (2, 0, 1), (2, 1, 1)]
    assert scores == pytest.approx(compute_exact_scores(4, expected_edges), rel=1e-3)
