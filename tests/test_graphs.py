"""Tests for distributed connected components and hop distances, with and without task-local work."""

import random
from collections import defaultdict

import pytest

from cardsieve import schema
from cardsieve.operators import graph
from cardsieve.operators.card_sharing import (
    fraud_exposure_hops,
    find_shared_card_groups,
)
from cardsieve.operators.graph import find_component_roots
from cardsieve.operators.maps import find_hotspots
from cardsieve.operators.skew import MAX_BROADCAST_ROWS_CONF
from cardsieve.plans import cards
from cardsieve.plans.inputs import read_valid_transactions
from cardsieve.session import using_settings
from cardsieve.sources.dataset import read_table
from tests.support import assert_same_rows, at, frame, to_tuples, make_txn


def compute_hop_distances(adjacency, source):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def build_user_adjacency(edges):
    users_by_card = defaultdict(set)
    adjacency = defaultdict(set)
    for user, card in edges:
        users_by_card[card].add(user)
    for user, card in edges:
        adjacency[user] |= users_by_card[card]
    return adjacency


def find_nearest_sources(edges, sources):
    adjacency = build_user_adjacency(edges)
    nearest = {}
    for source in sources:
        for user, hops in compute_hop_distances(adjacency, source).items():
            nearest[user] = min((hops, source), nearest.get(user, (hops, source)))
    return [(user, *hops_and_source) for user, hops_and_source in nearest.items()]


def generate_user_card_edges():
    """Return (user, card) edges for a chain, a high-degree card, random sharing and isolated users.

    User and card IDs overlap.
    """
    rng = random.Random(11)
    chain_users = rng.sample(range(-50, 0), 7)
    edges = [
        (user, n + offset) for n, user in enumerate(chain_users) for offset in (0, 1)
    ]
    edges += [(user, 99) for user in (*range(100, 160), 2**63 - 1)]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 290)) for _ in range(70)]
    return edges + edges[:5]


def payments(spark, edges):
    return frame(
        spark,
        [make_txn(n, 0, user=user, card=card) for n, (user, card) in enumerate(edges)],
    )


@pytest.mark.parametrize("max_task_edges", [0, 10**6])
def test_long_shuffled_chain_forms_single_component(spark, max_task_edges):
    nodes = random.Random(12).sample(range(-100, 100), 200)
    edges_df = frame(
        spark, [*zip(nodes, nodes[1:]), (500, 500), (601, 600)], "a BIGINT, b BIGINT"
    )
    expected = [(node, -100) for node in range(-99, 100)] + [(601, 600)]
    with using_settings(spark, {MAX_BROADCAST_ROWS_CONF: 0}):
        assert_same_rows(find_component_roots(edges_df, max_task_edges), expected)


def test_small_graph_stays_distributed_across_tasks(spark, monkeypatch):
    original_union_find = graph._union_find
    oversized_tasks = spark.sparkContext.accumulator(0)

    def union_find_spy(batches, **kwargs):
        batches = list(batches)
        oversized_tasks.add(int(sum(map(len, batches)) > 25))
        return original_union_find(batches, **kwargs)

    monkeypatch.setattr(graph, "_union_find", union_find_spy)
    chain_df = spark.range(0, 100, numPartitions=4).selectExpr("id", "id + 1 AS next")
    assert_same_rows(
        find_component_roots(chain_df), [(node, 0) for node in range(1, 101)]
    )
    assert oversized_tasks.value == 0


@pytest.mark.parametrize("max_task_edges", [0, 10**6])
def test_shared_card_groups_match_bfs(spark, max_task_edges):
    edges, expected = generate_user_card_edges(), []
    for user in build_user_adjacency(edges):
        component = compute_hop_distances(build_user_adjacency(edges), user)
        expected.append(
            (
                user,
                min(component),
                len(component),
                len({c for u, c in edges if u in component}),
            )
        )
    assert_same_rows(
        find_shared_card_groups(payments(spark, edges), max_task_edges), expected
    )


@pytest.mark.parametrize("max_task_edges", [6, 10**6])
def test_fraud_exposure_hops_match_bfs(spark, max_task_edges):
    edges = generate_user_card_edges()
    fraud_txn_ids = [0, 8, 20, 30, *range(80, 140, 7)]
    verdicts = [(n, True, at(0)) for n in fraud_txn_ids] + [
        (3, False, None),
        (5, None, None),
    ]
    verdicts = frame(spark, [*verdicts, (9_999, True, None)], schema.VERDICTS_SCHEMA)
    assert_same_rows(
        fraud_exposure_hops(payments(spark, edges), verdicts, max_task_edges),
        find_nearest_sources(edges, {edges[n][0] for n in fraud_txn_ids}),
    )


def test_fraud_exposure_hops_on_sample_data(spark, sample_dir):
    rows = to_tuples(
        read_valid_transactions(spark, sample_dir), "txn_id", "user_id", "card_id"
    )
    verdicts = dict(
        to_tuples(read_table(spark, sample_dir, "txn_reviews"), "txn_id", "is_fraud")
    )
    sources = {user for txn_id, user, _ in rows if verdicts.get(txn_id)}
    expected = find_nearest_sources({row[1:] for row in rows}, sources)
    assert_same_rows(cards.fraud_exposure_hops(spark, sample_dir), expected)


def test_hotspot_cells_connect_diagonally_and_across_antimeridian(spark):
    coordinates = 3 * [
        (0.05, 179.95),
        (0.15, 180),
        (0.25, -179.85),
        (-0.05, 0.05),
    ] + 2 * [(0.05, 0.05)]
    alerts_df = frame(
        spark,
        [make_txn(n, 0, lat=lat, lon=lon) for n, (lat, lon) in enumerate(coordinates)],
    )
    assert sorted(to_tuples(find_hotspots(alerts_df))) == [
        (-1, 0, 3, -1, 0, 1, 3),
        (0, 1799, 3, 0, 1799, 3, 9),
        (1, -1800, 3, 0, 1799, 3, 9),
        (2, -1799, 3, 0, 1799, 3, 9),
    ]
