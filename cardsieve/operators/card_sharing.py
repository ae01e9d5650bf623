"""Graph analysis of users who share cards.

The graph is bipartite: edges connect users to cards. This avoids generating all user pairs, so a
card with a million users needs only a million rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.arrow_rows import rows_to_batches, batches_to_rows
from cardsieve.operators.graph import MAX_TASK_EDGES, with_component
from cardsieve.operators.skew import prepare_for_skewed_join
from cardsieve.session import checkpoint_reliably, materialize_as_parquet

_EXPOSURE_COLUMNS = ["user_id", "hops", "source_user_id"]


def _card_user_edges(txns: DataFrame) -> DataFrame:
    """Return distinct card-user pairs, with the card's minimum user ID if it is shared."""
    card_users = checkpoint_reliably(txns.select("card_id", "user_id").distinct())
    shared_cards = prepare_for_skewed_join(
        card_users.groupBy("card_id")
        .agg(F.min("user_id").alias("first_user_id"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
        .drop("users")
    )
    return card_users.join(shared_cards, "card_id", "left")


def find_shared_card_groups(
    txns: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return each user's connected component, identified by its minimum user ID, and its size."""
    card_users = _card_user_edges(txns)
    # Attribute each card to its minimum user ID so the component total does not double-count it.
    is_first_user = F.coalesce("first_user_id", "user_id") == F.col("user_id")
    users = card_users.groupBy("user_id").agg(F.count_if(is_first_user).alias("cards"))
    user_edges = card_users.select("user_id", "first_user_id").dropna()
    members = checkpoint_reliably(
        with_component(users, "user_id", user_edges, "group_id", max_task_edges)
    )
    groups = prepare_for_skewed_join(
        members.groupBy("group_id").agg(
            F.count("*").alias("group_users"), F.sum("cards").alias("group_cards")
        )
    )
    return members.join(groups, "group_id").select("user_id", *groups.columns)


def _search_ring(edges: Iterable[tuple]) -> Iterator[tuple]:
    cards_by_user = defaultdict(list)
    users_by_card = defaultdict(list)
    sources = {}
    for _, user, card, source in edges:
        cards_by_user[user].append(card)
        users_by_card[card].append(user)
        if source is not None:
            sources[user] = source
    # The frontier stays sorted by source, so a user's first visit has the smallest source ID.
    frontier = dict(sorted(sources.items(), key=itemgetter(1)))
    visited = set(sources)
    hops = 0
    while frontier:
        next_frontier, hops = {}, hops + 1
        for user, source in frontier.items():
            for neighbour in (
                other
                for card in cards_by_user[user]
                for other in users_by_card.pop(card, ())
            ):
                if neighbour not in visited:
                    visited.add(neighbour)
                    next_frontier[neighbour] = source
                    yield neighbour, hops, source
        frontier = next_frontier


def _search_rings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    components = groupby(batches_to_rows(batches), key=itemgetter(0))
    return rows_to_batches(
        (row for _, edges in components for row in _search_ring(edges)),
        _EXPOSURE_COLUMNS,
    )


def _search_in_tasks(edges: DataFrame) -> DataFrame:
    """Run BFS on each small component within one task, so search depth adds no extra passes."""
    return (
        edges.select("group_id", "user_id", "card_id", "source_user_id")
        .repartition("group_id")
        .sortWithinPartitions("group_id")
        .mapInArrow(
            _search_rings, ", ".join(f"{name} BIGINT" for name in _EXPOSURE_COLUMNS)
        )
    )


def _search_by_joins(edges: DataFrame) -> Iterator[DataFrame]:
    """Run distributed BFS on large components, one hop per pass, updating only the frontier."""
    card_users = materialize_as_parquet(edges.select("user_id", "card_id"))
    min_source = F.min("source_user_id").alias("source_user_id")
    frontier = prev_frontier = prepare_for_skewed_join(
        edges.select("user_id", "source_user_id").dropna().distinct()
    )
    for hops in count(1):
        cards = prepare_for_skewed_join(
            card_users.join(frontier, "user_id").groupBy("card_id").agg(min_source)
        )
        neighbours = (
            card_users.join(cards, "card_id").groupBy("user_id").agg(min_source)
        )
        # An already visited neighbour can only be in the current or previous frontier.
        next_frontier = prepare_for_skewed_join(
            neighbours.join(frontier.union(prev_frontier), "user_id", "left_anti")
        )
        if next_frontier.isEmpty():
            return
        yield next_frontier.withColumn("hops", F.lit(hops))
        frontier, prev_frontier = next_frontier, frontier


def _search(edges: DataFrame, max_task_edges: int) -> Iterator[DataFrame]:
    """Yield DataFrames of users reachable from edges with a non-null ``source_user_id``."""
    edges = checkpoint_reliably(edges)
    exposed_groups = prepare_for_skewed_join(
        edges.groupBy("group_id")
        .agg(F.count("*").alias("links"), F.count("source_user_id").alias("sources"))
        .filter("sources > 0 AND sources < links")
    )
    is_large = F.col("links") > max_task_edges
    yield _search_in_tasks(
        edges.join(exposed_groups.filter(~is_large), "group_id", "left_semi")
    )
    if not exposed_groups.filter(is_large).isEmpty():
        yield from _search_by_joins(
            edges.join(exposed_groups.filter(is_large), "group_id", "left_semi")
        )


def fraud_exposure_hops(
    txns: DataFrame, verdicts: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Count the shared-card hops from each user to the nearest user with confirmed fraud.

    Ties are broken by the smallest source user ID. Users with no path to a source are excluded.
    """
    fraud_txns = txns.join(verdicts.filter("is_fraud"), "txn_id", "left_semi")
    sources = prepare_for_skewed_join(
        fraud_txns.selectExpr("user_id", "user_id AS source_user_id").distinct()
    )
    shared_card_users = _card_user_edges(txns).filter(
        F.col("first_user_id").isNotNull()
    )
    user_edges = shared_card_users.select("user_id", "first_user_id")
    component_edges = with_component(
        shared_card_users, "user_id", user_edges, "group_id", max_task_edges
    )
    edges = component_edges.drop("first_user_id").join(sources, "user_id", "left")
    parts = (sources.withColumn("hops", F.lit(0)), *_search(edges, max_task_edges))
    exposures = reduce(DataFrame.unionByName, parts)
    return exposures.withColumn("hops", F.col("hops").cast("int")).select(
        *_EXPOSURE_COLUMNS
    )
