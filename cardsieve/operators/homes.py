"""Estimate each user's home as the point with the minimum total distance to their payments.

Unlike a mean, this geometric median is robust to outliers such as a holiday or a cloned card. Each
user's payment locations (*sites*) are searched for a medoid, to within a tolerance. Most users are
processed in batches within a task, and their medoid is then refined with Weiszfeld iterations. The
search for a hot user is distributed across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.geo import (
    EARTH_RADIUS_KM,
    Point,
    distance_km,
    from_vector,
    point,
    to_vector,
)
from cardsieve.operators.cleaning import deduplicate_transactions
from cardsieve.operators.skew import prepare_for_skewed_join, split_hot_keys
from cardsieve.session import materialize_as_parquet

MAX_SITES = 25_000

# Initial and maximum number of candidate sites evaluated per pass for a hot user.
_INITIAL_CANDIDATES = 16
_MAX_CANDIDATES = 1_024

# The medoid search stops when no site can improve the total by this fraction plus this arc per row.
_RELATIVE_TOLERANCE = 0.004
_ARC_TOLERANCE = 0.004 / EARTH_RADIUS_KM
_DESCENT_STEPS = 12
_ARC_EPSILON = 1e-11

_AXES = ("x", "y", "z")


@dataclass
class _Sites:
    """Sites of multiple users, stored contiguously by user. Each ``vectors`` column is a unit vector."""

    vectors: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def per_user(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        return reducer.reduceat(values, np.cumsum(self.sizes) - self.sizes, axis=-1)

    def per_site(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.sizes, axis=-1)

    def arcs_from(self, centres: np.ndarray) -> np.ndarray:
        chords = np.linalg.norm(self.vectors - self.per_site(centres), axis=0)
        return 2 * np.arcsin(np.minimum(chords / 2, 1))

    def of_users(self, user_mask: np.ndarray) -> _Sites:
        site_mask = self.per_site(user_mask)
        return _Sites(
            self.vectors[:, site_mask], self.weights[site_mask], self.sizes[user_mask]
        )


def _find_medoids(sites: _Sites) -> np.ndarray:
    """Return each user's medoid: the site with the minimum total distance, within tolerance.

    By the triangle inequality, evaluating one site gives a lower bound on every other site's total,
    so few need evaluating (Newling and Fleuret, "A Sub-Quadratic Exact Medoid Algorithm", 2017).
    """
    active_users = np.arange(len(sites.sizes))
    medoids = np.zeros((3, len(active_users)))
    min_totals = np.full(len(active_users), np.inf)
    lower_bounds = np.zeros(len(sites.weights))
    while active_users.size:
        is_min_bound = lower_bounds == sites.per_site(
            sites.per_user(lower_bounds, np.minimum)
        )
        candidates = sites.vectors[
            :, sites.per_user(np.arange(len(lower_bounds)) * is_min_bound, np.maximum)
        ]
        arcs = sites.arcs_from(candidates)
        total_weight = sites.per_user(sites.weights)
        totals = sites.per_user(sites.weights * arcs)
        improved = totals < min_totals[active_users]
        medoids[:, active_users[improved]], min_totals[active_users[improved]] = (
            candidates[:, improved],
            totals[improved],
        )
        lower_bounds = np.maximum(
            lower_bounds,
            abs(sites.per_site(totals) - sites.per_site(total_weight) * arcs),
        )
        prune_threshold = (
            min_totals[active_users] * (1 - _RELATIVE_TOLERANCE)
            - total_weight * _ARC_TOLERANCE
        )
        unconverged = sites.per_user(lower_bounds, np.minimum) < prune_threshold
        active_users = active_users[unconverged]
        lower_bounds = lower_bounds[sites.per_site(unconverged)]
        sites = sites.of_users(unconverged)
    return medoids


def _weiszfeld_step(sites: _Sites, centres: np.ndarray) -> np.ndarray:
    """Take one Weiszfeld step on the sphere, damped by the weight of sites at the current centre."""
    site_centres = sites.per_site(centres)
    arcs = sites.arcs_from(centres)
    is_off_centre = arcs > _ARC_EPSILON
    weights = np.where(is_off_centre, sites.weights, 0)
    tangents = sites.vectors - site_centres * (sites.vectors * site_centres).sum(axis=0)
    tangents /= np.maximum(np.linalg.norm(tangents, axis=0), _ARC_EPSILON)
    neg_gradient = sites.per_user(tangents * weights)
    gradient_norm = np.maximum(np.linalg.norm(neg_gradient, axis=0), _ARC_EPSILON)
    damped_norm = np.maximum(gradient_norm - sites.per_user(sites.weights - weights), 0)
    inverse_distance_sum = sites.per_user(weights / np.maximum(arcs, _ARC_EPSILON))
    step_size = damped_norm / np.maximum(inverse_distance_sum, 1 / math.pi)
    new_centres = centres * np.cos(step_size) + neg_gradient / gradient_norm * np.sin(
        step_size
    )
    return new_centres / np.linalg.norm(new_centres, axis=0)


def _compute_batch_medians(batch: pa.RecordBatch) -> pa.RecordBatch:
    user_ids, sizes = np.unique(batch["user_id"].to_numpy(), return_counts=True)
    vectors = np.stack([batch[axis].to_numpy() for axis in _AXES])
    sites = _Sites(
        vectors / np.linalg.norm(vectors, axis=0), batch["txns"].to_numpy(), sizes
    )
    centres = _find_medoids(sites)
    for _ in range(_DESCENT_STEPS):
        centres = _weiszfeld_step(sites, centres)
    total_km = EARTH_RADIUS_KM * sites.per_user(
        sites.weights * sites.arcs_from(centres)
    )
    columns = [user_ids, sites.per_user(sites.weights), *centres, total_km]
    return pa.record_batch(columns, ["user_id", "txns", *_AXES, "total_km"])


def _compute_partition_medians(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute medians from user-sorted batches, buffering the last user in case they span batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        user_ids = batch["user_id"].to_numpy()
        last_user_start = int(np.searchsorted(user_ids, user_ids[-1]))
        if last_user_start:
            yield _compute_batch_medians(batch[:last_user_start])
        buffered = [batch[last_user_start:]]
    yield from map(_compute_batch_medians, buffered)


def _compute_geometric_medians(sites: DataFrame) -> DataFrame:
    """Compute each user's geometric median and total distance from vectors weighted by ``txns``."""
    medians = (
        sites.select("user_id", F.col("txns").cast("bigint"), *_AXES)
        .repartition("user_id")
        .sortWithinPartitions("user_id")
        .mapInArrow(
            _compute_partition_medians,
            "user_id BIGINT, txns BIGINT, x DOUBLE, y DOUBLE, z DOUBLE, total_km DOUBLE",
        )
    )
    with_coordinates = medians.withColumns(from_vector(*map(F.col, _AXES))._asdict())
    return with_coordinates.select(
        "user_id", "txns", "latitude", "longitude", "total_km"
    )


def _evaluate_candidate_sites(
    locations: DataFrame, sites: DataFrame, num_candidates: int
) -> DataFrame:
    """Sample up to ``num_candidates`` sites per user, with exact ``total_km`` to their ``locations``."""
    site_hash = F.xxhash64(*point(), F.lit(num_candidates))
    candidates = prepare_for_skewed_join(
        sites.groupBy("user_id", F.pmod(site_hash, F.lit(num_candidates)))
        .agg(F.min_by(F.struct(*point()), site_hash).alias("site"))
        .select("user_id", "site")
    )
    total_km = F.sum(distance_km(point("site."), point())).alias("total_km")
    by_candidate = locations.join(candidates, "user_id").groupBy("user_id", "site")
    return (
        by_candidate.agg(F.count("*").alias("txns"), total_km)
        .select("*", "site.*")
        .drop("site")
    )


def _compute_hot_user_medians(locations: DataFrame) -> DataFrame:
    """Run the ``_find_medoids`` search with distributed joins until every site has been pruned."""
    candidate_struct = F.struct("total_km", "txns", *point())
    tolerance_km = F.col("best.txns") * (_ARC_TOLERANCE * EARTH_RADIUS_KM)
    prune_threshold = F.col("best.total_km") * (1 - _RELATIVE_TOLERANCE) - tolerance_km

    def is_pruned_by(candidate: Column) -> Column:
        separation_km = distance_km(
            Point(candidate["latitude"], candidate["longitude"]), point()
        )
        return (
            F.abs(candidate["total_km"] - candidate["txns"] * separation_km)
            >= prune_threshold
        )

    sites = locations
    num_candidates = _INITIAL_CANDIDATES
    totals = latest_totals = materialize_as_parquet(
        _evaluate_candidate_sites(locations, sites, num_candidates)
    )
    while True:
        best = totals.groupBy("user_id").agg(F.min(candidate_struct).alias("best"))
        evaluated = latest_totals.groupBy("user_id").agg(
            F.collect_list(candidate_struct).alias("tried")
        )
        sites_with_candidates = sites.join(
            materialize_as_parquet(best.join(evaluated, "user_id")), "user_id"
        )
        sites = materialize_as_parquet(
            sites_with_candidates.filter(~F.exists("tried", is_pruned_by)).select(
                *locations.columns
            )
        )
        if sites.isEmpty():
            return best.select("user_id", "best.*")
        num_candidates = min(4 * num_candidates, _MAX_CANDIDATES)
        latest_totals = materialize_as_parquet(
            _evaluate_candidate_sites(locations, sites, num_candidates)
        )
        totals = totals.union(latest_totals)


def estimate_home_locations(txns: DataFrame, max_sites: int = MAX_SITES) -> DataFrame:
    """Return each user's ``txns`` count, estimated home, and ``total_km`` from it to their payments.

    None of a user's payment locations has a total lower by more than 0.4% plus 4 m per payment.

    Args:
        max_sites: Users with more payments than this are hot keys and are processed across tasks.
    """
    locations = deduplicate_transactions(txns).select("user_id", *point())
    regular_rows, hot_rows = split_hot_keys(locations, "user_id", max_sites)
    homes = _compute_geometric_medians(
        regular_rows.withColumns(
            {"txns": F.lit(1), **dict(zip(_AXES, to_vector(point())))}
        )
    )
    return (
        homes
        if hot_rows is None
        else homes.unionByName(_compute_hot_user_medians(hot_rows))
    )
