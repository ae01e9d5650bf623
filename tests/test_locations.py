"""Tests for random location distributions and near-optimal home location estimates."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from cardsieve.functions.geo import point
from cardsieve.operators.homes import estimate_home_locations
from cardsieve.operators.locations import with_synthetic_location, with_jitter
from cardsieve.plans import places
from cardsieve.plans.inputs import read_valid_transactions
from cardsieve.session import using_settings
from tests.support import frame, great_circle_km, to_tuples, make_txn


def is_valid_coordinate(latitude, longitude):
    return abs(latitude) <= 90 and abs(longitude) <= 180


def test_jitter_is_uniform_on_disc(spark, sample_dir):
    rows = [row[1:] for row in to_tuples(places.jitter_locations(spark, sample_dir))]
    distances_m = [1000 * great_circle_km(row[:2], row[2:]) for row in rows]
    quadrant_counts = Counter(
        (row[2] > row[0], (row[3] - row[1]) % 360 < 180) for row in rows
    )
    assert max(distances_m) <= 100.001
    assert mean(distances_m) == pytest.approx(200 / 3, abs=1)
    assert mean(distance < 50 for distance in distances_m) == pytest.approx(
        0.25, abs=0.02
    )
    assert [count / len(rows) for count in quadrant_counts.values()] == pytest.approx(
        [0.25] * 4, abs=0.02
    )


def test_jitter_at_poles_and_antimeridian_is_deterministic_per_seed_and_key(spark):
    boundary_points = [(90, 0), (-90, 180), (89.9999, -180), (0, 180), (0, -180)] * 40
    rows = [
        make_txn(n, 0, lat=lat, lon=lon) for n, (lat, lon) in enumerate(boundary_points)
    ]

    def apply_jitter(subset, seed):
        jittered_df = with_jitter(
            frame(spark, subset), "txn_id", point(), radius_m=500, seed=seed
        )
        return {
            n: position
            for n, *position in to_tuples(
                jittered_df, "txn_id", "latitude", "longitude"
            )
        }

    actual = apply_jitter(rows, seed=1)
    assert all(
        is_valid_coordinate(*position)
        and great_circle_km(position, boundary_points[n]) < 0.50001
        for n, position in actual.items()
    )
    assert apply_jitter(rows[::-3], seed=1).items() <= actual.items()
    assert apply_jitter(rows, seed=2) != actual


def test_synthetic_locations_are_uniform_on_sphere(spark):
    points = to_tuples(
        with_synthetic_location(spark.range(20_000), "id"), "latitude", "longitude"
    )
    assert all(
        is_valid_coordinate(*p) and p == (round(p[0], 5), round(p[1], 5))
        for p in points
    )
    region_counts = Counter((abs(lat) < 30, lat > 0, lon > 0) for lat, lon in points)
    assert list(region_counts.values()) == pytest.approx([2_500] * 8, rel=0.06)


def test_synthetic_location_depends_only_on_user_id(spark, awkward_dir, sample_dir):
    edge_case_locations, sample_locations = (
        {
            user: position
            for user, *position in to_tuples(
                places.assign_user_locations(spark, data_dir)
            )
        }
        for data_dir in (awkward_dir, sample_dir)
    )
    common_users = edge_case_locations.keys() & sample_locations.keys()
    assert len(common_users) > 50
    assert all(
        edge_case_locations[user] == sample_locations[user] for user in common_users
    )


def generate_user_positions():
    rng = random.Random(13)

    def sample_uniform_point():
        return math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)

    def sample_cluster(lat, lon, stddev, size):
        return [(rng.gauss(lat, stddev), rng.gauss(lon, stddev)) for _ in range(size)]

    return [
        [(5, 5)],
        [(5, 5)] * 9,
        [(0, 0), (0, 180)],
        [(90, 0), (-90, 0), (90, 77)],
        [(0, 0), (0, 120), (0, -120)],
        [(1, 179.99), (1, -179.99), (1.01, 180)] * 3,
        [(89.999, lon) for lon in range(-180, 180, 30)],
        sample_cluster(50, 20, 0.0005, 200)
        + [sample_uniform_point() for _ in range(12)],
        sample_cluster(10, 10, 0.0001, 200) + sample_cluster(10, 60, 1.0, 201),
        sample_cluster(-30, 0, 0.01, 204) + sample_cluster(40, 100, 0.01, 196),
        *(
            [sample_uniform_point() for _ in range(size)]
            for size in (*range(2, 30), 500)
        ),
    ]


def min_total_distance_km(positions):
    lat, lon = np.radians(positions).T
    vectors = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    chords = (np.linalg.norm(vectors - vector, axis=1) for vector in vectors)
    return min(2 * 6371 * np.arcsin(np.minimum(chord / 2, 1)).sum() for chord in chords)


def assert_valid_home_locations(homes_df, positions_by_user):
    actual = to_tuples(homes_df, "user_id", "txns", "total_km", "latitude", "longitude")
    assert sorted(row[:2] for row in actual) == sorted(
        (u, len(positions)) for u, positions in positions_by_user.items()
    )
    for user, txn_count, total_km, *home in actual:
        assert is_valid_coordinate(*home)
        assert total_km == pytest.approx(
            sum(great_circle_km(home, p) for p in positions_by_user[user]),
            abs=txn_count / 1000,
        )
        assert (
            total_km
            <= 1.01 * min_total_distance_km(positions_by_user[user]) + 0.01 * txn_count
        )


@pytest.mark.parametrize("max_sites", [2, 1_000])
def test_home_location_estimates_on_edge_cases(spark, max_sites):
    positions_by_user = dict(enumerate(generate_user_positions()))
    observations = (
        (user, *position)
        for user, positions in positions_by_user.items()
        for position in positions
    )
    rows = [
        make_txn(n, 0, user=user, lat=lat, lon=lon)
        for n, (user, lat, lon) in enumerate(observations)
    ]
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 150}):
        assert_valid_home_locations(
            estimate_home_locations(frame(spark, rows), max_sites), positions_by_user
        )


@pytest.mark.parametrize("max_sites", [50, 25_000])
def test_home_location_estimates_on_sample_data(spark, sample_dir, max_sites):
    txns_df = read_valid_transactions(spark, sample_dir)
    positions_by_user = defaultdict(list)
    for user, *position in to_tuples(
        txns_df.distinct(), "user_id", "latitude", "longitude"
    ):
        positions_by_user[user].append(position)
    assert_valid_home_locations(
        estimate_home_locations(txns_df, max_sites), positions_by_user
    )
