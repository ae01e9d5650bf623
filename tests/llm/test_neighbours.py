"""Tests for approximate nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from cardsieve.llm import dimension_scan
from cardsieve.llm.neighbours import Quantizer, build_index, search
from cardsieve.llm.queries import nearest_embeddings
from tests.llm.corpus import with_clashing_columns
from tests.support import frame, to_tuples

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def compute_recall(
    results: list[tuple], ids: np.ndarray, matrix: np.ndarray, k: int
) -> float:
    """Return recall@k, asserting that each query has k correctly ordered results with exact scores."""
    hits = 0
    query_ids = sorted({row[0] for row in results})
    for query_id in query_ids:
        scores = dict(zip(ids.tolist(), (matrix * matrix[ids == query_id]).sum(axis=1)))
        del scores[query_id]
        ranking = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        _, ranks, neighbours, actual_scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1))
        assert list(neighbours) == sorted(set(neighbours), key=ranking.index)
        assert actual_scores == pytest.approx(
            [scores[vec_id] for vec_id in neighbours], rel=1e-12
        )
        hits += len(set(neighbours) & set(ranking[:k]))
    return hits / (k * len(query_ids))


def test_recall_on_sample_embeddings(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    matrix = np.array(table["embedding"].to_pylist())
    results = to_tuples(nearest_embeddings(spark, str(data_root / "sf0.1")))
    assert {row[0] for row in results} == set(ids[ids % 20 == 0])
    assert compute_recall(results, ids, matrix, 20) >= 0.9


def test_handles_clusters_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(12, 50))[rng.integers(12, size=1_500)]
    matrix = (matrix + rng.normal(size=matrix.shape)) * rng.lognormal(
        0, 0.5, (1_500, 1)
    )
    matrix[::3] = matrix[0]
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = frame(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors_df, sample_rows=600, block_rows=50)
    block_sizes = [size for (size,) in to_tuples(index.blocks.select("n_rows"))]
    assert sum(block_sizes) == 1_500
    assert max(block_sizes) < 90
    results = to_tuples(
        search(index, vectors_df.filter("vec_id % 10 = 0"), 10, block_queries=20)
    )
    assert compute_recall(results, np.arange(1_500), matrix, 10) >= 0.9


def test_most_candidates_are_pruned_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(2_000, 128))
    block = Quantizer(None, np.eye(128)).rotate(np.arange(2_000), matrix)
    scores = matrix[:20] @ matrix.T
    scored_counts = []
    original_exact = dimension_scan._exact
    monkeypatch.setattr(
        dimension_scan,
        "_exact",
        lambda *a: scored_counts.append(len(a[3])) or original_exact(*a),
    )
    min_scores = np.sort(scores, axis=1)[:, -6]
    (hits,) = dimension_scan.scan_block(
        block.part(slice(20)), min_scores, block, 5, z_score=3.5
    )
    assert len(hits.vec_id) >= 98
    assert sum(scored_counts) < 150


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    nan, inf = float("nan"), float("inf")
    valid_rows = [
        (1, [1, 0]),
        (2, [3e38, 0]),
        (4, [0, 1]),
        (4, [0, 1]),
        (3, [0, 1]),
        (5, [-1, 0]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [nan, 1], [inf, 1], [1, 1, 1]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])]
    vectors_df = with_clashing_columns(frame(spark, rows, VECTORS_SCHEMA))
    results = to_tuples(search(build_index(vectors_df, n_lists=3), vectors_df, 20))
    assert {row[0] for row in results} == {1, 2, 3, 4, 5}
    assert [row[2] for row in sorted(results) if row[0] == 1] == [2, 3, 4, 5]
    assert len(results) == 20


@pytest.mark.parametrize("rows", [[], [(1, [1.0] * 600)]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = frame(spark, rows, VECTORS_SCHEMA)
    assert search(build_index(vectors_df), vectors_df, 5).collect() == []
