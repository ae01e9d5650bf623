"""Approximate nearest neighbour search by inner product.

The inverted file (IVF) index clusters vectors into lists by direction and stores each list as
bounded blocks of rotated vectors. A search routes each query to its nearest lists and scans their
blocks adaptively. The closest few are probed first to set a score threshold for pruning the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.columns import is_finite
from cardsieve.functions.draws import DEFAULT_SEED, uniform
from cardsieve.llm.arrays import (
    lengths_to_offsets,
    chunk_batches,
    packed,
    unpack_binary_column,
)
from cardsieve.llm.dimension_scan import (
    BLOCK_DIMENSIONS,
    Vectors,
    to_column_blocks,
    normalize_vectors,
    scan_block,
)
from cardsieve.llm.rows import broadcast_model, deduplicate_by_key, shuffle_partitions
from cardsieve.llm.scratch import ScratchDir, kept

_BLOCKS_SCHEMA = "list_id INT, part BIGINT, n_rows BIGINT, " + ", ".join(
    f"{name} BINARY" for name in Vectors._fields
)
_HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_KMEANS_PASSES = 10
_SAMPLE_ROWS_PER_LIST = 32
_VALUES_PER_CHUNK = 2**17
# The nearest 1/N of the probed lists are scanned first to set the pruning threshold.
_FIRST_SHARE = 16


class Quantizer(NamedTuple):
    """Coarse quantizer holding the unit-length list centroids and a random rotation matrix."""

    centres: np.ndarray
    rotation: np.ndarray

    def ranked_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, ordered by nearest centroid."""
        return np.argsort(
            -normalize_vectors(vectors)[0] @ self.centres.T, axis=1, kind="stable"
        )

    def rotate(self, ids: np.ndarray, vectors: np.ndarray) -> Vectors:
        """Normalize and rotate vectors, and split them into column blocks for scanning."""
        unit_vectors, norms = normalize_vectors(vectors)
        return Vectors(
            ids, vectors, norms, to_column_blocks(unit_vectors @ self.rotation)
        )


@dataclass(frozen=True)
class VectorIndex:
    """IVF index with a materialized ``blocks`` table and per-list row and block counts."""

    blocks: DataFrame
    quantizer: Broadcast[Quantizer]
    dimensions: int
    list_rows: np.ndarray
    list_parts: np.ndarray


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = deduplicate_by_key(vectors.select("vec_id", "embedding"), "vec_id").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return rows.dropna().filter(F.forall("embedding", is_finite) & is_nonzero)


def _sample(vectors: DataFrame, n_rows: int, sample_size: int, seed: int) -> pa.Table:
    """Sample the rows with the lowest draws, prefiltering to about twice as many before sorting."""
    draw = uniform(seed, "vector sample", "vec_id")
    candidates = vectors.filter(draw * n_rows < 2 * sample_size + 100)
    return candidates.orderBy(draw, "vec_id").limit(sample_size).toArrow()


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


def _deserialize_vectors(row: pa.Table | pa.RecordBatch) -> Vectors:
    dtypes = (np.int64, np.float64, np.float64, np.float32)
    ids, originals, norms, columns = (
        unpack_binary_column(row[name], dtype)[0]
        for name, dtype in zip(Vectors._fields, dtypes)
    )
    blocks = columns.reshape(-1, len(ids), BLOCK_DIMENSIONS)
    return Vectors(ids, originals.reshape(len(ids), -1), norms, blocks)


def _fit_quantizer(sample: np.ndarray, n_lists: int, seed: int) -> Quantizer:
    """Fit spherical k-means, initializing centroids from the first rows of the random sample."""
    unit_vectors = normalize_vectors(sample)[0]
    centroids = unit_vectors[:n_lists].copy()
    for _ in range(_KMEANS_PASSES):
        sums = np.zeros_like(centroids)
        for chunk in np.array_split(unit_vectors, math.ceil(len(unit_vectors) / 4096)):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        is_nonempty = sums.any(axis=1)
        centroids[is_nonempty] = normalize_vectors(sums[is_nonempty])[0]
    gaussian = np.random.default_rng(seed).standard_normal((unit_vectors.shape[1],) * 2)
    return Quantizer(centroids, np.linalg.qr(gaussian)[0])


def build_index(
    vectors: DataFrame,
    n_lists: int | None = None,
    sample_rows: int = 16_384,
    block_rows: int = 1_024,
    seed: int = DEFAULT_SEED,
) -> VectorIndex:
    """Build an IVF index from the ``vec_id`` and ``embedding`` columns.

    All valid rows are indexed; only the centroids are fitted on a sample of at most ``sample_rows``
    rows. ``n_lists`` defaults to the square root of the row count, capped by what the sample can
    support. Each list is split into blocks of about ``block_rows`` rows.

    Vectors are excluded if they are null or zero, contain a null or non-finite value, have a null
    id, or do not have the most common dimensionality. Rows are deduplicated by id.
    """
    spark = vectors.sparkSession
    valid_df = _filter_valid_vectors(vectors)
    dimension_counts = valid_df.groupBy(F.size("embedding").alias("size")).count()
    dimensions, n_rows = dimension_counts.orderBy(F.desc("count"), "size").first() or (
        1,
        0,
    )
    valid_df = valid_df.filter(F.size("embedding") == dimensions)
    sample = (
        _to_matrix(_sample(valid_df, n_rows, sample_rows, seed))
        if n_rows
        else np.ones((1, 1))
    )
    default_n_lists = min(math.isqrt(n_rows), len(sample) // _SAMPLE_ROWS_PER_LIST)
    quantizer = broadcast_model(
        vectors, _fit_quantizer(sample, n_lists or max(default_n_lists, 1), seed)
    )

    def assign_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "embedding", _VALUES_PER_CHUNK):
            similarities = (
                normalize_vectors(_to_matrix(chunk))[0] @ quantizer.value.centres.T
            )
            yield chunk.append_column(
                "list_id", pa.array(similarities.argmax(axis=1), pa.int32())
            )

    def serialize_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        block = quantizer.value.rotate(rows["vec_id"].to_numpy(), _to_matrix(rows))
        metadata = {
            "list_id": rows["list_id"][:1],
            "part": rows["part"][:1],
            "n_rows": [len(rows)],
        }
        return pa.table(
            metadata
            | {name: packed(values) for name, values in block._asdict().items()}
        )

    with ScratchDir(spark, "lists") as scratch:
        schema = "vec_id BIGINT, embedding ARRAY<DOUBLE>, list_id INT"
        assigned = scratch.store(valid_df.mapInArrow(assign_lists, schema))
        list_rows = np.zeros(len(quantizer.value.centres), np.int64)
        for list_id, count in assigned.groupBy("list_id").count().collect():
            list_rows[list_id] = count
        list_parts = -(-list_rows // block_rows)
        part = F.pmod(F.xxhash64("vec_id"), F.lit(list_parts)[F.col("list_id")])
        blocks = assigned.withColumn("part", part).groupBy("list_id", "part")
        stored_blocks = kept(blocks.applyInArrow(serialize_block, _BLOCKS_SCHEMA))
    return VectorIndex(stored_blocks, quantizer, dimensions, list_rows, list_parts)


def _top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _recall_curve(
    index: VectorIndex, queries: DataFrame, k: int, test_queries: int
) -> np.ndarray:
    query_sample = _sample(queries, queries.count(), test_queries, DEFAULT_SEED + 1)
    if len(query_sample) == 0:
        return np.ones(len(index.list_rows))
    ids = query_sample["vec_id"].to_numpy()
    query_matrix = _to_matrix(query_sample)

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_hits = [
            np.empty((len(ids), 0), dtype) for dtype in (np.int64, np.float64, np.int32)
        ]
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = _deserialize_vectors(row)
            scores = np.where(
                ids[:, None] == block.ids, -np.inf, query_matrix @ block.originals.T
            )
            block_hits = np.broadcast_arrays(
                block.ids, scores, row["list_id"].to_numpy()
            )
            top_hits = [np.hstack(pair) for pair in zip(top_hits, block_hits)]
            order = np.lexsort((top_hits[0], -top_hits[1]), axis=1)[:, :k]
            top_hits = [
                np.take_along_axis(column, order, axis=1) for column in top_hits
            ]
        is_hit = top_hits[1] > -np.inf
        columns = [np.nonzero(is_hit)[0], *(column[is_hit] for column in top_hits)]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score", "list_id"])

    ground_truth = _top_k(
        index.blocks.mapInArrow(brute_force_search, f"{_HITS_SCHEMA}, list_id INT"), k
    ).toArrow()
    if len(ground_truth) == 0:
        return np.ones(len(index.list_rows))
    list_ranks = np.argsort(index.quantizer.value.ranked_lists(query_matrix), axis=1)
    hit_ranks = list_ranks[
        ground_truth["query_id"].to_numpy(), ground_truth["list_id"].to_numpy()
    ]
    return np.cumsum(np.bincount(hit_ranks, minlength=len(index.list_rows))) / len(
        ground_truth
    )


def _probe(
    index: VectorIndex,
    queries: DataFrame,
    probe_ranks: range,
    k: int,
    z_score: float,
    block_queries: int,
    scratch: ScratchDir,
) -> DataFrame:
    """For each query, scan the lists whose proximity rank is in ``probe_ranks``."""
    quantizer = index.quantizer
    list_rows = index.list_rows

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "embedding", _VALUES_PER_CHUNK):
            ranked_lists = quantizer.value.ranked_lists(_to_matrix(chunk))
            sizes = list_rows[ranked_lists]
            # Assign rank 0 to the nearest lists until they hold enough candidates for k results.
            ranks = np.where(
                np.cumsum(sizes, axis=1) - sizes <= k, 0, np.arange(len(list_rows))
            )
            is_probed = (
                (ranks >= probe_ranks.start) & (ranks < probe_ranks.stop) & (sizes > 0)
            )
            offsets = lengths_to_offsets(is_probed.sum(axis=1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(
                offsets, ranked_lists[is_probed].astype(np.int32)
            )
            yield chunk.append_column("lists", lists)

    def scan_group(query_rows: pa.Table, block: pa.Table) -> pa.Table:
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(query_rows) and len(block):
            rotated = quantizer.value.rotate(
                query_rows["vec_id"].to_numpy(), _to_matrix(query_rows)
            )
            min_scores = query_rows["floor"].to_numpy()
            hits += scan_block(
                rotated, min_scores, _deserialize_vectors(block), k, z_score
            )
        return pa.table(
            list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
        )

    schema = "vec_id BIGINT, embedding ARRAY<DOUBLE>, floor DOUBLE, lists ARRAY<INT>"
    routed = scratch.store(queries.mapInArrow(route_queries, schema))
    probes = routed.withColumn("list_id", F.explode("lists")).drop("lists")
    salt_counts = np.zeros(len(list_rows), np.int64)
    for list_id, count in probes.groupBy("list_id").count().collect():
        salt_counts[list_id] = math.ceil(count / block_queries)

    # Mitigate skew on hot lists by salting the queries and replicating the blocks for each salt.
    n_salts, n_parts = (
        F.lit(counts)[F.col("list_id")] for counts in (salt_counts, index.list_parts)
    )
    probes = probes.withColumn("team", F.pmod(F.xxhash64("vec_id"), n_salts))
    probes = probes.withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    blocks = index.blocks.filter(n_salts > 0)
    blocks = blocks.withColumn("team", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    group_key = ["list_id", "part", "team"]
    left, right = (
        df.repartition(shuffle_partitions(df), *group_key).groupBy(*group_key)
        for df in (probes, blocks)
    )
    return left.cogroup(right).applyInArrow(scan_group, _HITS_SCHEMA)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    test_queries: int = 256,
    z_score: float = 3.5,
    block_queries: int = 2_048,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. ``queries`` must have ``vec_id`` and
    ``embedding`` columns; invalid rows are excluded as in ``build_index``. A query never matches
    its own id. Scores are exact double-precision inner products, with ties broken by smaller id.
    If there are fewer than ``k`` candidates, all are returned.

    The probe count is tuned to reach the target ``recall`` against brute-force results for up to
    ``test_queries`` queries. A candidate is pruned when its partial distance is ``z_score``
    standard deviations above the threshold for entering the top ``k``.
    """
    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimensions
    )
    with ScratchDir(queries.sparkSession, "search") as scratch:
        valid_queries = scratch.store(valid_queries)
        n_probes = 1 + int(
            np.searchsorted(
                _recall_curve(index, valid_queries, k, test_queries), recall
            )
        )
        n_initial = math.ceil(n_probes / _FIRST_SHARE)
        probe_args = (k, z_score, block_queries, scratch)

        unbounded = valid_queries.withColumn("floor", F.lit(-math.inf))
        hits = scratch.store(
            _top_k(_probe(index, unbounded, range(n_initial), *probe_args), k)
        )
        if n_probes > n_initial:
            min_scores = hits.filter(F.col("rank") == k).select("query_id", "score")
            bounded = valid_queries.join(
                min_scores.toDF("vec_id", "floor"), "vec_id", "left"
            )
            bounded = bounded.withColumn("floor", F.coalesce("floor", F.lit(-math.inf)))
            remaining_hits = _probe(
                index, bounded, range(n_initial, n_probes), *probe_args
            )
            hits = _top_k(hits.drop("rank").unionByName(remaining_hits), k)
        return kept(hits.select("query_id", "rank", "vec_id", "score"))
