"""Exact clustering of near-duplicate documents using a prefix-tree join on word n-grams.

1. Count all shingles and sort each document's set in one global order, rarest first. Prune
   documents that share too few shingles with the rest of the corpus.
2. Apply prefix filtering: two similar sets must share a prefix shingle. Each shingle's bucket key
   (``home``) is the first document containing it, and a set is assigned to the buckets of its
   prefix. Near-duplicates are thus compared in one or two buckets instead of once per shingle.
3. Join the sets in each bucket with a prefix tree, which returns a spanning forest of the matches.
4. Split buckets too large for one task into random blocks and join those first, which connects most
   of a large duplicate cluster in linear time. Then compare only the sets outside the bucket's
   largest component against all the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.arrays import (
    lengths_to_offsets,
    parent_row_indices,
    packed,
    positions_in_row,
    run_offsets,
    iter_sorted_groups,
    unpack_binary_column,
)
from cardsieve.llm.ngram_tables import (
    NgramCounts,
    Ngrams,
    WordBatch,
    count_ngrams,
    extend_ngram_hashes,
    hash_words,
    join_counts,
)
from cardsieve.llm.prefix_tree import cluster_similar_sets
from cardsieve.llm.rows import (
    deduplicate_by_key,
    shuffle_partitions,
    unwrap_rows,
    join_doc_results,
)
from cardsieve.llm.scratch import ScratchDir, kept
from cardsieve.llm.similarity import exact_threshold
from cardsieve.llm.union_find import find_roots, with_root

SHINGLE_WORDS = 5
THRESHOLD = 0.75
BLOCK_SETS = 400

# A set larger than this counts as multiple sets when sizing blocks.
_SET_BYTES = 4096
_SETS_SCHEMA = (
    "doc_id BIGINT, n_shingles BIGINT, tokens BINARY, "
    "homes ARRAY<STRUCT<home: BIGINT, remaining: BIGINT>>"
)


def _extract_shingles(width: int, words: WordBatch) -> Ngrams:
    """Return all shingles of ``width`` words. A shorter text produces a single shingle."""
    doc_idx = parent_row_indices(words.lengths)
    grams = words.hashes.copy()
    for step in range(1, width):
        extended = extend_ngram_hashes(grams[:-step], words.hashes[step:])
        np.copyto(grams[:-step], extended, where=doc_idx[step:] == doc_idx[:-step])
    is_start = (
        positions_in_row(words.lengths) <= np.maximum(words.lengths - width, 0)[doc_idx]
    )
    return Ngrams(grams[is_start], doc_idx[is_start])


def _build_ordered_sets(
    threshold: Fraction, words: WordBatch, grams: Ngrams, counted: NgramCounts
) -> pa.Table:
    """Return each document's set size and, unless pruned, its shared shingles and buckets."""
    n_docs = len(words.lengths)
    is_shared = counted.is_first_in_document & (counted.in_table > counted.in_document)
    sizes = np.bincount(grams.owners[counted.is_first_in_document], minlength=n_docs)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = np.bincount(grams.owners[is_shared], minlength=n_docs)
    n_shared[n_shared < min_overlap] = 0
    shared_idx = np.flatnonzero(is_shared & (n_shared > 0)[grams.owners])

    # Pack the frequency class above the shingle's hash bits so tokens sort in the global order.
    frequency_class = (4 * np.log2(counted.in_table[shared_idx])).astype(np.uint64)
    tokens = (frequency_class << np.uint64(56)) | (
        grams.hashes[shared_idx] >> np.uint64(8)
    )
    order = np.lexsort((tokens, grams.owners[shared_idx]))
    doc_idx = parent_row_indices(n_shared)
    bucket_ids = counted.first_doc[shared_idx[order]]
    remaining = n_shared[doc_idx] - positions_in_row(n_shared)

    prefix = np.flatnonzero(remaining >= min_overlap[doc_idx])
    prefix = prefix[np.lexsort((bucket_ids[prefix], doc_idx[prefix]))]
    first_idx = prefix[run_offsets(doc_idx[prefix], bucket_ids[prefix])[:-1]]
    buckets = pa.StructArray.from_arrays(
        [bucket_ids[first_idx], remaining[first_idx]], ["home", "remaining"]
    )
    bucket_offsets = lengths_to_offsets(
        np.bincount(doc_idx[first_idx], minlength=n_docs)
    )
    return pa.table(
        {
            "doc_id": words.doc_ids,
            "n_shingles": sizes,
            "tokens": packed(tokens[order], lengths_to_offsets(n_shared)),
            "homes": pa.ListArray.from_arrays(bucket_offsets.astype(np.int32), buckets),
        }
    )


def _assign_buckets(
    sets: DataFrame, threshold: Fraction, block_sets: int, scratch: ScratchDir
) -> DataFrame:
    """Return one row per set and candidate bucket, with the bucket's number of ``blocks``."""
    load = F.greatest(F.length("tokens") / _SET_BYTES, F.lit(1.0)).alias("load")
    bucketed_sets = sets.select(
        "doc_id", "n_shingles", "tokens", load, F.inline("homes")
    )
    bucket_stats = scratch.store_lookup(
        bucketed_sets.groupBy("home")
        .agg(
            F.count("*").alias("sets"),
            F.min("n_shingles").alias("smallest"),
            F.ceil(F.sum("load") / block_sets).alias("blocks"),
        )
        .filter("sets > 1")
        .drop("sets")
    )
    size_weight = threshold.numerator
    overlap_weight = threshold.numerator + threshold.denominator
    is_candidate = overlap_weight * F.col("remaining") >= size_weight * (
        F.col("n_shingles") + F.col("smallest")
    )
    return bucketed_sets.join(bucket_stats, "home").filter(is_candidate)


def _assign_cells(
    bucketed_sets: DataFrame,
    row: Column,
    column: Column,
    stored: Column,
    probing: Column,
) -> DataFrame:
    """Tag each set with its cell within the bucket and its build-side and probe-side flags."""
    cell_cols = {"row": row, "column": column, "stored": stored, "probing": probing}
    return bucketed_sets.withColumns(cell_cols).select(
        "home", "doc_id", "n_shingles", "tokens", *cell_cols
    )


def _assign_random_cells(bucketed_sets: DataFrame) -> DataFrame:
    """Keep small buckets whole and hash large ones into blocks twice, so the blocks overlap."""
    salts = F.sequence(F.lit(1), F.least("blocks", F.lit(2)))
    salted = bucketed_sets.withColumn("deal", F.explode(salts))
    block = F.pmod(F.xxhash64("doc_id", "deal"), "blocks")
    return _assign_cells(salted, F.col("deal"), block, F.lit(True), F.lit(True))


def _assign_remaining_cells(
    skewed_sets: DataFrame, roots: DataFrame, block_sets: int, scratch: ScratchDir
) -> DataFrame:
    """Assign cells pairing each set outside its bucket's largest component with every other set."""
    skewed_sets = with_root(skewed_sets, "doc_id", roots, "group")
    component_loads = skewed_sets.groupBy("home", "group").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = scratch.store_lookup(
        component_loads.groupBy("home")
        .agg(
            F.max_by("group", F.struct("load", "group")).alias("largest"),
            F.ceil(F.max("load") / block_sets).alias("inner"),
            F.ceil((F.sum("load") - F.max("load")) / block_sets).alias("outer"),
        )
        .filter("outer > 0")
    )
    is_in_largest = F.col("group") == F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    n_inner, n_outer = F.col("inner"), F.col("outer")
    block = F.when(is_in_largest, n_outer + F.pmod(doc_hash, n_inner)).otherwise(
        F.pmod(doc_hash, n_outer)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    paired = skewed_sets.join(bucket_stats, "home").withColumn(
        "other", F.explode(other_blocks)
    )
    other = F.col("other")
    return _assign_cells(
        paired,
        F.least(block, other),
        F.greatest(block, other),
        block <= other,
        block >= other,
    )


def _join_cells(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Run the similarity join in each cell and return edges spanning its connected components."""
    key_cols = ["home", "row", "column"]

    def join_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in iter_sorted_groups(batches, *key_cols):
            ids = cell["doc_id"].to_numpy()
            sizes = cell["n_shingles"].to_numpy()
            join_sides = (
                np.flatnonzero(cell[side].to_numpy()) for side in ("stored", "probing")
            )
            tokens, offsets = unpack_binary_column(cell["tokens"], np.uint64)
            cluster_ids = ids[
                cluster_similar_sets(tokens, offsets, sizes, *join_sides, threshold)
            ]
            if np.any(is_edge := ids != cluster_ids):
                yield pa.record_batch(
                    {"one": ids[is_edge], "other": cluster_ids[is_edge]}
                )

    sorted_cells = cells.repartition(
        shuffle_partitions(cells), *key_cols
    ).sortWithinPartitions(*key_cols)
    return sorted_cells.mapInArrow(join_partition, "one BIGINT, other BIGINT")


def _find_components(
    docs: DataFrame, shingle_words: int, threshold: Fraction, block_sets: int
) -> DataFrame:
    extract_shingles = partial(_extract_shingles, shingle_words)
    with ScratchDir(docs.sparkSession, "shingle-sets") as scratch:
        with ScratchDir(docs.sparkSession, "shingle-counts") as counts_dir:
            corpus = hash_words(docs, counts_dir)
            counts = count_ngrams(
                corpus, extract_shingles, 1, counts_dir, min_count=2, first_docs=True
            )
            build_sets = partial(_build_ordered_sets, threshold)
            sets = join_counts(
                corpus, extract_shingles, 1, counts, build_sets, _SETS_SCHEMA, scratch
            )
        bucketed_sets = _assign_buckets(sets, threshold, block_sets, scratch)
        roots = find_roots(
            _join_cells(_assign_random_cells(bucketed_sets), threshold), scratch
        )
        skewed_sets = bucketed_sets.filter("blocks > 1")
        if not skewed_sets.isEmpty():
            missed_edges = _join_cells(
                _assign_remaining_cells(skewed_sets, roots, block_sets, scratch),
                threshold,
            )
            roots = find_roots(roots.union(missed_edges), scratch)
        return kept(
            with_root(
                sets.select("doc_id", "n_shingles"), "doc_id", roots, "component_id"
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the connected component's lowest id.

    Text is tokenized on ASCII whitespace, and only A-Z are lowercased. A document's set holds its
    distinct shingles of ``shingle_words`` words, or the whole text if that is shorter. Two
    documents match if the Jaccard similarity of their sets is greater than or equal to
    ``threshold``. Null or blank text has an empty set and never matches. Rows are deduplicated by
    id, and rows with a null id are dropped. ``block_sets`` controls task size and does not affect
    the result.
    """
    return _find_components(
        deduplicate_by_key(docs), shingle_words, exact_threshold(threshold), block_sets
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the lowest-id document per ``find_near_duplicate_groups`` group, plus null-id rows."""
    docs = deduplicate_by_key(docs)
    groups = _find_components(
        docs, shingle_words, exact_threshold(threshold), BLOCK_SETS
    )
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    return unwrap_rows(join_doc_results(docs, duplicate_ids, "left_anti"))
