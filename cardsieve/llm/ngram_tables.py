"""Build hash-partitioned n-gram count tables and join a corpus against them.

A corpus has too many n-grams to shuffle as individual rows. Documents are therefore grouped into
*batches*, the hash space is split into *shards*, and each row packs the distinct n-grams of one
(batch, shard) pair. Counts are aggregated by shard. For the join, both sides are partitioned by
shard, and each batch's n-grams are looked up in the matching shard of the count table. This limits
skew and memory use: even the most frequent n-gram adds only one entry per batch to its shard, and
no task holds more than one shard's distinct n-grams.

For large inputs, shards are processed in sequential passes (*waves*) to keep shuffle files small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cardsieve.functions.columns import sum_or_zero
from cardsieve.llm.arrays import (
    chunk_batches,
    packed,
    run_offsets,
    splitmix64,
    stable_argsort,
    split_batches_by_key,
    unpack_binary_column,
)
from cardsieve.llm.rows import select_texts_with_id, shuffle_partitions
from cardsieve.llm.scratch import ScratchDir

BATCH_BYTES = 3 * 2**20
SHARD_NGRAMS = 1_000_000
MAX_WAVES = 4
# Each pass needs enough work per core to justify the overhead of a separate job.
WAVE_NGRAMS_PER_CORE = 8_000_000

_BATCHES_SCHEMA = (
    "doc_ids BINARY, lengths BINARY, vocabulary BINARY, codes BINARY, n_words BIGINT"
)
_COUNTS_SCHEMA = "shard BIGINT, grams BINARY, counts BINARY, first_docs BINARY"


class WordBatch(NamedTuple):
    """Document IDs, per-document word counts and flattened word hashes for one batch."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


class Ngrams(NamedTuple):
    """The hash and batch-local document index of each n-gram occurrence.

    Occurrences of the same n-gram must be ordered by document index.
    """

    hashes: np.ndarray
    owners: np.ndarray


class NgramCounts(NamedTuple):
    """Join results for each n-gram occurrence."""

    in_table: np.ndarray
    in_document: np.ndarray
    is_first_in_document: np.ndarray
    first_doc: np.ndarray | None


NgramExtractor = Callable[[WordBatch], Ngrams]


class Corpus(NamedTuple):
    """Materialized batches of hashed words."""

    batches: DataFrame
    n_words: int


@dataclass(frozen=True)
class CountTable:
    """One row per shard, with sorted n-gram hashes, counts and optional minimum document IDs."""

    rows: DataFrame
    shards: int
    has_first_docs: bool


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hashes of the n-grams extended by one word."""
    return splitmix64(ngram_hashes) + word_hashes


def _hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "text", BATCH_BYTES):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(chunk["text"]))
        is_word = pc.not_equal(tokens.flatten(), "")
        doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": packed(chunk["doc_id"].to_numpy()),
                "lengths": packed(np.bincount(doc_indices, minlength=len(chunk))),
                "vocabulary": packed(
                    np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
                ),
                "codes": packed(words.indices.to_numpy()),
                "n_words": [len(words)],
            }
        )


def hash_words(docs: DataFrame, scratch: ScratchDir) -> Corpus:
    """Lowercase ASCII letters, split on ASCII whitespace and store the word hashes in batches."""
    hashed_df = select_texts_with_id(docs).mapInArrow(_hash_words, _BATCHES_SCHEMA)
    batches = scratch.store(
        hashed_df.withColumn("batch", F.monotonically_increasing_id())
    )
    return Corpus(batches, batches.agg(sum_or_zero("n_words")).first()[0])


def _deserialize_words(row: pa.RecordBatch | pa.Table) -> WordBatch:
    def unpack(name: str, dtype: type) -> np.ndarray:
        return unpack_binary_column(row[name], dtype)[0]

    hashes = unpack("vocabulary", np.uint64)[unpack("codes", np.int32)]
    return WordBatch(unpack("doc_ids", np.int64), unpack("lengths", np.int64), hashes)


def _num_passes(corpus: Corpus, ngrams_per_word: int) -> int:
    cores = corpus.batches.sparkSession.sparkContext.defaultParallelism
    num_passes = math.ceil(
        corpus.n_words * ngrams_per_word / (cores * WAVE_NGRAMS_PER_CORE)
    )
    return min(max(num_passes, 1), MAX_WAVES)


def _shard_ranges(num_shards: int, num_passes: int) -> list[range]:
    step = math.ceil(num_shards / num_passes)
    return [
        range(start, min(start + step, num_shards))
        for start in range(0, num_shards, step)
    ]


def _aggregate_counts(
    grams: np.ndarray, counts: np.ndarray | None, doc_ids: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Return sorted distinct n-grams with their summed ``counts`` and minimum ``doc_ids``.

    If ``counts`` is None, each occurrence counts as 1.
    """
    if counts is None and doc_ids is None:
        return *np.unique(grams, return_counts=True), None
    order = stable_argsort(grams)
    offsets = run_offsets(grams[order])
    return (
        grams[order[offsets[:-1]]],
        (
            np.diff(offsets)
            if counts is None
            else np.add.reduceat(counts[order], offsets[:-1])
        ),
        None if doc_ids is None else np.minimum.reduceat(doc_ids[order], offsets[:-1]),
    )


def _explode_to_shards(
    corpus: Corpus,
    extractor: NgramExtractor,
    num_shards: int,
    shard_range: range,
    columns: list[str],
) -> DataFrame:
    """Return one row per batch and shard in ``shard_range``, with the requested ``columns``."""
    width = 2**64 // num_shards + 1
    min_hash = np.uint64(shard_range.start * width)
    max_hash = np.uint64(min(shard_range.stop * width, 2**64) - 1)

    def split_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            words = _deserialize_words(row)
            hashes, doc_indices = extractor(words)
            selected = np.flatnonzero((hashes >= min_hash) & (hashes <= max_hash))
            doc_ids = (
                words.doc_ids[doc_indices[selected]]
                if "first_docs" in columns
                else None
            )
            aggregated = _aggregate_counts(hashes[selected], None, doc_ids)
            shard_ids = (aggregated[0] // np.uint64(width)).astype(np.int64)
            offsets = run_offsets(shard_ids)
            keys = [
                pa.repeat(row["batch"][0], len(offsets) - 1),
                shard_ids[offsets[:-1]],
            ]
            packed_columns = [
                packed(values, offsets) for values in aggregated[: len(columns)]
            ]
            yield pa.record_batch(
                [*keys, *packed_columns], ["batch", "shard", *columns]
            )

    schema = ", ".join(
        ["batch BIGINT, shard BIGINT", *(f"{name} BINARY" for name in columns)]
    )
    return corpus.batches.mapInArrow(split_by_shard, schema)


def count_ngrams(
    corpus: Corpus,
    extractor: NgramExtractor,
    ngrams_per_word: int,
    scratch: ScratchDir,
    min_count: int = 1,
    first_docs: bool = False,
) -> CountTable:
    """Count all n-grams and keep those that occur at least ``min_count`` times.

    If ``first_docs`` is set, also record the minimum ``doc_id`` for each n-gram.
    """
    min_shards = math.ceil(corpus.n_words * ngrams_per_word / SHARD_NGRAMS)
    num_shards = max(min_shards, 2 * shuffle_partitions(corpus.batches))
    columns = ["grams", "counts", "first_docs"] if first_docs else ["grams", "counts"]

    def count_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        grams = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        doc_ids = np.empty(0, np.int64)
        for batch in batches:
            grams, counts, doc_ids = _aggregate_counts(
                np.append(grams, unpack_binary_column(batch["grams"], np.uint64)[0]),
                np.append(counts, unpack_binary_column(batch["counts"], np.int64)[0]),
                (
                    np.append(
                        doc_ids, unpack_binary_column(batch["first_docs"], np.int64)[0]
                    )
                    if first_docs
                    else None
                ),
            )
        is_frequent = counts >= min_count
        yield pa.record_batch(
            {
                "shard": pa.array(key),
                "grams": packed(grams[is_frequent]),
                "counts": packed(counts[is_frequent]),
                "first_docs": packed(doc_ids[is_frequent]) if first_docs else [b""],
            }
        )

    count_dfs = (
        _explode_to_shards(corpus, extractor, num_shards, shard_range, columns)
        .groupBy("shard")
        .applyInArrow(count_shard, _COUNTS_SCHEMA)
        for shard_range in _shard_ranges(
            num_shards, _num_passes(corpus, ngrams_per_word)
        )
    )
    return CountTable(scratch.store_in_turn(count_dfs), num_shards, first_docs)


def _join_shards(
    columns: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up each n-gram's values in the count table, defaulting to 0 if there is no match.

    The count table row, identified by a null ``batch``, must come first in its shard.
    """
    for _, chunks in groupby(split_batches_by_key(batches, "shard"), itemgetter(0)):
        table_grams, table_values = np.zeros(1, np.uint64), [
            np.zeros(1, np.int64)
        ] * len(columns)
        for _, rows in chunks:
            if not rows["batch"][0].is_valid:
                table_grams = np.append(
                    unpack_binary_column(rows["grams"][:1], np.uint64)[0], np.uint64(0)
                )
                table_values = [
                    np.append(unpack_binary_column(rows[name][:1], np.int64)[0], 0)
                    for name in columns
                ]
                rows = rows[1:]
            grams, offsets = unpack_binary_column(rows["grams"], np.uint64)
            indices = np.searchsorted(table_grams[:-1], grams)
            indices[table_grams[indices] != grams] = -1
            keys = ["batch", "shard"]
            results = [packed(values[indices], offsets) for values in table_values]
            yield pa.record_batch(
                [*rows.select(keys).columns, *results], [*keys, *columns]
            )


def _expand_counts(ngrams: Ngrams, joined_counts: pa.Table) -> NgramCounts:
    """Expand the join results for a batch's distinct n-grams to one value per occurrence."""
    order = stable_argsort(ngrams.hashes)
    hashes = ngrams.hashes[order]
    gram_offsets = run_offsets(hashes)
    gram_doc_offsets = run_offsets(hashes, ngrams.owners[order])
    joined_counts = joined_counts.sort_by("shard")

    def expand_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        result = np.empty(len(order), values.dtype)
        result[order] = np.repeat(values, np.diff(offsets))
        return result

    def expand_column(name: str) -> np.ndarray:
        return expand_runs(
            unpack_binary_column(joined_counts[name], np.int64)[0], gram_offsets
        )

    is_first = np.zeros(len(order), bool)
    is_first[order[gram_doc_offsets[:-1]]] = True
    return NgramCounts(
        in_table=expand_column("counts"),
        in_document=expand_runs(
            np.diff(gram_doc_offsets).astype(np.int32), gram_doc_offsets
        ),
        is_first_in_document=is_first,
        first_doc=(
            expand_column("first_docs")
            if "first_docs" in joined_counts.column_names
            else None
        ),
    )


def join_counts(
    corpus: Corpus,
    extractor: NgramExtractor,
    ngrams_per_word: int,
    table: CountTable,
    aggregate_fn: Callable[[WordBatch, Ngrams, NgramCounts], pa.Table],
    schema: str,
    scratch: ScratchDir,
) -> DataFrame:
    """Join the n-grams of ``corpus`` to ``table`` and apply ``aggregate_fn`` to each batch."""
    num_passes = _num_passes(corpus, ngrams_per_word)
    columns = ["counts", "first_docs"] if table.has_first_docs else ["counts"]

    def join_shard_range(shard_range: range) -> DataFrame:
        probe_df = _explode_to_shards(
            corpus, extractor, table.shards, shard_range, ["grams"]
        )
        counts_df = table.rows.filter(
            F.col("shard").between(shard_range[0], shard_range[-1])
        )
        union_df = probe_df.unionByName(
            counts_df, allowMissingColumns=True
        ).repartition("shard")
        fields = ["batch BIGINT, shard BIGINT", *(f"{name} BINARY" for name in columns)]
        sorted_df = union_df.sortWithinPartitions("shard", F.asc_nulls_first("batch"))
        return sorted_df.mapInArrow(partial(_join_shards, columns), ", ".join(fields))

    def aggregate_batch(row: pa.Table, joined_counts: pa.Table) -> pa.Table:
        words = _deserialize_words(row)
        ngrams = extractor(words)
        return aggregate_fn(words, ngrams, _expand_counts(ngrams, joined_counts))

    def aggregate_pass(df: DataFrame, pass_id: int) -> DataFrame:
        in_pass = F.pmod(F.xxhash64("batch"), F.lit(num_passes)) == pass_id
        batches = corpus.batches.filter(in_pass).groupBy("batch")
        return batches.cogroup(df.filter(in_pass).groupBy("batch")).applyInArrow(
            aggregate_batch, schema
        )

    with ScratchDir(corpus.batches.sparkSession, "joined-counts") as staging:
        joined_df = staging.store_in_turn(
            map(join_shard_range, _shard_ranges(table.shards, num_passes))
        )
        return scratch.store_in_turn(
            aggregate_pass(joined_df, i) for i in range(num_passes)
        )
