"""Exact and near-duplicate line removal using MinHash on character shingles.

Identical lines are deduplicated first. LSH banding then generates candidates, exact Jaccard
similarity verifies them, and union-find groups the matches. Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import evaluate_once
from cardsieve.llm.rows import (
    bind_once,
    select_texts_with_id,
    deduplicate_by_key,
    unwrap_rows,
    join_doc_results,
)
from cardsieve.llm.scratch import ScratchDir, kept
from cardsieve.llm.similarity import (
    exact_threshold,
    filter_shared_buckets,
    find_similar_groups,
)
from cardsieve.llm.union_find import with_root
from cardsieve.session import using_settings

# Shingles hashed per row. One row per shingle is too expensive, and Spark lambdas are interpreted.
_SHINGLES_PER_CHUNK = 31


@dataclass(frozen=True)
class LineMatchConfig:
    """MinHash LSH settings for matching near-duplicate lines.

    Lines match if their shingles of ``shingle_chars`` characters have a Jaccard similarity of at
    least ``threshold``. A pair with similarity s becomes a candidate with probability
    ``1 - (1 - s ** rows) ** bands``. With the defaults, that is 98.5% at the threshold and 99.98%
    at 0.9, regardless of line length. Characters are UTF-16 code units.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 8
    rows: int = 4

    def multipliers(self, band: int) -> list[int]:
        """Return a deterministic, pseudorandom odd INT for each MinHash value in a band.

        Multiplying the shingle hashes by each value modulo 2 ** 32 gives a separate permutation.
        With a shared permutation, the bands of a short line would select the same few shingles and
        their false negatives would be correlated.
        """
        seeds = (sha256(f"{band},{row}".encode()).digest() for row in range(self.rows))
        return [int.from_bytes(seed[:4], "big") >> 1 | 1 for seed in seeds]

    def shingles(self, line: Column) -> Column:
        """Hash every shingle in a line. A line shorter than ``shingle_chars`` is one shingle."""
        width = 2 * self.shingle_chars

        def hash_shingles(code_units: Column) -> Column:
            starts = F.sequence(
                F.lit(1), _last_shingle_start(code_units, width), F.lit(2)
            )
            return F.transform(
                starts, lambda pos: F.xxhash64(F.substring(code_units, pos, width))
            )

        return bind_once(_code_units(line), hash_shingles)


def _code_units(line: Column) -> Column:
    """Encode as two-byte UTF-16 code units so shingles can be sliced by offset without a scan."""
    return F.coalesce(F.encode(line, "UTF-16LE"), F.lit(b""))


def _last_shingle_start(code_units: Column, width: int) -> Column:
    return F.greatest(F.length(code_units) - width + 1, F.lit(1))


def _hash_shingle_chunks(lines: DataFrame, width: int) -> DataFrame:
    """Explode each line's ``content`` into rows of shingle hashes in ``hash_<n>`` columns.

    The last row is padded by repeating the final shingle.
    """
    shingles = (
        f"substring(units, least(at + {2 * n}, last), {width})"
        for n in range(_SHINGLES_PER_CHUNK)
    )
    hashes = (
        F.expr(f"hash({shingle}) AS hash_{n}") for n, shingle in enumerate(shingles)
    )
    return (
        lines.withColumn("units", _code_units(F.col("content")))
        .withColumn("last", _last_shingle_start(F.col("units"), width))
        .withColumn(
            "at", F.explode(F.expr(f"sequence(1, last, {2 * _SHINGLES_PER_CHUNK})"))
        )
        .select(*lines.drop("content").columns, *hashes)
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``line_no``, ``line`` and its hash ``item`` for each non-blank line."""
    exploded = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = select_texts_with_id(docs).select("doc_id", exploded)
    return lines.filter(_has_content(F.col("line"))).withColumn(
        "item", F.xxhash64("line")
    )


def _has_content(text: Column) -> Column:
    # Fast path: comparing the first byte almost always avoids evaluating the regex.
    return (text >= "!") | text.rlike(r"\S")


def _compute_lsh_bands(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Compute the LSH band hashes of each distinct line.

    Also returns its ``copies``, ``bytes``, and the ``doc_id`` and ``line_no`` where it first occurs.
    """
    metadata_cols = ["item", "copies", "doc_id", "line_no", "bytes"]
    chunks = (
        lines.groupBy("item")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc_id", "line_no")).alias("first"),
            F.first("line").alias("content"),
        )
        .select(
            "item",
            "copies",
            "first.*",
            "content",
            F.octet_length("content").alias("bytes"),
        )
        .transform(_hash_shingle_chunks, 2 * matching.shingle_chars)
    )

    def min_hash_sql(multiplier: int) -> str:
        products = ", ".join(
            f"hash_{n} * {multiplier}" for n in range(_SHINGLES_PER_CHUNK)
        )
        return f"min(least({products}))"

    def hash_band(band: int) -> Column:
        min_hashes = ", ".join(map(min_hash_sql, matching.multipliers(band)))
        return F.expr(f"xxhash64({band}, {min_hashes}) AS band_{band}")

    # The products must wrap on overflow. Expressions capture the ANSI mode when they are built.
    with using_settings(lines.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        return chunks.groupBy(*metadata_cols).agg(
            *map(hash_band, range(matching.bands))
        )


def _aggregate_by_document(lines: DataFrame) -> DataFrame:
    """Collect each document's ``line_nos`` and the size in ``bytes`` of those lines when joined."""
    grouped = (
        lines.repartition("doc_id").sortWithinPartitions("doc_id").groupBy("doc_id")
    )
    joined_bytes = (F.sum(F.col("bytes") + 1) - 1).alias("bytes")
    # Aggregate the pre-sorted rows in one pass instead of two passes that each re-sort them.
    with using_settings(
        lines.sparkSession, {"spark.sql.execution.replaceHashWithSortAgg": "true"}
    ):
        return kept(
            grouped.agg(F.collect_list("line_no").alias("line_nos"), joined_bytes)
        )


def find_original_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``doc_id`` and the zero-based ``line_nos`` of each match group's first occurrence.

    ``bytes`` is the size of those lines when joined. Documents with no such lines are omitted.
    ``doc_id`` must be unique.
    """
    threshold = exact_threshold(matching.threshold)
    line_key = ["doc_id", "line_no"]
    with ScratchDir(docs.sparkSession, "lines") as scratch:
        distinct_lines = scratch.store(
            _compute_lsh_bands(_explode_lines(docs), matching)
        )
        bands = F.array(*(f"band_{band}" for band in range(matching.bands)))
        banded = distinct_lines.select(
            F.explode(bands).alias("bucket"), "item", "copies", *line_key
        )
        members = filter_shared_buckets(
            banded, distinct_lines.count() * matching.bands, scratch
        )
        candidates = scratch.store_lookup(members.select("item", *line_key).distinct())
        candidate_docs = select_texts_with_id(docs).join(
            candidates, "doc_id", "left_semi"
        )
        candidate_lines = _explode_lines(candidate_docs).join(
            candidates, line_key, "left_semi"
        )
        contents = scratch.store(
            candidate_lines.select("item", F.col("line").alias("content"))
        )
        roots = find_similar_groups(
            members, contents, matching.shingles, threshold, scratch
        )

        groups = with_root(candidates, "item", roots, "group").groupBy("group")
        representatives = groups.agg(F.min_by("item", F.struct(*line_key))).drop(
            "group"
        )
        duplicates = scratch.store_lookup(
            candidates.select("item").subtract(representatives)
        )
        return _aggregate_by_document(
            distinct_lines.join(duplicates, "item", "left_anti")
        )


def _strip_duplicate_lines(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return wrapped rows with the deduplicated text in ``rest`` and a ``removed`` line count."""
    docs = deduplicate_by_key(docs)
    rows = join_doc_results(docs, find_original_lines(docs, matching))
    lines, text = F.col("lines"), F.col("row.text")
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(~_has_content(line), i))
    )
    retained_indices = F.sort_array(
        F.concat(blank_indices, F.coalesce("line_nos", F.array()))
    )
    # Skip splitting texts that contain only first-occurrence lines.
    needs_split = F.col("doc_id").isNotNull() & (
        F.octet_length(text) > F.zeroifnull("bytes")
    )
    rejoined = F.array_join(
        F.transform("staying", lambda line_no: lines[line_no]), "\n"
    )
    return (
        rows.withColumn("lines", F.when(needs_split, F.split(text, "\n")))
        .withColumn("staying", evaluate_once(retained_indices))
        .withColumn(
            "removed",
            F.when(needs_split, F.size(lines) - F.size("staying")).otherwise(0),
        )
        .withColumn("rest", F.when(F.col("removed") > 0, rejoined).otherwise(text))
    )


def remove_similar_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove exact and near-duplicate lines from ``text`` and add a ``removed_lines`` count.

    Keeps the first line of each match group, ordered by ``doc_id`` and line number. Lines are split
    on line feeds. Blank lines, null texts and rows with a null id are unchanged, and rows that
    share an id are deduplicated. Lines shorter than a shingle only match exact duplicates.
    """
    deduped = _strip_duplicate_lines(docs, matching)
    return unwrap_rows(deduped, text=F.col("rest"), removed_lines=F.col("removed"))


def keep_original_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Like ``remove_similar_lines``, but add no column and drop documents that become blank."""
    deduped = _strip_duplicate_lines(docs, matching)
    deduped = deduped.select(
        "row", "removed", evaluate_once(F.col("rest")).alias("rest")
    )
    retained_docs = deduped.filter(
        (F.col("removed") == 0) | _has_content(F.col("rest"))
    )
    return unwrap_rows(retained_docs, text=F.col("rest"))
