"""Exact Jaccard similarity between items that share a bucket, using only DataFrame functions.

An all-pairs comparison is quadratic in buckets with many near-duplicates. Each item is therefore
first compared only with its bucket's *pivot*, which connects most of them. Only pairs from
different groups remain, and a bitmap filter prunes nearly all of those without reading their sets.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import evaluate_once
from cardsieve.llm.rows import shuffle_partitions
from cardsieve.llm.scratch import ScratchDir
from cardsieve.llm.union_find import find_roots, with_root

BLOCK_ITEMS = 256

_BITMAP_WORDS = 32
_MARK = -(2**63)
_SHARD_BUCKETS = 500_000


def exact_threshold(similarity: float) -> Fraction:
    """Convert a threshold to an exact fraction, so that ties are decided by integer arithmetic."""
    if not 0 < similarity <= 1:
        raise ValueError("a similarity threshold must be above 0 and at most 1")
    return Fraction(similarity).limit_denominator(10**6)


def jaccard(one: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two arrays treated as sets, or 1 if both are empty."""
    overlap = F.size(F.array_intersect(one, other))
    union_size = F.size(F.array_union(one, other))
    return F.coalesce(F.try_divide(overlap, union_size), F.lit(1.0))


def _equals_previous(bucket: Column, pos: Column, lag: int) -> Column:
    return bucket.eqNullSafe(F.get("buckets", pos - lag))


def _sort_buckets(buckets: Column) -> Column:
    return evaluate_once(F.sort_array(buckets)).alias("buckets")


def filter_shared_buckets(
    members: DataFrame, n_rows: int, scratch: ScratchDir
) -> DataFrame:
    """Keep the rows that share their ``bucket`` with another. ``n_rows`` is the input row count.

    Nearly all buckets are singletons, so a grouped count would shuffle one row per bucket. Bucket
    ids are shuffled in arrays instead, each at most twice as long as its number of distinct ids.
    """
    n_shards = max(n_rows // _SHARD_BUCKETS, shuffle_partitions(members))
    partition_id = F.spark_partition_id()
    shard = F.pmod("bucket", F.lit(n_shards))
    at_most_twice = F.filter(
        "buckets", lambda bucket, pos: ~_equals_previous(bucket, pos, 2)
    )
    # Higher-order functions are interpreted, so only filter arrays with many duplicates.
    has_many_duplicates = F.size("buckets") > 2 * F.size(F.array_distinct("buckets"))
    compacted = F.when(has_many_duplicates, at_most_twice).otherwise(F.col("buckets"))
    bucket, pos = F.col("bucket"), F.col("at")
    is_second_occurrence = _equals_previous(bucket, pos, 1) & ~_equals_previous(
        bucket, pos, 2
    )
    shared_buckets = (
        members.withColumns({"task": partition_id, "shard": shard})
        .groupBy("task", "shard")
        .agg(_sort_buckets(F.collect_list("bucket")))
        .select("shard", evaluate_once(compacted).alias("buckets"))
        .groupBy("shard")
        .agg(_sort_buckets(F.flatten(F.collect_list("buckets"))))
        .select("buckets", F.posexplode("buckets").alias("at", "bucket"))
        .filter(is_second_occurrence)
        .select("bucket")
    )
    return scratch.store(
        members.join(scratch.store_lookup(shared_buckets), "bucket", "left_semi")
    )


def _verify_pairs(
    pairs: DataFrame,
    contents: DataFrame,
    to_set: Callable[[Column], Column],
    threshold: Fraction,
) -> DataFrame:
    sides = ["one", "other"]
    for side in sides:
        pairs = pairs.join(contents.toDF(side, f"{side}_content"), side)
    set_cols = (to_set(F.col(f"{side}_content")).alias(f"{side}_set") for side in sides)
    # A sentinel between the sets lets one pass give both their union and the first set's size.
    marked_union = F.array_distinct(
        F.concat("one_set", F.array(F.lit(_MARK)), "other_set")
    )
    union_size = F.size("marked").cast("long") - 1
    other_only_size = union_size - (F.array_position("marked", _MARK) - 1)

    def meets_threshold(other: Column) -> Column:
        overlap = F.size(other) - other_only_size
        return overlap * threshold.denominator >= union_size * threshold.numerator

    # Array length is an upper bound on set size, so most non-matches skip the distinct count.
    is_match = meets_threshold(F.col("other_set")) & meets_threshold(
        F.array_distinct("other_set")
    )
    return (
        pairs.select(*sides, *set_cols)
        .withColumn("marked", evaluate_once(marked_union))
        .filter(is_match)
        .select(*sides)
    )


def _distinct_pairs(df: DataFrame, one: str, other: str) -> DataFrame:
    ordered_cols = F.least(one, other).alias("one"), F.greatest(one, other).alias(
        "other"
    )
    return df.select(*ordered_cols).distinct()


def _build_bitmaps(
    contents: DataFrame, to_set: Callable[[Column], Column]
) -> DataFrame:
    """Compute each item's set ``size`` and the words of a bitmap where each element flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
    difference of their sets (Sandes et al., "Bitmap Filter", 2020).
    """
    sets = contents.repartition("item").select(
        "item", to_set(F.col("content")).alias("elements")
    )
    bits = sets.select(
        "item", F.explode(F.array_distinct("elements")).alias("element")
    ).selectExpr(
        "item",
        f"shiftright(element, 6) & {_BITMAP_WORDS - 1} AS word",
        "shiftleft(1L, int(element & 63)) AS bit",
    )
    bits_by_word = bits.groupBy("item", "word").agg(
        F.count("*").alias("n"), F.bit_xor("bit").alias("bits")
    )
    words = (
        F.expr(f"bit_or(if(word = {i}, bits, 0L)) AS word_{i}")
        for i in range(_BITMAP_WORDS)
    )
    return bits_by_word.groupBy("item").agg(F.sum("n").alias("size"), *words)


def _unresolved_members(
    non_pivots: DataFrame, roots: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the non-pivot members of multi-group buckets, with each bucket's ``largest`` group."""
    grouped = scratch.store(with_root(non_pivots, "item", roots, "group"))
    unresolved_buckets = scratch.store_lookup(
        grouped.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("group", "count").alias("largest"),
            F.ceil(F.sum("count") / BLOCK_ITEMS).alias("blocks"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
        .drop("groups")
    )
    return scratch.store(grouped.join(unresolved_buckets, "bucket"))


def _candidate_pairs(unresolved: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the cross-group pairs in each bucket that pass the size and bitmap filters."""
    all_members = unresolved.withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
    minority_members = unresolved.filter("group != largest").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    hamming_sql = " + ".join(
        f"bit_count(a.word_{i} ^ b.word_{i})" for i in range(_BITMAP_WORDS)
    )
    min_diff = F.greatest(F.expr(hamming_sql), F.abs(F.col("a.size") - F.col("b.size")))
    max_ratio = (1 - threshold) / (1 + threshold)
    candidates = (
        minority_members.alias("a")
        .join(all_members.alias("b"), ["bucket", "block"])
        .filter("b.group = b.largest OR a.group < b.group")
        .filter(
            min_diff * max_ratio.denominator
            <= F.expr("a.size + b.size") * max_ratio.numerator
        )
    )
    return _distinct_pairs(candidates, "a.item", "b.item")


def find_similar_groups(
    members: DataFrame,
    contents: DataFrame,
    to_set: Callable[[Column], Column],
    threshold: Fraction,
    scratch: ScratchDir,
) -> DataFrame:
    """Cluster items that share a bucket and have a Jaccard similarity of at least ``threshold``.

    ``members`` has the BIGINT columns ``bucket``, ``item`` and ``copies``; the item with the most
    copies is the pivot. ``contents`` has ``item`` and ``content``, which ``to_set`` converts to an
    array of hashes. Returns the connected components in the format of ``find_roots``.
    """
    # A single numeric ordering key allows hash aggregation. The item hash only breaks ties.
    pivot = F.max_by("item", F.col("copies") + F.xxhash64("item") / 2.0**65).alias(
        "pivot"
    )
    pivots = scratch.store(
        members.groupBy("bucket").agg(pivot, F.count("*").alias("items"))
    )
    non_pivots = members.join(pivots, "bucket").filter("item != pivot")
    pivot_pairs = scratch.store(_distinct_pairs(non_pivots, "item", "pivot"))
    roots = find_roots(_verify_pairs(pivot_pairs, contents, to_set, threshold), scratch)

    unresolved = _unresolved_members(
        non_pivots.filter("items > 2").select("bucket", "item"), roots, scratch
    )
    if unresolved.isEmpty():
        return roots
    contents = scratch.store(contents.join(unresolved, "item", "left_semi"))
    # Null checks would make the generated bitmap comparison too large for the JVM to compile.
    bitmaps = unresolved.join(
        scratch.store(_build_bitmaps(contents, to_set)).fillna(0), "item"
    )
    new_pairs = _candidate_pairs(bitmaps, threshold).join(
        pivot_pairs, ["one", "other"], "left_anti"
    )
    new_edges = _verify_pairs(scratch.store(new_pairs), contents, to_set, threshold)
    return find_roots(roots.union(new_edges), scratch)
