"""Document fingerprints from spot signatures (Theobald et al., "SpotSigs", 2008).

Stop words are frequent in prose and rare in menus and advertisements. A *signature* is a stop
word (the anchor) plus the chain of content words that follows it, so a document's signatures
capture its prose and largely ignore boilerplate. Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import ColumnOrName, as_column
from cardsieve.llm.rows import bind_once, select_texts_with_id, deduplicate_by_key
from cardsieve.llm.scratch import ScratchDir, kept
from cardsieve.llm.similarity import (
    exact_threshold,
    filter_shared_buckets,
    jaccard,
    find_similar_groups,
)
from cardsieve.llm.union_find import with_root

# Articles, auxiliaries, prepositions and conjunctions of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    the a an is are was were be been has have had do did can will
    of to in on at by for with from as and that this it
    der die das den dem des ein eine einer ist sind war hat wird
    von zu im mit für auf und als nicht sich
    le la les un une du de au est sont en dans pour par sur avec et que qui pas
    el los las una del al es son por con para y no se su
    """.split())

_HEX_DIGITS = 12


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Anchor words and chain settings for signature extraction.

    A chain has ``chain_words`` content words, starting at the first one after the anchor with a
    stride of ``distance``. Any word not in ``anchors`` is a content word.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    chain_words: int = 2
    distance: int = 1


def signatures(
    text: ColumnOrName, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return the sorted, distinct 48-bit hashes of a text's signatures.

    Words are lowercased runs of letters and digits. Chains are truncated at the end of the text.
    If no anchor has a chain, all word n-grams are used as a fallback, so the result is empty only
    for null text or text without words.
    """
    lowered = F.lower(F.coalesce(as_column(text), F.lit("")))

    def hash_chains(words: Column, content_positions: Column) -> Column:
        def hash_preceding_anchors(pos: Column, i: Column) -> Column:
            start = F.coalesce(F.get(content_positions, i - 1) + 1, F.lit(0))
            steps = range(0, spots.chain_words * spots.distance, spots.distance)
            chain = [F.get(words, F.get(content_positions, i + step)) for step in steps]
            anchors = F.slice(words, start + 1, pos - start)
            return F.when(
                pos > start, F.transform(anchors, lambda word: F.xxhash64(word, *chain))
            )

        return F.flatten(
            F.array_compact(F.transform(content_positions, hash_preceding_anchors))
        )

    def hash_signatures(words: Column) -> Column:
        positions = F.transform(
            words, lambda word, pos: F.when(~word.isin(*spots.anchors), pos)
        )
        chain_hashes = bind_once(
            F.array_compact(positions), lambda indices: hash_chains(words, indices)
        )
        ngram_size = spots.chain_words + 1
        ngram_hashes = F.transform(
            words, lambda _, pos: F.xxhash64(F.slice(words, pos + 1, ngram_size))
        )
        return bind_once(
            chain_hashes,
            lambda hashes: F.when(F.size(hashes) > 0, hashes).otherwise(ngram_hashes),
        )

    full_hashes = bind_once(
        F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0), hash_signatures
    )
    truncated = F.transform(
        full_hashes, lambda h: F.shiftrightunsigned(h, 64 - 4 * _HEX_DIGITS)
    )
    return F.sort_array(F.array_distinct(truncated))


def fingerprint(signature_set: ColumnOrName) -> Column:
    """Serialize ``signatures`` to a hex string for storage. Equal sets give equal strings."""
    hex_values = F.transform(
        signature_set, lambda sig: F.lpad(F.hex(sig), _HEX_DIGITS, "0")
    )
    return F.array_join(hex_values, "")


def parse_fingerprint(serialized: ColumnOrName) -> Column:
    """Parse a ``fingerprint`` string back into an array of signatures."""
    hex_values = F.regexp_extract_all(serialized, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_values, lambda value: F.conv(value, 16, 10).cast("long"))


def signature_similarity(
    left: Column, right: Column, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Short-circuits to 0 if the set sizes alone show that it is below ``min_similarity``.
    """
    min_size, max_size = (
        func(F.size(left), F.size(right)) for func in (F.least, F.greatest)
    )
    return F.when(F.try_divide(min_size, max_size) < min_similarity, 0.0).otherwise(
        jaccard(left, right)
    )


def _length_partitions(size: Column, threshold: Fraction) -> Column:
    """Return the length partitions from that of the shortest possible match to the set's own.

    Any two sets that meet the threshold therefore share the partition of the shorter one.
    """
    width = max(-2 * math.log(threshold), 0.1)
    return F.sequence(
        *(F.floor(F.log(n) / width) for n in (_min_overlap(size, threshold), size))
    )


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of signatures a set of this size must share with a match."""
    return F.ceil(size.cast("long") * threshold.numerator / threshold.denominator)


def _assign_buckets(
    sets: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Assign sets to buckets so that every matching pair shares at least one bucket.

    Uses prefix filtering: matches share one of their rarest signatures. Each is represented by the
    smallest item that has it, so near-duplicates are paired once instead of once per signature.
    """
    postings = sets.select("item", F.explode("content").alias("signature"))
    shared = scratch.store_lookup(
        postings.groupBy("signature")
        .agg(F.count("*").alias("sets"), F.min("item").alias("home"))
        .filter("sets > 1")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("sets", "signature", "home")))
    ordered = (
        postings.join(shared, "signature")
        .groupBy("item")
        .agg(by_frequency.alias("shared"))
    )
    overlap_slack = F.size("shared") - _min_overlap(F.col("size"), threshold)
    prefix_keys = F.array_distinct(
        F.slice("shared.home", 1, (overlap_slack + 1).cast("int"))
    )
    return scratch.store(
        ordered.join(sets.select("item", "copies", "size"), "item")
        .filter(overlap_slack >= 0)
        .select("item", "copies", "size", F.explode(prefix_keys).alias("home"))
        .withColumn("lengths", F.explode(_length_partitions(F.col("size"), threshold)))
        .select(F.xxhash64("home", "lengths").alias("bucket"), "item", "copies")
    )


def matching_documents(
    docs: DataFrame,
    threshold: float = 0.75,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Return ``doc_id`` and ``match_id`` for each document transitively matched to a smaller id.

    Documents match if their signature similarity is at least ``threshold`` (inclusive).
    ``match_id`` is the smallest id in the connected component. There are no false negatives:
    length partitioning and prefix filtering only prune pairs that cannot match.
    Texts without words and rows without an id never match. Rows are deduplicated by id.
    """
    min_similarity = exact_threshold(threshold)
    doc_signatures = (
        select_texts_with_id(deduplicate_by_key(docs))
        .select(
            F.col("doc_id").alias("item"), signatures("text", spots).alias("content")
        )
        .withColumns({"size": F.size("content"), "digest": F.xxhash64("content")})
    )
    with ScratchDir(docs.sparkSession, "signatures") as scratch:
        doc_signatures = scratch.store(doc_signatures).filter("size > 0")
        exact_groups = scratch.store(
            doc_signatures.groupBy("digest", "size").agg(
                F.min("item").alias("first"), F.count("*").alias("copies")
            )
        )
        representatives = scratch.store_lookup(
            exact_groups.select(F.col("first").alias("item"), "copies")
        )
        distinct_sets = doc_signatures.join(representatives, "item")
        bucketed = _assign_buckets(distinct_sets, min_similarity, scratch)
        members = filter_shared_buckets(bucketed, bucketed.count(), scratch)
        candidates = doc_signatures.join(members, "item", "left_semi")
        contents = scratch.store(candidates.select("item", "content"))
        roots = find_similar_groups(
            members, contents, lambda content: content, min_similarity, scratch
        )

        grouped_docs = doc_signatures.select("item", "digest", "size").join(
            exact_groups, ["digest", "size"]
        )
        matched = with_root(grouped_docs, "first", roots, "match_id").filter(
            "item != match_id"
        )
        return kept(matched.select(F.col("item").alias("doc_id"), "match_id"))
