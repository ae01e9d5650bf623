"""Tests that line deduplication keeps only the first line in each group of near-duplicates."""

from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq

from cardsieve.llm import similarity
from cardsieve.llm.line_dedup import (
    LineMatchConfig,
    keep_original_lines,
    remove_similar_lines,
)
from cardsieve.llm.queries import without_similar_lines
from cardsieve.llm.scratch import ScratchDir
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    assert_clashing_columns_survive,
    find_similarity_components,
    generate_text,
    create_texts_df,
    mutate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, records, to_tuples


def shingles(line: str) -> set[str]:
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def compute_expected_deduplicated_texts(texts: dict[int, str]) -> dict[int, str]:
    lines = {
        (doc_id, n): line
        for doc_id in texts
        for n, line in enumerate(texts[doc_id].split("\n"))
    }
    roots = find_similarity_components(
        {key: shingles(line) for key, line in lines.items() if line.strip()}, 0.8
    )
    retained_keys = [key for key in lines if roots.get(key, key) == key]
    return {
        doc_id: "\n".join(lines[key] for key in retained_keys if key[0] == doc_id)
        for doc_id in texts
    }


def test_sample_corpus_matches_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    texts = dict(to_tuples(table, "doc_id", "text"))
    result_df = without_similar_lines(spark, str(data_root / "sf0.001"))
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in compute_expected_deduplicated_texts(texts).items()
    ]
    assert_same_rows(result_df.select("doc_id", "text", "n_chars"), expected)


def test_lsh_has_high_recall_at_threshold_and_no_matches_below(spark):
    def make_line_pair(seed: int, prefix_length: int) -> str:
        line = generate_text(seed, 30)[:107]
        return f"{line}\n{line[:prefix_length]}"

    texts = {n: make_line_pair(n, 87 if n < 300 else 86) for n in range(600)}
    result_df = remove_similar_lines(create_texts_df(spark, texts))
    matched_ids = [
        doc_id
        for doc_id, removed in to_tuples(result_df, "doc_id", "removed_lines")
        if removed
    ]
    assert len(matched_ids) >= 290
    assert max(matched_ids) < 300


def test_lsh_meets_theoretical_recall_on_short_lines(spark):
    # (line length, prefix length) pairs with a Jaccard similarity of at least 0.8.
    lengths = [
        (12, 11),
        (17, 15),
        (22, 19),
        (27, 23),
        (37, 31),
        (40, 34),
        (17, 16),
        (37, 34),
    ]
    pairs_per_case, texts = 1_000, {}
    for n in range(pairs_per_case * len(lengths)):
        texts[n] = "\n".join(
            generate_text(n, 12)[:length] for length in lengths[n // pairs_per_case]
        )
    result = to_tuples(
        remove_similar_lines(create_texts_df(spark, texts)), "doc_id", "removed_lines"
    )
    misses = Counter(
        lengths[doc_id // pairs_per_case] for doc_id, removed in result if not removed
    )
    for line_length, prefix_length in lengths:
        expected_misses = (
            pairs_per_case * (1 - ((prefix_length - 7) / (line_length - 7)) ** 4) ** 8
        )
        assert (
            misses[line_length, prefix_length]
            <= expected_misses + 4 * expected_misses**0.5 + 1
        ), misses


def test_skewed_bucket_loses_no_matches(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_ITEMS", 16)
    lines = {n: mutate_text(generate_text(n % 3, 40), n, n % 5) for n in range(150)}
    members_schema = "bucket BIGINT, item BIGINT, copies BIGINT"
    members_df = frame(spark, [(7, n, 1) for n in lines], members_schema)
    contents_df = frame(spark, lines.items(), "item BIGINT, content STRING")
    to_shingles = LineMatchConfig().shingles
    with ScratchDir(spark, "test") as scratch:
        roots_df = similarity.find_similar_groups(
            members_df, contents_df, to_shingles, Fraction(4, 5), scratch
        )
        expected = find_similarity_components(
            {n: shingles(line) for n, line in lines.items()}, 0.8
        )
        assert dict(to_tuples(roots_df)) == {
            n: root for n, root in expected.items() if n != root
        }


def test_finds_shared_buckets_within_and_across_partitions_with_skew(spark):
    buckets = [*range(-200, 200), -200, 0, 199, 199, *[7] * 3_000]
    members_df = frame(
        spark, list(enumerate(buckets)), "item BIGINT, bucket BIGINT"
    ).repartition(4)
    with ScratchDir(spark, "test") as scratch:
        shared_df = similarity.filter_shared_buckets(members_df, len(buckets), scratch)
        expected = [row for row in enumerate(buckets) if row[1] in (-200, 0, 7, 199)]
        assert_same_rows(shared_df.select("item", "bucket"), expected)


def test_handles_edge_case_rows(spark):
    line = generate_text(1, 20)
    long_line = generate_text(2, 40_000)
    unchanged = [
        (1, None),
        (2, ""),
        (3, " \n \n"),
        (None, line),
        (4, f"{line}\nab\n😀"),
        (8, long_line),
    ]
    changed = [
        (5, f"\n{line}!\n\nab\nabc\nabc\n😀"),
        (6, f"{line}\n\nab"),
        (9, f"{long_line} end\nx"),
    ]
    docs_df = with_clashing_columns(
        frame(spark, [*unchanged, *changed, changed[0]], TEXTS_SCHEMA)
    )
    result = records(keep_original_lines(docs_df))
    assert_clashing_columns_survive(result)
    expected = [*unchanged, (5, "\n\nabc"), (9, "x")]
    assert_same_rows([(row["doc_id"], row["text"]) for row in result], expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(frame(spark, [], TEXTS_SCHEMA)).collect() == []
