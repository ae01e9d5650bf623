"""Tests that the prefix-tree Jaccard join finds the same clusters as a brute-force pairwise comparison."""

import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import jaccard_join, ngram_tables
from cardsieve.llm.arrays import lengths_to_offsets
from cardsieve.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from cardsieve.llm.prefix_tree import cluster_similar_sets
from cardsieve.llm.queries import shingle_components
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    assert_clashing_columns_survive,
    find_similarity_components,
    generate_text,
    create_texts_df,
    mutate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, records


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_expected_clusters(texts: dict[int, str | None]) -> list[tuple]:
    sets = {doc_id: set(map(hash, shingles(text))) for doc_id, text in texts.items()}
    return [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in find_similarity_components(sets, 0.75).items()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from(["0.5", "0.75", "1"]),
)
def test_prefix_tree_matches_brute_force(sets, threshold):
    sizes = np.array([len(token_set) for token_set in sets])
    indices = np.arange(len(sets))
    tokens = np.array(
        [token for token_set in sets for token in sorted(token_set)], np.uint64
    )
    labels = cluster_similar_sets(
        tokens, lengths_to_offsets(sizes), sizes, indices, indices, Fraction(threshold)
    )
    assert labels.tolist() == list(
        find_similarity_components(dict(enumerate(sets)), float(threshold)).values()
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir, documents):
    expected = compute_expected_clusters(
        {row["doc_id"]: row["text"] for row in documents}
    )
    assert sum(doc_id != root for doc_id, _, root in expected) > 50
    assert_same_rows(shingle_components(spark, sample_dir), expected)


def test_handles_threshold_boundary_and_edge_case_texts(spark):
    texts = {
        1: generate_text(1, 16),
        2: generate_text(1, 13),  # Shares 9 of 12 shingles: exactly at the threshold.
        3: generate_text(2, 17),
        4: generate_text(2, 13),  # Shares 9 of 13 shingles: below the threshold.
        5: "Two\tWORDS\x0b",
        6: " two words",
        7: "two words",
        8: "É",
        9: "é",
        **{10: None, 11: "", 12: " \n", 13: " \n"},
        14: "again " * 50,
        15: "again " * 5,
        -(2**63): generate_text(3, 200_000),
        2**63 - 1: generate_text(3, 190_000),
    }
    expected = compute_expected_clusters(texts)
    assert {doc_id: root for doc_id, _, root in expected if doc_id != root}.keys() == {
        2,
        6,
        15,
        2**63 - 1,
    }
    assert_same_rows(
        find_near_duplicate_groups(create_texts_df(spark, texts)), expected
    )


def test_skewed_input_is_split_without_losing_matches(spark, monkeypatch):
    base_text = generate_text(1, 60)
    shared_prefix = generate_text(2, 40)
    texts = {n: mutate_text(base_text, n, n % 4) for n in range(240)}
    texts |= {
        n: f"{shared_prefix} {generate_text(n, 2 + n % 12)}" for n in range(240, 300)
    }
    max_cell_sizes = []
    original_join = jaccard_join._join_cells

    def spy_join_cells(cells_df, threshold):
        sizes_df = cells_df.groupBy("home", "row", "column").count()
        max_cell_sizes.append(sizes_df.groupBy().max("count").first()[0])
        return original_join(cells_df, threshold)

    monkeypatch.setattr(jaccard_join, "_join_cells", spy_join_cells)
    monkeypatch.setattr(ngram_tables, "WAVE_NGRAMS_PER_CORE", 1)
    groups_df = find_near_duplicate_groups(create_texts_df(spark, texts), block_sets=8)
    assert_same_rows(groups_df, compute_expected_clusters(texts))
    assert len(max_cell_sizes) == 2
    assert max(max_cell_sizes) < 45


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 40)
    rows = [
        (3, text),
        (3, text),
        (5, f"{text} more"),
        (None, text),
        (6, None),
        (7, None),
    ]
    result = records(
        drop_near_duplicates(with_clashing_columns(frame(spark, rows, TEXTS_SCHEMA)))
    )
    assert_clashing_columns_survive(result)
    assert_same_rows([(row["doc_id"],) for row in result], [(3,), (None,), (6,), (7,)])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(frame(spark, [], TEXTS_SCHEMA)).collect() == []


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(frame(spark, [], TEXTS_SCHEMA), threshold=0)
