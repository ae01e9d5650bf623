"""Tests for spot signature extraction, Jaccard similarity and near-duplicate matching."""

import pytest
import regex
from pyspark.sql import functions as F

from cardsieve.llm.queries import read_corpus_table
from cardsieve.llm.spot_signatures import (
    SpotSignatureConfig,
    fingerprint,
    signature_similarity,
    matching_documents,
    parse_fingerprint,
    signatures,
)
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    find_similarity_components,
    generate_text,
    mutate_text,
    with_clashing_columns,
    words,
)
from tests.support import frame, to_tuples


def compute_expected_signatures(
    text: str | None, config: SpotSignatureConfig = SpotSignatureConfig()
) -> set:
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchors = set(config.anchors)
    content_words = [word for word in tokens if word not in anchors]
    offset = 0
    chains = set()
    for word in tokens:
        offset += word not in anchors
        chain = content_words[
            offset : offset + config.chain_words * config.distance : config.distance
        ]
        if word in anchors and chain:
            chains.add((word, *chain))
    return chains or {
        ("", *tokens[i : i + config.chain_words + 1]) for i in range(len(tokens))
    }


def matches(texts: dict) -> dict:
    roots = find_similarity_components(
        {
            doc_id: set(map(hash, compute_expected_signatures(text)))
            for doc_id, text in texts.items()
        },
        0.75,
    )
    return {doc_id: root for doc_id, root in roots.items() if doc_id != root}


@pytest.mark.parametrize(
    "spots",
    [
        SpotSignatureConfig(),
        SpotSignatureConfig(("a", "the"), chain_words=3, distance=2),
    ],
)
def test_similarity_matches_reference_implementation(spark, documents, spots):
    article = (
        "At a rally to kick off a weeklong campaign for the South Carolina primary"
    )
    pairs = [
        (article, f"Home | News | Sport\n{article.upper()}!"),
        (article, article[:50]),
        *(
            (left, right)
            for left in (None, "", "?!")
            for right in (None, "the", "no anchors here")
        ),
        ("one two three four", "one two three five"),
        ("the " * 50_000 + "end", "the end"),
        *((row["text"], row["text"][:900]) for row in documents[:50]),
    ]
    signature_cols = [signatures(name, spots) for name in ("one", "other")]
    result_df = frame(spark, pairs, "one STRING, other STRING").select(
        F.size(signature_cols[0]), signature_similarity(*signature_cols)
    )
    expected = [
        [compute_expected_signatures(text, spots) for text in pair] for pair in pairs
    ]
    assert to_tuples(result_df) == [
        (len(a), len(a & b) / len(a | b) if a | b else 1) for a, b in expected
    ]
    assert expected[0][0] == expected[0][1]


def test_fingerprints_round_trip_and_length_filter_prunes_pairs(spark):
    texts_df = frame(spark, [(1, generate_text(1, 40)), (2, None)], TEXTS_SCHEMA)
    signatures_df = texts_df.select(signatures("text").alias("own"))
    first_half = F.slice("own", 1, 20)
    checks = [
        parse_fingerprint(fingerprint("own")) == F.col("own"),
        F.length(fingerprint("own")),
    ]
    checks += [
        signature_similarity(F.col("own"), first_half, threshold)
        for threshold in (0.5, 0.6)
    ]
    assert to_tuples(signatures_df.select(*checks)) == [
        (True, 480, 0.5, 0.0),
        (True, 0, 1.0, 1.0),
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir, documents):
    actual = dict(to_tuples(matching_documents(read_corpus_table(spark, sample_dir))))
    assert actual == matches({row["doc_id"]: row["text"] for row in documents})
    assert len(actual) > 50


def test_handles_threshold_boundary_skew_and_edge_case_rows(spark):
    def make_anchored_text(seed: int, count: int) -> str:
        return " ".join(f"the {word} {word}s" for word in words(seed, count))

    texts = {
        1: None,
        2: None,
        3: "",
        4: "",
        5: make_anchored_text(1, 40_000),
        6: make_anchored_text(1, 39_000),
    }
    for size in range(1, 12):
        texts[100 + size], texts[200 + size] = (
            make_anchored_text(100 + size, n * size) for n in (4, 3)
        )
    texts |= {
        n: mutate_text(make_anchored_text(2, 20), n, n % 6) for n in range(300, 420)
    }
    docs_df = frame(
        spark, [*texts.items(), (101, texts[101]), (None, texts[101])], TEXTS_SCHEMA
    )
    actual = to_tuples(matching_documents(with_clashing_columns(docs_df)))
    assert sorted(actual) == sorted(matches(texts).items())
    assert {(6, 5), (201, 101), (211, 111)} <= set(actual)


def test_empty_input_returns_no_rows(spark):
    assert matching_documents(frame(spark, [], TEXTS_SCHEMA)).collect() == []
