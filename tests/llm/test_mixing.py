"""Tests that raking meets all marginal targets simultaneously and that sampling follows the fitted rates."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsieve.llm.mixing import (
    MixTarget,
    calibrate_sampling_rates,
    mix_to_targets,
    sample_mix,
    vocabulary_topic,
)
from cardsieve.llm.queries import balanced_mix
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TEXTS_SCHEMA,
    assert_clashing_columns_survive,
    generate_text,
    with_clashing_columns,
)
from tests.support import frame, ids, records, to_tuples

SOURCES = ("web", "books", None)
LANGUAGES = ("en", "de")
TOPICS = ("0", "1")
TARGET_SHARES = ([0.4, 0.4, 0.2], [0.5, 0.5], [0.3, 0.7])
LEVELS = {"source": SOURCES, "lang": LANGUAGES, "topic": TOPICS}
TARGETS = [
    MixTarget(name, dict(zip(LEVELS[name], shares)))
    for name, shares in zip(LEVELS, TARGET_SHARES)
]
# Document counts by source, language and topic. One stratum holds over a third of the documents.
STRATUM_SIZES = 200 * np.array([[[30, 9], [6, 5]], [[4, 6], [3, 7]], [[2, 3], [4, 2]]])


@pytest.fixture(scope="module")
def corpus(spark):
    strata = [
        (SOURCES[source], LANGUAGES[lang], topic)
        for (source, lang, topic), size in np.ndenumerate(STRATUM_SIZES)
        for _ in range(size)
    ]
    rows = [(n, "one two three", *stratum) for n, stratum in enumerate(strata)]
    return frame(spark, rows, f"{TEXTS_SCHEMA}, source STRING, lang STRING, topic INT")


def test_rates_and_sample_counts_match_reference_raking(corpus):
    fitted = STRATUM_SIZES / STRATUM_SIZES.sum()
    for _ in range(200):
        for axis, shares in enumerate(TARGET_SHARES):
            other_axes = tuple({0, 1, 2} - {axis})
            fitted = fitted * np.expand_dims(
                shares / fitted.sum(other_axes), other_axes
            )
    rates_df = calibrate_sampling_rates(
        corpus, TARGETS, 1.0, max_rate=10, tolerance=1e-4
    )
    actual_rates = {
        tuple(levels): rate for levels, rate in to_tuples(rates_df, "levels", "rate")
    }
    sample_counts = Counter(
        to_tuples(sample_mix(corpus, TARGETS, rates_df), "source", "lang", "topic")
    )
    assert max(actual_rates.values()) > 2
    for (source, lang, topic), size in np.ndenumerate(STRATUM_SIZES):
        source_lang = SOURCES[source], LANGUAGES[lang]
        expected = fitted[source, lang, topic] * STRATUM_SIZES.sum()
        assert actual_rates[(*source_lang, TOPICS[topic])] == pytest.approx(
            expected / size, rel=1e-3
        )
        assert sample_counts[(*source_lang, topic)] == pytest.approx(
            expected, abs=2 * size**0.5
        )


def test_capped_rates_still_meet_targets(corpus):
    strata = records(calibrate_sampling_rates(corpus, TARGETS, 0.45, tolerance=0.005))
    assert max(stratum["rate"] for stratum in strata) == 1
    for axis, target in enumerate(TARGETS):
        for level, share in target.weights.items():
            tokens = sum(
                s["rate"] * s["tokens"] for s in strata if s["levels"][axis] == level
            )
            assert tokens == pytest.approx(
                0.45 * share * 3 * STRATUM_SIZES.sum(), rel=0.01
            )


def test_infeasible_targets_warn_and_unlisted_levels_are_excluded(corpus):
    targets = [MixTarget("source", {"books": 1, "absent": 5})]
    with pytest.warns(UserWarning, match="not all met"):
        rates_df = calibrate_sampling_rates(corpus, targets, 0.9)
    assert Counter(to_tuples(sample_mix(corpus, targets, rates_df), "source")) == {
        ("books",): 4_000
    }


def test_sampling_depends_on_seed_but_not_on_partitioning(corpus):
    targets = [MixTarget("source", exponent=0)]
    rates_df = calibrate_sampling_rates(corpus, targets, 0.3)
    baseline_ids = ids(sample_mix(corpus, targets, rates_df), "doc_id")
    assert baseline_ids == ids(
        sample_mix(corpus.repartition(5), targets, rates_df), "doc_id"
    )
    assert baseline_ids != ids(sample_mix(corpus, targets, rates_df, seed=1), "doc_id")


def test_sample_corpus_is_halved_and_rebalanced(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed_df = balanced_mix(spark, data_dir)
    assert mixed_df.columns == input_df.columns
    input_chars, mixed_chars = (
        dict(to_tuples(df.groupBy("lang").sum("n_chars")))
        for df in (input_df, mixed_df)
    )
    assert sum(mixed_chars.values()) / sum(input_chars.values()) == pytest.approx(
        0.5, abs=0.04
    )
    assert (
        mixed_chars["en"] / input_chars["en"]
        < 0.48
        < 0.6
        < mixed_chars["es"] / input_chars["es"]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "en", "empty", 0),
        (2, " ", "en", "empty", 1),
        (None, "a", None, None, None),
    ]
    rows += [(3, generate_text(1, 200_000), "en", "web", 0)] * 2
    docs_df = with_clashing_columns(frame(spark, rows, DOCUMENTS_SCHEMA))
    targets = [
        MixTarget("source"),
        MixTarget("lang"),
        MixTarget(vocabulary_topic("text")),
    ]
    result = records(mix_to_targets(docs_df, targets, 1.0))
    assert_clashing_columns_survive(result)
    assert Counter(row["doc_id"] for row in result) == {None: 1, 3: 2}


def test_topic_is_determined_by_frequent_terms(spark):
    texts = [
        "Astronomy and astronomy or gardening",
        "astronomy",
        "a few short words",
        None,
    ]
    topics_df = frame(spark, enumerate(texts), TEXTS_SCHEMA).select(
        vocabulary_topic(F.col("text"))
    )
    (dominant_term_topic,), (single_term_topic,), *no_topic_rows = to_tuples(topics_df)
    assert dominant_term_topic == single_term_topic is not None
    assert no_topic_rows == [(None,), (None,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_to_targets(frame(spark, [], DOCUMENTS_SCHEMA), TARGETS[:2], 0.5).collect()
        == []
    )
