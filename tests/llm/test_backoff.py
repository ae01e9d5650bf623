"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from cardsieve.llm import ngram_tables
from cardsieve.llm.backoff import score_leave_one_out, score_documents, train_model
from cardsieve.llm.queries import backoff_scores
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame


def marked(text: str | None) -> tuple:
    return (None, *(text or "").encode().lower().split())


def count_ngrams(text: str | None, order: int) -> Counter:
    tokens = marked(text)
    lengths = range(1, order + 1)
    return Counter(
        tokens[start : start + n]
        for n in lengths
        for start in range(len(tokens) - n + 1)
    )


def compute_leave_one_out_scores(
    texts: dict[int, str | None], order: int = 3
) -> list[tuple]:
    corpus_counts = Counter()
    corpus_length = sum(len(marked(text)) - 1 for text in texts.values())
    rows = []
    for text in texts.values():
        corpus_counts.update(count_ngrams(text, order))
    for doc_id, text in texts.items():
        doc_counts, tokens = count_ngrams(text, order), marked(text)
        doc_length = len(tokens) - 1

        def score_ngram(ngram: tuple) -> float:
            count = corpus_counts[ngram] - doc_counts[ngram]
            if len(ngram) == 1:
                return (count or 0.4) / max(corpus_length - doc_length, 1)
            return (
                count / (corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]])
                if count
                else 0.4 * score_ngram(ngram[1:])
            )

        ngrams = [
            tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        log_score = float(sum(math.log10(score_ngram(ngram)) for ngram in ngrams))
        oov_count = sum(
            corpus_counts[(token,)] == doc_counts[(token,)] for token in tokens[1:]
        )
        rows.append(
            (
                doc_id,
                doc_length,
                oov_count,
                log_score,
                10 ** (-log_score / doc_length) if doc_length else None,
            )
        )
    return rows


def test_matches_hand_computed_scores(spark):
    model = train_model(create_texts_df(spark, {1: "a b c", 2: "A b d", 3: "c d"}))
    scores = score_documents(create_texts_df(spark, {9: "a b c d a x"}), model)
    token_scores = [2 / 3, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.4**2 * 2 / 8, 0.4**3 / 8]
    log_score = math.log10(math.prod(token_scores))
    assert_same_rows(scores, [(9, 6, 1, log_score, 10 ** (-log_score / 6))])


def test_sample_corpus_matches_reference(spark, monkeypatch, sample_dir, documents):
    monkeypatch.setattr(ngram_tables, "WAVE_NGRAMS_PER_CORE", 1)
    expected = compute_leave_one_out_scores(
        {row["doc_id"]: row["text"] for row in documents}
    )
    assert_same_rows(backoff_scores(spark, sample_dir), expected)


@pytest.mark.parametrize("order", [1, 5])
def test_edge_case_rows_match_reference(spark, order):
    texts = {
        1: None,
        2: "",
        3: " ",
        4: "a",
        5: "a a a a",
        6: generate_text(1, 30_000),
        7: generate_text(1, 40),
    }
    docs = frame(spark, [*texts.items(), (5, texts[5]), (None, "a a")], TEXTS_SCHEMA)
    scores = score_leave_one_out(with_clashing_columns(docs), order)
    assert_same_rows(scores, compute_leave_one_out_scores(texts, order))


@pytest.mark.parametrize("texts", [{}, {1: "all alone"}])
def test_handles_empty_or_single_document_corpus(spark, texts):
    assert_same_rows(
        score_leave_one_out(create_texts_df(spark, texts)),
        compute_leave_one_out_scores(texts),
    )
