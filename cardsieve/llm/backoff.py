"""N-gram language model scoring with Stupid Backoff (Brants et al., 2007).

A word's score is the relative frequency of the longest observed n-gram ending in it, multiplied by
``backoff`` for each context word dropped. An out-of-vocabulary word scores one backoff step below a
word seen once. The model consists only of count tables, so it has no size limit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.arrays import (
    lengths_to_offsets,
    parent_row_indices,
    positions_in_row,
)
from cardsieve.llm.ngram_tables import (
    Corpus,
    NgramCounts,
    CountTable,
    Ngrams,
    WordBatch,
    count_ngrams,
    extend_ngram_hashes,
    hash_words,
    join_counts,
)
from cardsieve.llm.rows import deduplicate_by_key
from cardsieve.llm.scratch import ScratchDir

ORDER = 3
BACKOFF = 0.4

_START_OF_TEXT = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BackoffModel:
    """Counts of all n-grams up to ``order`` in a corpus of ``n_words`` words."""

    counts: CountTable
    order: int
    n_words: int


def _extract_ngrams(order: int, words: WordBatch) -> Ngrams:
    """Prepend a start token to each document and return all unigrams, then bigrams, and so on."""
    tokens = np.insert(
        words.hashes, lengths_to_offsets(words.lengths)[:-1], _START_OF_TEXT
    )
    doc_idx = parent_row_indices(words.lengths + 1)
    levels, grams = [(tokens, doc_idx)], tokens
    for context_len in range(1, order):
        grams = extend_ngram_hashes(grams[:-1], tokens[context_len:])
        is_same_doc = doc_idx[context_len:] == doc_idx[:-context_len]
        levels.append((grams[is_same_doc], doc_idx[context_len:][is_same_doc]))
    return Ngrams(*map(np.concatenate, zip(*levels)))


def _train(
    corpus: Corpus, order: int, min_count: int, scratch: ScratchDir
) -> BackoffModel:
    counts = count_ngrams(
        corpus, partial(_extract_ngrams, order), order, scratch, min_count
    )
    return BackoffModel(counts, order, corpus.n_words)


def _score(
    corpus: Corpus, model: BackoffModel, backoff: float, leave_out: bool
) -> DataFrame:
    order, n_model_words = model.order, model.n_words

    def score_batch(
        words: WordBatch, _ngrams: Ngrams, counted: NgramCounts
    ) -> pa.Table:
        model_counts = (
            counted.in_table - counted.in_document if leave_out else counted.in_table
        )
        doc_idx = parent_row_indices(words.lengths + 1)
        positions = positions_in_row(words.lengths + 1)
        corpus_sizes = np.maximum(n_model_words - words.lengths * leave_out, 1)
        counts, model_counts = np.split(model_counts, [len(positions)])
        scores = np.where(counts > 0, counts, backoff) / corpus_sizes[doc_idx]
        is_unseen = (counts <= 0) & (positions > 0)
        for context_len in range(1, order):
            end_idx = np.flatnonzero(positions >= context_len)
            ngram_counts, model_counts = np.split(model_counts, [len(end_idx)])
            frequency = ngram_counts / np.maximum(counts[end_idx - 1], 1)
            scores[end_idx] = np.where(
                ngram_counts > 0, frequency, backoff * scores[end_idx]
            )
            counts = np.zeros(len(positions), np.int64)
            counts[end_idx] = ngram_counts
        log_scores = np.where(positions > 0, np.log10(scores), 0)
        return pa.table(
            {
                "doc_id": words.doc_ids,
                "n_words": words.lengths,
                "n_unseen": np.bincount(
                    doc_idx[is_unseen], minlength=len(words.lengths)
                ),
                "log10_score": np.bincount(doc_idx, log_scores),
            }
        )

    schema = "doc_id BIGINT, n_words BIGINT, n_unseen BIGINT, log10_score DOUBLE"
    output_dir = ScratchDir(corpus.batches.sparkSession, "scores")
    extract_ngrams = partial(_extract_ngrams, order)
    scored = join_counts(
        corpus, extract_ngrams, order, model.counts, score_batch, schema, output_dir
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def train_model(
    docs: DataFrame, order: int = ORDER, min_count: int = 1
) -> BackoffModel:
    """Count the n-grams of all documents and write the count tables to the shared directory.

    Text is tokenized on ASCII whitespace, and only A-Z are lowercased.
    """
    with ScratchDir(docs.sparkSession, "words") as scratch:
        corpus = hash_words(deduplicate_by_key(docs), scratch)
        return _train(
            corpus, order, min_count, ScratchDir(docs.sparkSession, "ngram-counts")
        )


def score_documents(
    docs: DataFrame, model: BackoffModel, backoff: float = BACKOFF
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unseen``, ``log10_score`` and ``perplexity`` per document.

    Scores are not normalized, so perplexities are only comparable under the same model. Null or
    blank text scores 0 and has a null perplexity. Rows are deduplicated by id, and rows with a
    null id are dropped.
    """
    with ScratchDir(docs.sparkSession, "words") as scratch:
        return _score(
            hash_words(deduplicate_by_key(docs), scratch),
            model,
            backoff,
            leave_out=False,
        )


def score_leave_one_out(
    docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF
) -> DataFrame:
    """Like ``score_documents``, but score each document with a model trained on all the others.

    A document's own n-grams are subtracted from the counts so that low-quality text cannot inflate
    its own score. Duplicates still inflate each other's scores, so deduplicate first.
    """
    with ScratchDir(docs.sparkSession, "words") as scratch:
        corpus = hash_words(deduplicate_by_key(docs), scratch)
        # Prune singleton n-grams: their leave-one-out count is always zero.
        return _score(
            corpus, _train(corpus, order, 2, scratch), backoff, leave_out=True
        )
