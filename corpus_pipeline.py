"""Five-stage pipeline that turns raw documents into training tokens. Part of ``cardsieve.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. Every stage except the
last preserves its input columns. All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm.jaccard_join import drop_near_duplicates
from cardsieve.llm.language_id import filter_identified_documents, train_dictionaries
from cardsieve.llm.line_dedup import keep_original_lines
from cardsieve.llm.mixing import mix_to_targets
from cardsieve.llm.queries import (
    MIX_TOKEN_SHARE,
    tokenize_documents,
    balanced_targets,
    read_corpus_table,
    with_recounted_chars,
)
from cardsieve.llm.scratch import ScratchDir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language, using dictionaries trained on the labelled rows.

    Drops documents with no clear language: null texts, texts without letters, low-margin
    predictions, and all rows if none is labelled. Duplicate rows are kept.
    """
    return filter_identified_documents(docs, train_dictionaries(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first line in each group of near-duplicates, and drop documents with no lines left.

    Rows are deduplicated by ID. Null or blank texts and rows with a null ID are kept.
    """
    return with_recounted_chars(keep_original_lines(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates.

    Rows are deduplicated by ID. Null or blank texts and rows with a null ID are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to half the word count to better balance sources, languages and topics.

    A null source or language is its own category. Duplicate rows are kept or dropped together.
    """
    return mix_to_targets(docs, balanced_targets(), MIX_TOKEN_SHARE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with sampled ``piece_ids``, and check that they decode back to the text.

    All rows are kept. A null text yields a null array, and duplicate rows get the same pieces.
    """
    return tokenize_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir)
    scratch_dir = ScratchDir(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = scratch_dir.store(stage(spark, docs, sf_dir))
    return docs
