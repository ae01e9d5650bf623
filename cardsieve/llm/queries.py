"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import warc
from cardsieve.llm.backoff import score_leave_one_out
from cardsieve.llm.jaccard_join import find_near_duplicate_groups
from cardsieve.llm.language_id import identify_language, train_dictionaries
from cardsieve.llm.line_dedup import remove_similar_lines
from cardsieve.llm.mixing import MixTarget, mix_to_targets, vocabulary_topic
from cardsieve.llm.neighbours import build_index, search
from cardsieve.llm.pieces import encode_pieces, load_vocabulary
from cardsieve.llm.scratch import kept
from cardsieve.llm.span_dedup import remove_repeated_spans
from cardsieve.session import new_work_dir
from cardsieve.sources.dataset import table_path
from cardsieve.sources.folders import Folder

PIECE_MODEL = "piece_bpe_32k.model"
MIX_TOKEN_SHARE = 0.5

_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning it across all cores if it is a single small file.

    Such a file would otherwise be processed by a single task.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and Folder(spark, path).size_bytes() <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def with_recounted_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after ``text`` has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def balanced_targets() -> list[MixTarget]:
    """Return mix targets that rebalance topics and languages mildly, and sources more strongly."""
    return [
        MixTarget(vocabulary_topic("text"), exponent=0.7),
        MixTarget("lang", exponent=0.7),
        MixTarget("source", exponent=0.5),
    ]


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace ``text`` with sampled piece IDs. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return encode_pieces(docs, load_vocabulary(path)).drop("text")


def without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans from each document and report how much was removed."""
    return with_recounted_chars(
        remove_repeated_spans(read_corpus_table(spark, data_dir))
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose ID is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% and flagging the rest as ``held_out``."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus_table(spark, data_dir)
    dictionaries = train_dictionaries(docs.filter(~is_held_out))
    texts_df = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    return identify_language(texts_df, dictionaries).drop("text")


def without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and report the number removed per document."""
    return with_recounted_chars(
        remove_similar_lines(read_corpus_table(spark, data_dir))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each page's record metadata."""
    archive_dir = new_work_dir(spark, "web-archive")
    now = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    index = warc.write_archive(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, now
    )
    records = kept(warc.read_archive(spark, archive_dir, with_payloads=False))
    originals = index.select("record_id", "page_id").toDF(
        "refers_to_record", "refers_to"
    )
    revisits = records.filter("record_type = 'revisit'").join(
        originals, "refers_to_record", "left"
    )
    return (
        records.filter("record_type = 'response'")
        .unionByName(revisits, allowMissingColumns=True)
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with subword sampling and check that it round-trips."""
    return tokenize_documents(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return score_leave_one_out(read_corpus_table(spark, data_dir))


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to match ``balanced_targets``, with a budget of half the corpus's words."""
    return mix_to_targets(
        read_corpus_table(spark, data_dir), balanced_targets(), MIX_TOKEN_SHARE
    )
