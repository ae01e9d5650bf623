"""Compression-based language identification.

Text compresses best with a dictionary built from the same language. Each language's dictionary is
sample text in that language, passed to Zstandard as a raw-content dictionary.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.rows import unwrap_rows, with_arrow_columns, wrap_rows

UNDETERMINED = "und"
MIN_MARGIN = 0.01

# With larger blocks, back-references within the text would outweigh dictionary matches.
_BLOCK_BYTES = 2048
_LETTER = regex.compile(r"\p{L}")
_NEUTRAL = (string.punctuation + string.digits).encode()
_NEUTRAL_TO_SPACE = bytes.maketrans(_NEUTRAL, b" " * len(_NEUTRAL))


def _normalize_text(text: str) -> bytes:
    """Normalize to lowercase, space-delimited words so formatting does not affect predictions."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_NEUTRAL_TO_SPACE).split(), b""]
    )


def train_dictionaries(
    labelled_docs: DataFrame,
    rows_per_language: int = 256,
    excerpt_chars: int = 512,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary for each non-null ``lang``, in descending frequency order.

    Each dictionary uses a bounded sample: the middle ``excerpt_chars`` characters of the
    ``rows_per_language`` texts with the smallest hashes. Excerpts are deduplicated, and texts with
    no letters are skipped. Raises ``ValueError`` if there are more than ``max_languages`` labels.
    """
    rows = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"), "text"
    ).dropna()
    lang_counts = (
        labelled_docs.groupBy(F.col("lang").cast("string").alias("lang"))
        .count()
        .dropna()
    )
    languages = (
        lang_counts.orderBy(F.desc("count"), "lang").limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    start = F.greatest(F.lit(1), ((F.length("text") - excerpt_chars) / 2).cast("int"))
    sample_rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = (
        rows.filter(F.col("text").rlike(_LETTER.pattern))
        .select(
            "lang",
            F.xxhash64("text").alias("draw"),
            F.substring("text", start, excerpt_chars).alias("excerpt"),
        )
        .withColumn("drawn", sample_rank)
        .filter(F.col("drawn") <= rows_per_language)
        .groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_set("excerpt")), " "))
    )
    excerpts = dict(sample.collect())
    return {
        lang: _normalize_text(excerpts[lang])
        for lang, _ in languages
        if lang in excerpts
    }


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=1,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _best_and_margin(
    text: str, compressors: list[zstandard.ZstdCompressor]
) -> tuple[int, float]:
    data = _normalize_text(text)
    blocks = [
        data[start : start + _BLOCK_BYTES]
        for start in range(0, len(data), _BLOCK_BYTES)
    ]
    sizes = [
        sum(len(compressor.compress(block)) for block in blocks)
        for compressor in compressors
    ]
    smallest, second_smallest = sorted([*sizes, float("inf")])[:2]
    return sizes.index(smallest), 1 - smallest / second_smallest


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on each row's ``text``.

    ``lang_pred`` is the language whose dictionary compresses the full text best, with ties broken
    by order in ``dictionaries``. ``score`` is the fraction of bytes saved over the runner-up, or 1
    if there is none. A prediction is ``rejected`` if its score is below ``min_margin``, as with
    mixed-language, unknown-language or very short texts. If the text has no letters or
    ``dictionaries`` is empty, the result is ``und``, 0 and rejected. Duplicate rows are preserved
    and get identical results.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def classify(texts: pa.Array) -> list[pa.Array]:
        labels = pa.array([*broadcast_dicts.value, UNDETERMINED])
        compressors = [
            _compressor(content) for content in broadcast_dicts.value.values()
        ]
        best_indices = np.full(len(texts), len(compressors))
        margins = np.zeros(len(texts))
        for i, text in enumerate(texts.to_pylist()):
            if compressors and text and _LETTER.search(text):
                best_indices[i], margins[i] = _best_and_margin(text, compressors)
        rejected = (margins < min_margin) | (best_indices == len(compressors))
        return [labels.take(best_indices), pa.array(margins), pa.array(rejected)]

    result_schema = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"
    return with_arrow_columns(
        docs, [F.col("text").cast("string")], result_schema, classify
    )


def filter_identified_documents(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows accepted by ``identify_language``, with ``lang`` set to the prediction."""
    predictions = identify_language(
        wrap_rows(docs, text=F.col("text")), dictionaries, min_margin
    )
    return unwrap_rows(predictions.filter(~F.col("rejected")), lang=F.col("lang_pred"))
