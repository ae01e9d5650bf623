"""Passage-level deduplication using sliding spans of sentences."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from cardsieve.llm.arrays import (
    lengths_to_offsets,
    chunk_batches,
    parent_row_indices,
    positions_in_row,
    run_offsets,
)
from cardsieve.llm.rows import (
    select_texts_with_id,
    deduplicate_by_key,
    unwrap_rows,
    with_arrow_columns,
    join_doc_results,
)
from cardsieve.llm.scratch import kept

# A sentence ends at a terminator followed by whitespace, a full-width terminator, or a newline.
_SENTENCE_END = re.compile(r"""([.!?…]["'”’»)\]]*\s+|[。！？\n]\s*)""")
_SPANS_SCHEMA = "span BIGINT, doc_id BIGINT, first INT, end INT, is_echo BOOLEAN"
# Assumed word length for scripts that are written without spaces.
_BYTES_PER_WORD = 12


@dataclass(frozen=True)
class SpanConfig:
    """Span size settings. A regular span is a run of ``sentences`` consecutive sentences.

    A span is extended until it has ``min_words`` words, since short phrases repeat by chance. It
    ends early once it has ``enough_words``, so that passages of one or two long sentences are
    also detected.

    A run with too few words is also matched with its context: any ``min_words`` consecutive words
    that contain ``sentences`` whole sentences form a span, which covers only the whole sentences.
    A text too short for a regular span becomes a single span, so that its duplicates are detected.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 1 <= min_words <= enough_words"
            )

    def ends(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the exclusive end index of the span starting at each sentence."""
        word_offsets = lengths_to_offsets(word_counts)
        min_ends = np.searchsorted(word_offsets, word_offsets[:-1] + self.min_words)
        regular_ends = np.maximum(
            np.arange(len(word_counts)) + self.sentences, min_ends
        )
        return np.minimum(
            regular_ends,
            np.searchsorted(word_offsets, word_offsets[:-1] + self.enough_words),
        )


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace. Blank text gives an empty list."""
    body = text.lstrip()
    parts = [*_SENTENCE_END.split(body), ""]
    sentences = [
        content + sep for content, sep in zip(parts[::2], parts[1::2]) if content or sep
    ]
    if sentences:
        sentences[0] = text[: len(text) - len(body)] + sentences[0]
    return sentences


def _take_words(sentence: bytes, count: int, from_end: bool = False) -> bytes:
    """Return the first or last ``count`` words of a sentence. ``count`` must be at least 1."""
    if len(sentence) // _BYTES_PER_WORD > sentence.count(b" ") + 1:
        n_bytes = count * _BYTES_PER_WORD
        return sentence[-n_bytes:] if from_end else sentence[:n_bytes]
    words = (
        sentence.rsplit(b" ", count)[-count:]
        if from_end
        else sentence.split(b" ", count)
    )
    return b" ".join(words[:count])


def _runs_in_context(
    shape: SpanConfig,
    normalized: list[bytes],
    word_counts: np.ndarray,
    sentence_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return each short run's start, end, and a hash of the words that pad it to ``min_words``.

    A run is listed once for each way to split the padding between preceding and following text.
    ``sentence_counts`` holds the number of sentences in each document.
    """
    word_offsets = lengths_to_offsets(word_counts)
    doc_indices = parent_row_indices(sentence_counts)
    doc_bounds = lengths_to_offsets(sentence_counts)
    runs = np.flatnonzero(
        np.arange(len(word_counts)) + shape.sentences <= doc_bounds[doc_indices + 1]
    )
    text_starts, text_ends = (
        word_offsets[doc_bounds[doc_indices[runs] + side]] for side in (0, 1)
    )
    min_starts = np.maximum(
        word_offsets[runs + shape.sentences] - shape.min_words, text_starts
    )
    max_starts = np.minimum(word_offsets[runs], text_ends - shape.min_words)
    n_windows = np.maximum(max_starts - min_starts + 1, 0)
    window_starts = np.unique(
        np.repeat(min_starts, n_windows) + positions_in_row(n_windows)
    )

    starts = np.searchsorted(word_offsets, window_starts)
    ends = np.searchsorted(word_offsets, window_starts + shape.min_words, "right") - 1
    n_before = word_offsets[starts] - window_starts
    n_after = window_starts + shape.min_words - word_offsets[ends]
    # A run that needs no padding is already a regular span.
    padded_runs = np.stack((starts, ends, n_before, n_after))[:, n_before + n_after > 0]

    def hash_context(start: int, end: int, n_before: int, n_after: int) -> int:
        prefix = (
            _take_words(normalized[start - 1], n_before, from_end=True)
            if n_before
            else b""
        )
        suffix = _take_words(normalized[end], n_after) if n_after else b""
        return xxh3_64_intdigest(prefix + b"\n" + suffix)

    return (
        padded_runs[0],
        padded_runs[1],
        list(map(hash_context, *padded_runs.tolist())),
    )


def _hash_spans(
    shape: SpanConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash the spans that start or end at each sentence, short texts, and short runs with context.

    ``is_echo`` flags a duplicate of an earlier span in the same input chunk. However frequent a
    span is, each chunk therefore emits at most one unflagged row for it.
    """
    for chunk in chunk_batches(batches, "text"):
        documents = [split_sentences(text) for text in chunk["text"].to_pylist()]
        normalized = [
            " ".join(s.lower().split()).encode() for doc in documents for s in doc
        ]
        word_counts = np.array(
            [max(s.count(b" ") + 1, len(s) // _BYTES_PER_WORD) for s in normalized], int
        )
        sentence_counts = np.array([len(doc) for doc in documents])
        doc_indices = parent_row_indices(sentence_counts)
        sentence_indices = np.arange(len(normalized))

        starts = np.concatenate(
            (sentence_indices, len(normalized) - shape.ends(word_counts[::-1])[::-1])
        )
        ends = np.concatenate((shape.ends(word_counts), sentence_indices + 1))
        doc_bounds = lengths_to_offsets(sentence_counts)
        anchor_docs = np.tile(doc_indices, 2)
        within_doc = (starts >= doc_bounds[anchor_docs]) & (
            ends <= doc_bounds[anchor_docs + 1]
        )
        starts, ends = np.divmod(
            np.unique((starts[within_doc] << 32) + ends[within_doc]), 2**32
        )

        short_docs = np.setdiff1d(np.flatnonzero(sentence_counts), doc_indices[starts])
        run_starts, run_ends, context_hashes = _runs_in_context(
            shape, normalized, word_counts, sentence_counts
        )
        seeds = [0] * (len(starts) + len(short_docs)) + context_hashes
        starts = np.concatenate((starts, doc_bounds[short_docs], run_starts))
        ends = np.concatenate((ends, doc_bounds[short_docs + 1], run_ends))

        digests = b"".join(map(xxh3_64_digest, normalized))
        digest_slices = (
            digests[8 * a : 8 * b] for a, b in zip(starts.tolist(), ends.tolist())
        )
        span_hashes = np.fromiter(
            map(xxh3_64_intdigest, digest_slices, seeds), np.uint64
        ).view(np.int64)
        doc_ids = chunk["doc_id"].take(doc_indices[starts])
        order = np.lexsort((doc_ids.to_numpy(), span_hashes))
        is_local_duplicate = np.ones(len(span_hashes), bool)
        is_local_duplicate[order[run_offsets(span_hashes[order])[:-1]]] = False

        doc_starts = doc_bounds[doc_indices[starts]]
        relative_bounds = [
            pa.array(bound - doc_starts, pa.int32()) for bound in (starts, ends)
        ]
        yield pa.record_batch(
            [span_hashes, doc_ids, *relative_bounds, is_local_duplicate],
            ["span", "doc_id", "first", "end", "is_echo"],
        )


def find_repeated_spans(docs: DataFrame, shape: SpanConfig = SpanConfig()) -> DataFrame:
    """Return ``doc_id`` and ``repeats``, the sentence ranges of spans that occurred earlier.

    Occurrences are ordered by document id, then by position. Matching ignores case and whitespace.
    Documents without repeats are omitted. Ids must be unique.
    """
    spans = select_texts_with_id(docs).mapInArrow(
        partial(_hash_spans, shape), _SPANS_SCHEMA
    )
    is_local_duplicate = F.col("is_echo")
    # Local duplicates need no ranking. Partitioning them by document avoids skew on frequent spans.
    span_window = Window.partitionBy(
        "span", F.when(is_local_duplicate, F.col("doc_id"))
    ).orderBy("doc_id")
    flagged = spans.withColumn(
        "is_repeat", is_local_duplicate | (F.row_number().over(span_window) > 1)
    )
    repeats = flagged.filter("is_repeat").groupBy("doc_id")
    return kept(repeats.agg(F.collect_list(F.array("first", "end")).alias("repeats")))


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> list[pa.Array]:
    cleaned_texts = [None] * len(texts)
    removed_counts = np.zeros(len(texts), np.int32)
    for i, text in enumerate(texts.to_pylist()):
        if text is not None:
            sentences = split_sentences(text)
            keep_mask = np.ones(len(sentences), bool)
            for start, end in (
                repeats[i].values.flatten().to_numpy().reshape(-1, 2).tolist()
            ):
                keep_mask[start:end] = False
            cleaned_texts[i], removed_counts[i] = "".join(
                compress(sentences, keep_mask)
            ), np.sum(~keep_mask)
    return [pa.array(cleaned_texts, pa.string()), pa.array(removed_counts)]


def remove_repeated_spans(
    docs: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove from ``text`` every sentence covered by a duplicate of an earlier span.

    Adds ``removed_sentences`` and ``removed_chars``. The remaining text is preserved exactly: the
    first occurrence of a passage is kept, and a full duplicate becomes empty, however short. Null
    or blank texts and rows without an id pass through unchanged. Rows are deduplicated by id.
    """
    docs = deduplicate_by_key(docs)
    joined = join_doc_results(docs, find_repeated_spans(docs, shape))
    text = F.col("row.text").cast("string")
    inputs = [F.when(F.col("repeats").isNotNull(), text), F.col("repeats")]
    return unwrap_rows(
        with_arrow_columns(joined, inputs, "rest STRING, removed INT", _remove_spans),
        text=F.coalesce("rest", text),
        removed_sentences=F.col("removed"),
        removed_chars=F.coalesce(F.length(text) - F.length("rest"), F.lit(0)),
    )
