"""Tests for language identification, covering held-out accuracy and edge cases."""

import zlib

import pytest
from pyspark.sql import functions as F

from cardsieve.llm.language_id import (
    identify_language,
    filter_identified_documents,
    train_dictionaries,
)
from cardsieve.llm.queries import predicted_languages
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    assert_clashing_columns_survive,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, records, to_tuples

LABELLED_TEXTS_SCHEMA = f"{TEXTS_SCHEMA}, lang STRING"

# Two synthetic languages with different alphabets.
LATIN_TEXT = generate_text(1, 60)
GREEK_TEXT = LATIN_TEXT.translate(str.maketrans("abcdefghijklmnop", "αβγδεζηθικλμνξοπ"))
DICTIONARIES = {"la": LATIN_TEXT.encode(), "gr": GREEK_TEXT.encode()}


def test_held_out_accuracy(spark, sample_dir, documents):
    labels = {row["doc_id"]: row["lang"] for row in documents}
    rows = records(predicted_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row["held_out"]]
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) > 0.97 * len(held_out)
    assert sum(row["rejected"] for row in held_out) < 0.02 * len(held_out)


def test_handles_edge_case_texts_and_tied_scores(spark):
    texts = [
        None,
        "",
        "12 + 3!",
        "字",
        GREEK_TEXT[:80].upper(),
        f"{LATIN_TEXT} " * 20 + f"{GREEK_TEXT} " * 2_000,
    ]
    rows = [*enumerate(texts), (None, LATIN_TEXT), (None, LATIN_TEXT)]
    docs_df = with_clashing_columns(frame(spark, rows, TEXTS_SCHEMA)).withColumn(
        "SCORE", F.lit("stale")
    )
    result = records(identify_language(docs_df, DICTIONARIES))
    assert_clashing_columns_survive(result)
    assert_same_rows(
        [
            (row["doc_id"], row["lang_pred"], row["SCORE"] == 0, row["rejected"])
            for row in result
        ],
        [
            *((doc_id, "und", True, True) for doc_id in range(3)),
            (3, "la", True, True),
            *((doc_id, "gr", False, False) for doc_id in (4, 5)),
            *[(None, "la", False, False)] * 2,
        ],
    )


def test_filter_drops_rejected_rows_and_sets_language(spark):
    docs_df = frame(
        spark,
        [(1, GREEK_TEXT, "la"), (2, LATIN_TEXT, None), (3, "字", "la")],
        LABELLED_TEXTS_SCHEMA,
    )
    assert_same_rows(
        filter_identified_documents(docs_df, DICTIONARIES),
        [(1, GREEK_TEXT, "gr"), (2, LATIN_TEXT, "la")],
    )


def test_training_respects_limits_and_skips_invalid_rows(spark):
    rows = [(n, generate_text(n, 50), "la") for n in range(30)]
    rows += [
        (30, GREEK_TEXT, "gr"),
        (31, GREEK_TEXT, None),
        (32, None, "xx"),
        (33, "42", "yy"),
    ]
    docs_df = frame(spark, rows, LABELLED_TEXTS_SCHEMA)
    dictionaries = train_dictionaries(docs_df, rows_per_language=5, excerpt_chars=20)
    assert list(dictionaries) == ["la", "gr"]
    assert 90 < len(dictionaries["la"]) <= 5 * 21 + 1
    assert dictionaries == train_dictionaries(docs_df.repartition(3), 5, 20)
    with pytest.raises(ValueError, match="more than 2"):
        train_dictionaries(docs_df, max_languages=2)


def test_handles_empty_input_and_empty_dictionaries(spark):
    empty_df = frame(spark, [], LABELLED_TEXTS_SCHEMA)
    assert train_dictionaries(empty_df) == {}
    assert identify_language(empty_df, DICTIONARIES).collect() == []
    predictions_df = identify_language(
        frame(spark, [(1, LATIN_TEXT)], TEXTS_SCHEMA), {}
    )
    assert to_tuples(predictions_df, "lang_pred", "rejected") == [("und", True)]
