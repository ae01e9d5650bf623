"""End-to-end tests that run each pipeline stage on the output of the previous stage."""

import pytest

import corpus_pipeline
from cardsieve.llm.pieces import decode_pieces
from cardsieve.llm.scratch import kept
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_survive,
    with_clashing_columns,
)
from tests.support import frame, records, to_tuples

COPY, REFLOWED, QUOTING, TWICE, LONG = range(10_000, 10_005)

pytestmark = pytest.mark.filterwarnings("ignore:the targets were not all met")


def test_all_stages_handle_injected_duplicates_and_edge_cases(
    spark, sample_dir, documents, vocabulary
):
    base_docs = documents[:300]
    extra_docs = [row for row in documents[300:] if row["lang"] == "en"]
    new_texts = [
        " ".join(reversed(row["text"].split()))
        for row in extra_docs
        if row["n_chars"] > 1_500
    ]
    original = new_texts[0].replace(". ", ".\n")
    injected = {
        -1: original,
        COPY: original,
        REFLOWED: new_texts[0],
        QUOTING: f"{new_texts[1]}\n{max(original.splitlines(), key=len)}!",
        TWICE: new_texts[2],
        LONG: " ".join(new_texts[10:80]),
        **{-2: None, -3: "", -4: "1 + 2", None: new_texts[3]},
    }
    rows = [tuple(row.values()) for row in base_docs]
    rows += [
        (doc_id, injected[doc_id], None, None, None) for doc_id in [*injected, TWICE]
    ]
    docs_df = with_clashing_columns(frame(spark, rows, DOCUMENTS_SCHEMA))

    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = kept(stage(spark, docs_df, sample_dir))
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(dict(to_tuples(docs_df, "doc_id", "text")))
    after_language_id, after_line_dedup, after_doc_dedup, after_mixing = stage_outputs

    assert injected.keys() - after_language_id.keys() == {-2, -3, -4}
    assert len(after_language_id) > 300
    assert COPY not in after_line_dedup
    assert after_line_dedup[QUOTING] == new_texts[1]
    assert REFLOWED in after_line_dedup
    assert injected.keys() & after_doc_dedup.keys() == {-1, QUOTING, TWICE, LONG, None}
    assert len(after_doc_dedup) > 250
    assert 0.3 < len(after_mixing) / len(after_doc_dedup) < 0.7

    pieces_df = kept(corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir))
    decoded = records(decode_pieces(pieces_df, vocabulary))
    assert_clashing_columns_survive(decoded)
    assert len(decoded) == len(after_mixing)
    assert all(row["text"] == after_mixing[row["doc_id"]] for row in decoded)
    assert all(row["lang"] and row["n_chars"] == len(row["text"]) for row in decoded)


def test_empty_input_returns_no_rows(spark, tmp_path):
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "piece_ids" in result_df.columns
    assert result_df.collect() == []
