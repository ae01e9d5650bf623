"""Tests that subword sampling follows the expected distribution, is reproducible and decodes losslessly."""

import math
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cardsieve.llm.arrays import lengths_to_offsets, splitmix64
from cardsieve.llm.piece_lattice import sample_pieces
from cardsieve.llm.pieces import decode_pieces, encode_pieces
from cardsieve.llm.queries import sampled_pieces
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    assert_clashing_columns_survive,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, records, to_tuples


def sample_segmentations(vocabulary, texts: list[bytes], alpha: float) -> list[tuple]:
    seeds = splitmix64(np.arange(1, len(texts) + 1, dtype=np.uint64)).view(np.int64)
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        list(map(len, texts))
    )
    ids, offsets = sample_pieces(vocabulary, data, offsets, seeds, alpha)
    return [tuple(part.tolist()) for part in np.split(ids, offsets[1:-1])]


def enumerate_segmentations(vocabulary, text: bytes) -> dict[tuple, float]:
    """Map each segmentation of ``text`` to its log probability, excluding byte-fallback pieces."""
    fallback_ids = set(vocabulary.byte_ids.tolist())
    piece_to_id = {
        piece: n
        for n, piece in enumerate(vocabulary.spellings)
        if n not in fallback_ids
    }

    def segment(suffix: bytes) -> list[tuple]:
        piece_ends = [
            end for end in range(1, len(suffix) + 1) if suffix[:end] in piece_to_id
        ]
        segmentations = [
            (piece_to_id[suffix[:end]], *tail)
            for end in piece_ends
            for tail in segment(suffix[end:])
        ]
        return segmentations if suffix else [()]

    return {ids: sum(vocabulary.log_probabilities[list(ids)]) for ids in segment(text)}


@pytest.mark.parametrize("alpha", [0.0, 0.2, 0.6])
def test_samples_follow_exact_distribution(vocabulary, alpha):
    text, n_samples = " in café".encode(), 60_000
    log_probs = enumerate_segmentations(vocabulary, text)
    weights = {ids: math.exp(alpha * log_prob) for ids, log_prob in log_probs.items()}
    observed = Counter(sample_segmentations(vocabulary, [text] * n_samples, alpha))
    assert observed.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[ids] - expected) < 4.5 * math.sqrt(expected) + 3


def test_large_alpha_selects_most_probable_segmentation(vocabulary):
    log_probs = enumerate_segmentations(vocabulary, b" unreadably")
    assert sample_segmentations(vocabulary, [b" unreadably"], 200.0) == [
        max(log_probs, key=log_probs.get)
    ]


@settings(deadline=None)
@example(texts=["\U00010000 0\U00010001"])
@given(texts=st.lists(st.text(max_size=20), min_size=1, max_size=5))
def test_segmentation_is_lossless_for_arbitrary_text(vocabulary, texts):
    segmentations = sample_segmentations(
        vocabulary, [text.encode() for text in texts], 0.2
    )
    assert [
        b"".join(vocabulary.spellings[n] for n in ids).decode() for ids in segmentations
    ] == texts


def test_sentencepiece_decodes_encoded_corpus(spark, sample_dir, documents, model_path):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = records(sampled_pieces(spark, sample_dir))
    assert all(
        row["lossless"] and row["n_pieces"] == len(row["piece_ids"]) for row in rows
    )
    decoded = {row["doc_id"]: model.decode(row["piece_ids"]) for row in rows}
    assert decoded == {row["doc_id"]: row["text"] for row in documents}


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "  a\t\r\n",
        "▁a▁ <s><0x41>",
        "\x00\U000e0001ﬁ",
        "a" * 70_000,
    ]
    rows = [
        *enumerate([*texts, generate_text(1, 400_000)]),
        (None, "no key"),
        (None, "no key"),
    ]
    encoded_df = encode_pieces(
        with_clashing_columns(frame(spark, rows, TEXTS_SCHEMA)), vocabulary
    )
    result = records(
        decode_pieces(encoded_df.drop("text"), vocabulary).drop("piece_ids")
    )
    assert_clashing_columns_survive(result)
    assert all(
        row["lossless"] and bool(row["n_pieces"]) == bool(row["text"]) for row in result
    )
    assert_same_rows([(row["doc_id"], row["text"]) for row in result], rows)


def test_sampling_depends_on_key_and_seed_but_not_on_other_rows(spark, vocabulary):
    def encode_with_keys(keys, **options):
        docs_df = frame(
            spark, [(key, generate_text(1, 50)) for key in keys], TEXTS_SCHEMA
        ).coalesce(1)
        return [
            ids
            for (ids,) in to_tuples(
                encode_pieces(docs_df, vocabulary, **options), "piece_ids"
            )
        ]

    first, second, repeated = encode_with_keys([1, 2, 1])
    assert first == repeated != second
    assert encode_with_keys([2]) == [second] != encode_with_keys([2], seed=7)


def test_handles_unknown_ids_and_empty_input(spark, vocabulary):
    utf8_lead_byte_id = int(vocabulary.byte_ids[0xC3])
    piece_ids_df = frame(
        spark, [([1, None, -1, 10**6, utf8_lead_byte_id, 2],)], "piece_ids ARRAY<INT>"
    )
    assert to_tuples(decode_pieces(piece_ids_df, vocabulary), "text") == [("�" * 4,)]
    assert encode_pieces(frame(spark, [], TEXTS_SCHEMA), vocabulary).collect() == []
