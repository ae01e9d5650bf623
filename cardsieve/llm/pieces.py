"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Sampling implements subword regularization (Kudo, 2018) using forward filtering and backward
sampling over the segmentation lattice. Text is not normalized, so it round-trips byte for byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.draws import DEFAULT_SEED
from cardsieve.llm.arrays import unpack_binary_column
from cardsieve.llm.piece_lattice import Vocabulary, sample_pieces
from cardsieve.llm.rows import broadcast_model, with_arrow_columns


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load a ``.model`` file. The vocabulary is broadcast, so executors do not need the file."""
    with open(model_path, "rb") as model_file:
        return Vocabulary.parse(model_file.read())


def _encode(
    vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> pa.Array:
    # Prepend a space, as SentencePiece does, so the first word is tokenized like any other.
    filled = texts.fill_null("")
    prefixed = pc.if_else(
        pc.equal(filled, ""), filled, pc.binary_replace_slice(filled, 0, 0, " ")
    )
    ids, offsets = sample_pieces(
        vocabulary, *unpack_binary_column(prefixed, np.uint8), seeds, alpha
    )
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
    )


def _decode(piece_bytes: list[bytes], piece_ids: pa.ListArray) -> pa.Array:
    ids = piece_ids.flatten().fill_null(-1).to_numpy()
    indices = np.where((ids >= 0) & (ids < len(piece_bytes)), ids, len(piece_bytes))
    pieces = pa.array([*piece_bytes, "�".encode()]).take(indices)
    offsets = pc.subtract(piece_ids.offsets, piece_ids.offsets[0])
    text_bytes = pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces), b""
    ).to_pylist()
    texts = [data.decode(errors="replace").removeprefix(" ") for data in text_bytes]
    return pa.array(
        texts, pa.string(), mask=piece_ids.is_null().to_numpy(zero_copy_only=False)
    )


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.2,
    seed: int = DEFAULT_SEED,
    key: str = "doc_id",
) -> DataFrame:
    """Sample a segmentation of ``text`` and add ``piece_ids``, ``n_pieces`` and ``lossless``.

    With ``alpha=0``, sampling is uniform; large values select the most probable segmentation.
    Sampling is deterministic given ``seed``, ``key`` and the text, so retries and duplicate rows
    produce the same pieces. Use a new seed per epoch to resample. Null keys are treated like any
    other key. ``lossless`` indicates whether decoding the pieces reproduced the text. Empty text
    yields an empty list; null text yields a null list with ``n_pieces`` set to 0.
    """
    vocab_bc = broadcast_model(docs, vocabulary)

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> list[pa.Array]:
        piece_ids = _encode(vocab_bc.value, texts, seeds.to_numpy(), alpha)
        is_lossless = pc.equal(
            _decode(vocab_bc.value.spellings, piece_ids), texts
        ).fill_null(True)
        return [piece_ids, pc.list_value_length(piece_ids).fill_null(0), is_lossless]

    inputs = [
        F.col("text").cast("string"),
        F.xxhash64(F.lit(seed), F.col(key).cast("string")),
    ]
    result_schema = "piece_ids ARRAY<INT>, n_pieces INT, lossless BOOLEAN"
    return with_arrow_columns(docs, inputs, result_schema, encode_batch)


def decode_pieces(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column. A null list decodes to null.

    Control pieces produce no output. Null IDs, out-of-range IDs and invalid UTF-8 become U+FFFD.
    """
    pieces_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.spellings)
    inputs = [F.col("piece_ids").cast("array<bigint>")]
    return with_arrow_columns(
        encoded_df, inputs, "text STRING", lambda ids: [_decode(pieces_bc.value, ids)]
    )
