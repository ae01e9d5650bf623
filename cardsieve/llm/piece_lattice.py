"""Build and sample the segmentation lattice of a SentencePiece model.

All operations work on UTF-8 bytes and are vectorized across the texts in a batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import sentencepiece

from cardsieve.llm.arrays import (
    lengths_to_offsets,
    packed,
    positions_in_row,
    run_offsets,
    splitmix64,
    unpack_binary_column,
)

SPACE_MARK = "▁"


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie. The child of a node for a byte is ``children[base[node] + byte]``."""

    base: np.ndarray
    children: np.ndarray
    parents: np.ndarray
    piece_ids: np.ndarray

    @classmethod
    def of(cls, pieces: dict[bytes, int]) -> PieceTrie:
        """Build a trie from a mapping of piece bytes to IDs. Node 0 is the root."""
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]], np.int32)
        labels = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_labels = np.full(len(prefixes), 255)
        max_labels = np.zeros(len(prefixes), int)
        np.minimum.at(min_labels, parents, labels)
        np.maximum.at(max_labels, parents, labels)
        offsets = 256 + lengths_to_offsets(np.maximum(max_labels - min_labels + 1, 0))
        base = (offsets[:-1] - min_labels).astype(np.int32)
        children = np.zeros(offsets[-1] + 256, np.int32)
        children[base[parents] + labels] = np.arange(1, len(prefixes))
        ids = np.array([pieces.get(prefix, -1) for prefix in prefixes], np.int32)
        return cls(base, children, np.insert(parents, 0, -1), ids)

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start offsets and IDs of the pieces in ``data``, grouped by length.

        ``max_lengths`` limits the match length at each start offset.
        """
        by_length = []
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        while len(starts):
            child_nodes = self.children[
                self.base[nodes] + data[starts + len(by_length)]
            ]
            has_child = self.parents[child_nodes] == nodes
            starts = starts[has_child]
            nodes = child_nodes[has_child]
            ids = self.piece_ids[nodes]
            by_length.append((starts[ids >= 0], ids[ids >= 0]))
            can_extend = max_lengths[starts] > len(by_length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return by_length


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces indexed by ID, with the lookup structures used to match them in text."""

    spellings: list[bytes]
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    trie: PieceTrie
    is_inside_piece: np.ndarray

    @classmethod
    def parse(cls, model_bytes: bytes) -> Vocabulary:
        """Parse a serialized model, which must have byte fallback enabled.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces,
        so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        ids = range(model.get_piece_size())
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if model.unk_id() in byte_ids:
            raise ValueError(
                "a model without byte fallback cannot encode every text losslessly"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode(): piece_id
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        id_to_piece = {piece_id: piece for piece, piece_id in pieces.items()}
        id_to_piece.update(
            {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids.tolist())}
        )

        regular_ids = np.array(list(pieces.values()))
        scores = np.array([model.get_score(piece_id) for piece_id in pieces.values()])
        if np.all(scores == np.round(scores)):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        log_probabilities = np.full(len(ids), scores.min())
        log_probabilities[regular_ids] = scores

        is_inside_piece = _is_continuation_byte(np.arange(2**16))
        is_inside_piece[
            [256 * a + b for piece in pieces for a, b in pairwise(piece)]
        ] = True
        piece_bytes = [id_to_piece.get(piece_id, b"") for piece_id in ids]
        return cls(
            piece_bytes,
            log_probabilities,
            byte_ids,
            PieceTrie.of(pieces),
            is_inside_piece,
        )


@dataclass(frozen=True)
class _Lattice:
    """Lattice edges grouped by target node. Node ``i`` is the position after byte ``i - 1``.

    Node 0 represents the start of every segment.
    """

    first_edge: np.ndarray
    sources: np.ndarray
    piece_ids: np.ndarray
    lengths: np.ndarray
    chances: np.ndarray


def _build_edges(
    vocabulary: Vocabulary, data: np.ndarray, max_lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the start offsets, IDs and lengths of all matching pieces.

    Out-of-vocabulary characters get one byte fallback edge per byte.
    """
    by_length = vocabulary.trie.matches(data, max_lengths)
    char_indices = np.cumsum(~_is_continuation_byte(data), dtype=np.int32)
    is_piece = np.zeros(char_indices[-1] + 1, bool)
    for last, (starts, _) in enumerate(by_length[:4]):
        is_piece[
            char_indices[starts[char_indices[starts] == char_indices[starts + last]]]
        ] = True
    oov_starts = np.flatnonzero(~is_piece[char_indices]).astype(np.int32)
    groups = [
        (1, (oov_starts, vocabulary.byte_ids[data[oov_starts]])),
        *enumerate(by_length, 1),
    ]
    # Longer pieces are more probable, so listing them first lets sampling stop earlier.
    columns = [
        (pos, ids, np.full(len(pos), length, np.int16))
        for length, (pos, ids) in groups[::-1]
    ]
    return [np.concatenate(column) for column in zip(*columns)]


def _forward_filter(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray, alpha: float
) -> _Lattice:
    """Run the forward pass to compute each edge's probability given its target node."""
    sizes = np.diff(offsets)
    depths = positions_in_row(sizes).astype(np.min_scalar_type(sizes.max()))
    starts, ids, lengths = _build_edges(
        vocabulary, data, np.repeat(sizes, sizes) - depths
    )
    ends = starts + lengths
    order = np.argsort(ends, kind="stable")
    order = order[np.argsort(depths[ends[order] - 1], kind="stable")]
    starts = starts[order]
    ids = ids[order]
    lengths = lengths[order]
    ends = ends[order]
    sources = np.where(depths[starts] == 0, 0, starts)

    node_offsets = run_offsets(ends)
    log_weights = alpha * vocabulary.log_probabilities[ids]
    log_totals = np.zeros(len(data) + 1)
    for start, end in pairwise(run_offsets(depths[ends[node_offsets[:-1]] - 1])):
        first_edges = node_offsets[start:end]
        level = slice(node_offsets[start], node_offsets[end])
        log_weights[level] += log_totals[sources[level]]
        log_totals[ends[first_edges]] = np.logaddexp.reduceat(
            log_weights[level], first_edges - first_edges[0]
        )

    edge_probs = np.exp(log_weights - log_totals[ends])
    edge_probs[node_offsets[1:] - 1] = (
        np.inf
    )  # Each node's last edge absorbs any rounding error.
    first_edge_by_node = np.zeros(len(data) + 1, np.int32)
    first_edge_by_node[ends[node_offsets[:-1]]] = node_offsets[:-1]
    return _Lattice(first_edge_by_node, sources, ids, lengths, edge_probs)


def _sample_edges(
    lattice: _Lattice, nodes: np.ndarray, counters: np.ndarray
) -> np.ndarray:
    samples = (splitmix64(counters) >> np.uint64(11)) / 2**53
    edges = lattice.first_edge[nodes]
    active = np.arange(len(edges))
    while len(active):
        samples -= lattice.chances[edges[active]]
        active = active[samples >= 0]
        samples = samples[samples >= 0]
        edges[active] += 1
    return edges


def sample_pieces(
    vocabulary: Vocabulary,
    data: np.ndarray,
    offsets: np.ndarray,
    seeds: np.ndarray,
    alpha: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one segmentation per text, weighted by ``probability ** alpha``.

    Texts are split into independent segments wherever no piece spans two adjacent bytes, usually
    at word boundaries. Duplicate segments share a forward pass, but backward sampling is
    independent. Each random value depends only on the text's seed and the offset within the text.
    """
    if len(data) == 0:
        return np.empty(0, np.int32), offsets
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.is_inside_piece[
        256 * data[:-1].astype(np.uint16) + data[1:]
    ]
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    segments = packed(data, segment_offsets).dictionary_encode()
    distinct_data, distinct_offsets = unpack_binary_column(
        segments.dictionary, np.uint8
    )
    lattice = _forward_filter(vocabulary, distinct_data, distinct_offsets, alpha)

    ends = segment_offsets[1:]
    nodes = distinct_offsets[1:][segments.indices.to_numpy()]
    counter_bases = np.repeat(
        seeds - offsets[:-1], np.diff(np.searchsorted(segment_offsets, offsets))
    )
    piece_ending_at = np.full(len(data), -1, np.int32)
    while len(nodes):
        edges = _sample_edges(lattice, nodes, (counter_bases + ends).view(np.uint64))
        piece_ending_at[ends - 1] = lattice.piece_ids[edges]
        nodes = lattice.sources[edges]
        ends = ends - lattice.lengths[edges]
        active = np.flatnonzero(nodes)
        nodes = nodes[active]
        ends = ends[active]
        counter_bases = counter_bases[active]
    last_byte_indices = np.flatnonzero(piece_ending_at >= 0)
    return piece_ending_at[last_byte_indices], np.searchsorted(
        last_byte_indices, offsets
    )
