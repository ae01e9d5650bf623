"""Trie-based Jaccard similarity join over one size-bounded block of sorted sets."""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from cardsieve.llm.arrays import lengths_to_offsets, parent_row_indices


@dataclass
class _Node:
    """A trie node whose incoming edge is labeled with the tokens in ``edge``.

    ``below`` holds the IDs of all sets in its subtree; ``ending`` holds those that end at this node.
    """

    edge: np.ndarray
    below: np.ndarray
    ending: np.ndarray
    most_remaining: int
    children: list[_Node] = field(default_factory=list)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length


def _build_trie(sets: list[np.ndarray], set_ids: np.ndarray) -> _Node:
    """Build a path-compressed trie (radix tree) of the sets selected by ``set_ids``."""
    set_ids = np.array(
        sorted(set_ids, key=lambda set_id: sets[set_id].astype(">u4").tobytes())
    )
    lengths = np.array([len(sets[set_id]) for set_id in set_ids])
    prefix_lengths = np.array(
        [_common_prefix_length(sets[a], sets[b]) for a, b in pairwise(set_ids)], int
    )
    roots: list[_Node] = []
    stack = [(roots, 0, len(set_ids), 0)]
    while stack:
        siblings, start, end, parent_depth = stack.pop()
        depth = prefix_lengths[start : end - 1].min(initial=lengths[start])
        child_start = start + np.count_nonzero(lengths[start:end] == depth)
        node = _Node(
            edge=sets[set_ids[start]][parent_depth:depth],
            below=set_ids[start:end],
            ending=set_ids[start:child_start],
            most_remaining=lengths[start:end].max() - depth,
        )
        siblings.append(node)
        if child_start < end:
            splits = (
                child_start
                + 1
                + np.flatnonzero(prefix_lengths[child_start : end - 1] == depth)
            )
            stack += [
                (node.children, a, b, depth)
                for a, b in pairwise([child_start, *splits, end])
            ]
    return roots[0]


def cluster_similar_sets(
    tokens: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Label each set with the ID of a representative set from its connected component.

    A set in ``indexed_ids`` is connected to a set in ``probe_ids`` if their Jaccard similarity is
    at least ``threshold``. Each set's ``tokens`` must be sorted in ascending order. Tokens unique
    to one set may be omitted, as long as they are counted in ``sizes``.

    All probes traverse the trie together, so the overlap with a shared prefix is computed once for
    the whole subtree. A subtree is pruned for a probe if the remaining tokens on both sides cannot
    bring the overlap to the threshold, or if the probe is already connected to every set in it.
    """
    labels = np.arange(len(sizes))
    if len(sizes) < 2 or len(indexed_ids) == 0:
        return labels
    _, ranks, token_counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = token_counts[ranks] > 1
    set_ids = parent_row_indices(np.diff(offsets))[is_shared]
    ranks = (np.cumsum(token_counts > 1) - 1)[ranks[is_shared]]
    offsets = lengths_to_offsets(np.bincount(set_ids, minlength=len(sizes)))
    has_token = np.zeros((np.count_nonzero(token_counts > 1), len(sizes)), bool)
    has_token[ranks, set_ids] = True
    set_token_keys = (set_ids.astype(np.int64) << 32) + ranks
    size_weight = threshold.numerator
    overlap_weight = threshold.numerator + threshold.denominator

    stack = [
        (
            _build_trie(np.split(ranks, offsets[1:-1]), indexed_ids),
            probe_ids,
            np.zeros(len(probe_ids), int),
        )
    ]
    while stack:
        node, probes, overlaps = stack.pop()
        label = labels[node.below[0]]
        if np.all(labels[node.below] == label):
            is_disconnected = labels[probes] != label
            probes, overlaps = probes[is_disconnected], overlaps[is_disconnected]
        if len(probes) and len(node.edge):
            overlaps = overlaps + has_token[node.edge].take(probes, axis=1).sum(axis=0)
            suffix_starts = np.searchsorted(
                set_token_keys, (probes << 32) + node.edge[-1], "right"
            )
            max_overlaps = overlaps + np.minimum(
                offsets[probes + 1] - suffix_starts, node.most_remaining
            )
            is_candidate = overlap_weight * max_overlaps >= size_weight * (
                sizes[probes] + sizes[node.below].min()
            )
            probes, overlaps = probes[is_candidate], overlaps[is_candidate]
        if len(probes) == 0:
            continue
        if len(node.ending):
            # Sets ending here differ only in size, so any matching probe also matches the smallest.
            max_match_sizes = overlap_weight * overlaps // size_weight - sizes[probes]
            should_merge = np.zeros(len(labels), bool)
            should_merge[
                labels[probes[max_match_sizes >= sizes[node.ending].min()]]
            ] = True
            should_merge[
                labels[node.ending[sizes[node.ending] <= max_match_sizes.max()]]
            ] = True
            labels[should_merge[labels]] = should_merge.argmax()
        stack += [(child, probes, overlaps) for child in node.children]
    return labels
