"""Slice boundaries for hot keys, and SQL expressions that find a row's slice by binary search.

In SQL, boundaries and row sort keys are arrays of key, time and ID, compared lexicographically.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

# Nested conditionals are fastest to plan, but only this many fit in a method the JVM will compile.
_MAX_UNROLLED_BOUNDARIES = 64


class SliceBoundary(NamedTuple):
    """The inclusive upper bound of a slice."""

    key: int
    time_us: int
    txn_id: int


def boundary_at(boundaries: Sequence[SliceBoundary], index: str) -> str:
    """Build SQL for the boundary at zero-based ``index``, or null. Spark parses the JSON once."""
    return (
        f"get(from_json('{json.dumps(boundaries)}', 'ARRAY<ARRAY<BIGINT>>'), {index})"
    )


def _binary_search_steps(boundaries: Sequence[SliceBoundary]) -> list[int]:
    return [2**bit for bit in reversed(range(len(boundaries).bit_length()))]


def count_boundaries_before(boundaries: Sequence[SliceBoundary], sort_key: str) -> str:
    """Build SQL that counts the sorted ``boundaries`` before ``sort_key``.

    The expression is interpreted (no codegen), so use it only on small inputs.
    """
    steps = ", ".join(map(str, _binary_search_steps(boundaries)))
    step_lambda = f"(n, step) -> if({boundary_at(boundaries, 'n + step - 1')} < place, n + step, n)"
    return f"transform(array({sort_key}), place -> aggregate(array({steps or 0}), 0, {step_lambda}))[0]"


def binary_search_exprs(
    boundaries: Sequence[SliceBoundary], sort_col: str, count_col: str
) -> list[str]:
    """Like ``count_boundaries_before`` on ``sort_col``, but uses codegen for any boundary count.

    Each expression computes the next value of ``count_col``, which must start at 0.
    """
    if len(boundaries) <= _MAX_UNROLLED_BOUNDARIES:
        return [_unrolled_search_expr(boundaries, sort_col, 0, len(boundaries))]
    return [
        f"{count_col} + if({boundary_at(boundaries, f'{count_col} + {step - 1}')} < {sort_col}, {step}, 0)"
        for step in _binary_search_steps(boundaries)
    ]


def _unrolled_search_expr(
    boundaries: Sequence[SliceBoundary], sort_col: str, lo: int, hi: int
) -> str:
    if lo == hi:
        return str(hi)
    mid = (lo + hi) // 2
    pivot = ", ".join(f"{value}L" for value in boundaries[mid])
    right = _unrolled_search_expr(boundaries, sort_col, mid + 1, hi)
    left = _unrolled_search_expr(boundaries, sort_col, lo, mid)
    return f"if(array({pivot}) < {sort_col}, {right}, {left})"
