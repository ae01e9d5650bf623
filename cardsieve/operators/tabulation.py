"""Helpers for building small summary tables for reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import sum_or_zero


def aggregate_to_fixed_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Aggregate ``df`` in a single pass into one row per mapping, even if ``df`` is empty."""
    structs = (
        F.struct(*(expr.alias(name) for name, expr in spec.items()))
        for spec in row_specs
    )
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def merge_counts_by_key(key: str, *count_dfs: DataFrame) -> DataFrame:
    """Merge count tables into one row per ``key``, filling missing counts with 0."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    totals = (sum_or_zero(name).alias(name) for name in unioned.columns if name != key)
    return unioned.groupBy(key).agg(*totals)
