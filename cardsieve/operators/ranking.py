"""Find the exact top fraction of a table without ranking all rows in a single task."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardsieve.session import checkpoint_reliably

_RANK_ACCURACY = 1_000


def get_nth_row(df: DataFrame, n: int, *order_by: Column) -> Row:
    """Return the ``n``-th sorted row (1-based), collecting only it and per-partition statistics."""
    ranked = checkpoint_reliably(
        df.orderBy(*order_by).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        ranked.groupBy("_partition").agg(F.min("_place"), F.count("*")).collect()
    )
    offset = n - 1
    for _, first_row_id, row_count in sorted(partition_stats):
        if offset < row_count:
            matched = ranked.filter(F.col("_place") == first_row_id + offset)
            return matched.select(*df.columns).collect()[0]
        offset -= row_count
    raise IndexError(f"the table has fewer than {n} rows")


def with_top_flag(
    df: DataFrame, name: str, score_col: str, tiebreak_col: str, share: float
) -> DataFrame:
    """Flag exactly the highest-scoring ``share`` of rows, rounding the row count up.

    Ties are broken by ascending ``tiebreak_col``. An approximate quantile filters out most rows
    first, so only the top candidates are sorted. The input is scanned three times, so it should be
    materialized or cheap to compute.
    """
    prefilter_quantile = max(0.0, 1 - share - 2 / _RANK_ACCURACY)
    row_count, score_lower_bound = df.agg(
        F.count("*"), F.percentile_approx(score_col, prefilter_quantile, _RANK_ACCURACY)
    ).first()
    top_n = math.ceil(row_count * Fraction(str(share)))
    if top_n == 0:
        return df.withColumn(name, F.lit(False))
    candidates = df.select(score_col, tiebreak_col).filter(
        F.col(score_col) >= score_lower_bound
    )
    cutoff_score, cutoff_tiebreak = get_nth_row(
        candidates, top_n, F.desc(score_col), F.asc(tiebreak_col)
    )
    wins_tiebreak = (F.col(score_col) == cutoff_score) & (
        F.col(tiebreak_col) <= cutoff_tiebreak
    )
    return df.withColumn(name, (F.col(score_col) > cutoff_score) | wins_tiebreak)
