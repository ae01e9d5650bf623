"""As-of join: match each row to the latest transaction at or before its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.timeline import Timeline


def as_of_join(
    df: DataFrame, txns: DataFrame, key: str, row_id: str, name: str
) -> DataFrame:
    """Add a struct column ``name`` with the key's latest transaction at or before each row's ``ts``.

    The struct is null if there is no match, or if the join key or timestamp is null. Both inputs
    are unioned into one timeline, which avoids the fan-out of a range join.

    Args:
        row_id: Name of an integer column that is unique in ``df``.
    """
    # Double the timestamps so each left row can sort just after transactions with the same ts.
    sort_time = F.unix_micros("ts") * 2
    txn_struct = F.struct(
        *dict.fromkeys(("ts", "txn_id", *txns.drop(key).columns))
    ).alias(name)
    right = txns.select(
        key, "txn_id", F.timestamp_micros(sort_time).alias("_at"), txn_struct
    )
    can_match = F.col(key).isNotNull() & F.col("ts").isNotNull()
    left = df.filter(can_match).select(
        key,
        F.col(row_id).alias("txn_id"),
        F.timestamp_micros(sort_time + 1).alias("_at"),
        F.struct(*df.columns).alias("_row"),
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    timeline = Timeline.of(combined, key, clock="_at")
    return (
        timeline.with_running_max(combined, name, F.col(name))
        .filter(F.col("_row").isNotNull())
        .select("_row.*", name)
        .unionByName(df.filter(~can_match), allowMissingColumns=True)
    )
