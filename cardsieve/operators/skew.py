"""Helpers for joining to per-key lookup tables when join keys are skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.session import checkpoint_reliably, materialize_as_parquet

MAX_BROADCAST_ROWS_CONF = "spark.cardsieve.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000


def prepare_for_skewed_join(lookup: DataFrame) -> DataFrame:
    """Prepare a narrow per-key lookup table for joins on potentially skewed keys.

    The table is checkpointed, counted and broadcast if small enough. Otherwise it uses a shuffle
    join, where Spark can split skewed partitions. Spark cannot do that when an unmaterialized
    aggregation feeds the join.
    """
    checkpointed = checkpoint_reliably(lookup)
    max_rows = int(
        checkpointed.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)
        )
    )
    return (
        F.broadcast(checkpointed) if checkpointed.count() <= max_rows else checkpointed
    )


def split_hot_keys(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys.

    A key is hot if it has more than ``max_rows`` rows. The second result is None if no key is hot.
    """
    df = materialize_as_parquet(df)
    hot_keys = prepare_for_skewed_join(
        df.groupBy(key).count().filter(F.col("count") > max_rows).select(key)
    )
    if hot_keys.isEmpty():
        return df, None
    return df.join(hot_keys, key, "left_anti"), df.join(hot_keys, key)
