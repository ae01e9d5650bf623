"""Batch and streaming inputs shared by the predefined queries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.cleaning import filter_valid_rows
from cardsieve.session import new_work_dir
from cardsieve.sources.dataset import TABLE_SCHEMAS, read_table, table_path
from cardsieve.sources.replay import ReplayConfig, replay
from cardsieve.sources.topics import FolderTopic
from cardsieve.streaming.run import StreamRun


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transaction archive."""
    return read_table(spark, data_dir, "card_txns")


def read_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction archive and filter out invalid rows."""
    return filter_valid_rows(archive(spark, data_dir))


@contextmanager
def streaming(
    spark: SparkSession,
    data_dir: str,
    table: str,
    in_order: bool = True,
    trails_s: Sequence[int] = (0,),
) -> Iterator[tuple[StreamRun, FolderTopic, str]]:
    """Yield a ``StreamRun``, a source topic that streams ``table``, and a new work directory.

    Exiting the context blocks until the whole table has been processed.

    Args:
        in_order: Whether to replay rows in arrival order. If false, read the table's files directly.
        trails_s: Lag of each topic partition in seconds. The run tolerates the maximum lag.
    """
    work_dir = new_work_dir(spark, f"streamed-{table}")
    source_path = table_path(data_dir, table)
    replay_config = ReplayConfig.for_table(spark, source_path)
    if in_order:
        source = replay(
            read_table(spark, data_dir, table),
            f"{work_dir}/topic",
            replay_config,
            trails_s,
        )
    else:
        source = FolderTopic(spark, source_path, TABLE_SCHEMAS[table])
    run_options = {
        "slack_s": max(trails_s),
        "partitions": replay_config.state_partitions(),
    }
    with StreamRun(spark, f"{work_dir}/checkpoint", **run_options) as run:
        yield run, source, work_dir
