"""Replay recorded data to a streaming job, with micro-batches sized to the input."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.clock import MICROS_PER_SECOND
from cardsieve.sources.folders import Folder
from cardsieve.sources.topics import BYTES_PER_TASK, FolderTopic

# Below this input size, task time is dominated by opening and committing the state store.
_MIN_BYTES_PER_TASK = 2**20
# Overlapping windows store each row several times, so state partitions get a smaller input budget.
_BYTES_PER_STATE_PARTITION = BYTES_PER_TASK // 4


class ReplayConfig(NamedTuple):
    """Micro-batch count and per-batch parallelism for a replay."""

    batches: int
    tasks: int
    state_partitions_per_task: int = 1

    @classmethod
    def for_table(cls, spark: SparkSession, path: str) -> ReplayConfig:
        """Build a config for the table at ``path`` so that each micro-batch fits the cluster."""
        size_bytes = Folder(spark, path).size_bytes()
        num_cores = spark.sparkContext.defaultParallelism
        num_batches = max(2, math.ceil(size_bytes / num_cores / BYTES_PER_TASK))
        num_tasks = min(num_cores, size_bytes // num_batches // _MIN_BYTES_PER_TASK + 1)
        partitions_per_task = math.ceil(
            size_bytes / num_batches / num_tasks / _BYTES_PER_STATE_PARTITION
        )
        return cls(num_batches, num_tasks, max(1, partitions_per_task))

    def state_partitions(self) -> int:
        """Return the state partition count, independent of the session's shuffle partitions.

        Every stateful task reports a metric for every partition, so the metrics sent to the driver
        grow quadratically with the partition count. Use only as many as a micro-batch needs.
        """
        return self.tasks * self.state_partitions_per_task


def replay(
    df: DataFrame,
    path: str,
    config: ReplayConfig,
    partition_lags_s: Sequence[int] = (0,),
) -> FolderTopic:
    """Publish the file-backed ``df`` to a closed topic that streaming jobs read in arrival order.

    Args:
        partition_lags_s: Lag of each partition in seconds, used to simulate a partitioned topic.
            Rows are hash-partitioned by ID.
    """
    topic = FolderTopic(df.sparkSession, path, df.schema.toNullable(), config.tasks)
    id_col = df.columns[0]
    lag_s = F.lit(list(partition_lags_s))[
        F.pmod(F.xxhash64(id_col), F.lit(len(partition_lags_s)))
    ]
    # Use _position as a tiebreaker so that a large run of duplicates can be split across files.
    sort_keys = [
        F.unix_micros("arrived_at") + lag_s.cast("long") * MICROS_PER_SECOND,
        id_col,
        "_position",
    ]
    indexed_df = df.withColumn("_position", F.monotonically_increasing_id())
    topic.publish_history(
        indexed_df, "replay", config.batches * config.tasks, sort_keys
    )
    return topic
