"""Ingestion for the streaming rules: decode, validate, and quarantine invalid or untimely rows.

Spark silently drops rows behind the watermark. Ingestion therefore runs as a separate query that
tracks the watermark across micro-batches, quarantines those rows, and stages the rest for the
rules. Each message is decoded once and is either evaluated or quarantined.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardsieve.functions.clock import epoch_seconds
from cardsieve.operators.cleaning import MAX_DELAY_S, invalid_reason, untimely_reason
from cardsieve.schema import ALERT_FIELDS
from cardsieve.sources.folders import Folder
from cardsieve.sources.topics import MAX_TIMESTAMP
from cardsieve.sources.wire import decode_alerts, decode_transactions
from cardsieve.streaming.windows import with_event_time

UNTIMELY_REASONS = ("early", "late")
BEHIND_WATERMARK = "behind_watermark"


class BatchMetrics(NamedTuple):
    """Ingestion metrics for one micro-batch. Timestamps ending in ``_us`` are epoch microseconds.

    Attributes:
        feed_clock_us: Latest arrival time seen so far.
        watermark_s: Watermark in epoch seconds. Older payments in later batches are quarantined.
    """

    batch_id: int = -1
    started_us: int = 0
    duration_us: int = 0
    messages: int = 0
    bad_messages: int = 0
    untimely_messages: int = 0
    dropped_by_watermark: int = 0
    feed_clock_us: int | None = None
    watermark_s: int | None = None


class BatchMetricsLog:
    """Log of an ingestion query's metrics, written at the end of each micro-batch."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @staticmethod
    def _name(batch_id: int) -> str:
        return f"{batch_id:010d}.json"

    def record(self, metrics: BatchMetrics) -> None:
        """Write a batch's metrics, unless a previous attempt already wrote them."""
        filename = self._name(metrics.batch_id)
        if not (self.folder / filename).exists():
            with self.folder.publishing(filename) as staging_file:
                staging_file.write_text(json.dumps(metrics._asdict()))

    def before(self, batch_id: int) -> BatchMetrics:
        """Return the metrics of the previous batch."""
        if batch_id == 0:
            return BatchMetrics()
        return BatchMetrics(
            **json.loads((self.folder / self._name(batch_id - 1)).read_text())
        )

    def read(self) -> DataFrame:
        """Read the log as a DataFrame with one row per batch."""
        self.folder.create()
        schema = ", ".join(f"{name} BIGINT" for name in BatchMetrics._fields)
        return self.folder.spark.read.schema(schema).json(self.folder.path)


def _heartbeat_time() -> Column:
    """Return a heartbeat's event time.

    The final heartbeat is shifted past ``MAX_TIMESTAMP`` so it also closes that last day's windows.
    """
    arrived_at = F.col("arrived_at")
    return F.when(arrived_at < MAX_TIMESTAMP, arrived_at).otherwise(
        arrived_at + F.expr("INTERVAL 10 YEARS")
    )


def is_bad() -> Column:
    """Return whether a row was rejected for invalid content rather than for its timing."""
    return ~F.col("reason").isin(*UNTIMELY_REASONS, BEHIND_WATERMARK)


def validate_stream(stream_df: DataFrame, max_delay_s: int = MAX_DELAY_S) -> DataFrame:
    """Add a rejection ``reason`` (null if valid) to transaction messages or typed transactions.

    A row is on time if it arrives at or after its event time, with a delay under ``max_delay_s``.
    When a feed is read in arrival order, on-time rows are never behind the watermark, so acceptance
    does not depend on batch boundaries. A producer whose clock runs ahead also cannot advance the
    watermark past valid rows.
    """
    if "payload" in stream_df.columns:
        txns = decode_transactions(stream_df).withColumn("txn_id", F.col("msg_id"))
    else:
        txns = stream_df.withColumn("reason", invalid_reason())
    is_heartbeat = F.col("txn_id").isNull()
    return txns.withColumns(
        {
            "reason": F.when(
                ~is_heartbeat, F.coalesce("reason", untimely_reason(max_delay_s))
            ),
            "ts": F.when(is_heartbeat, _heartbeat_time()).otherwise(F.col("ts")),
        }
    )


def with_watermark_applied(
    validated_df: DataFrame, watermark_s: int | None
) -> DataFrame:
    """Set a rejection reason on otherwise valid payments that are behind the watermark."""
    if watermark_s is None:
        return validated_df
    is_behind = F.col("txn_id").isNotNull() & (epoch_seconds("ts") < watermark_s)
    return validated_df.withColumn(
        "reason", F.coalesce("reason", F.when(is_behind, BEHIND_WATERMARK))
    )


def drop_valid_payloads(validated_df: DataFrame) -> DataFrame:
    """Null out valid rows' payloads, which dominate row size and are only needed in quarantine."""
    if "payload" not in validated_df.columns:
        return validated_df
    return validated_df.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def limit_output_files(
    df: DataFrame, max_files: int, nonempty_partitions: set[int] | None = None
) -> DataFrame:
    """Repartition a cached ``df`` if needed so that it writes at most ``max_files`` files.

    Avoids ``coalesce``, which would merge full partitions instead of the empty ones that a scan
    often produces.

    Args:
        nonempty_partitions: Ids of the partitions that contain rows, if already known.
    """
    if nonempty_partitions is None:
        nonempty_partitions = {
            partition_id
            for (partition_id,) in df.select(F.spark_partition_id())
            .distinct()
            .collect()
        }
    # The first partition writes a file even if it is empty.
    return (
        df if len(nonempty_partitions | {0}) <= max_files else df.repartition(max_files)
    )


def summarize_batch(validated_df: DataFrame) -> list[Row]:
    """Aggregate a batch in a single pass, returning one row per ``partition`` and ``reason``."""
    arrival_us = F.when(F.col("txn_id").isNotNull(), F.unix_micros("arrived_at"))
    return (
        validated_df.groupBy(F.spark_partition_id().alias("partition"), "reason")
        .agg(
            F.count("txn_id").alias("messages"),
            F.max(arrival_us).alias("last_arrival_us"),
            F.max(epoch_seconds("ts")).alias("last_second"),
        )
        .withColumn("is_bad", is_bad())
        .collect()
    )


def count_rejected_by_reason(summary: Sequence[Row]) -> Counter[str]:
    """Count rejected messages by reason from the output of ``summarize_batch``."""
    counts: Counter[str] = Counter()
    for row in summary:
        if row.reason is not None:
            counts[row.reason] += row.messages
    return counts


def _max_timestamp(
    timestamps: Iterable[int | None], current_max: int | None
) -> int | None:
    return max(
        (ts for ts in (*timestamps, current_max) if ts is not None), default=None
    )


def compute_batch_metrics(
    summary: Sequence[Row], previous: BatchMetrics, watermark_delay_s: int
) -> BatchMetrics:
    """Compute a batch's metrics from the output of ``summarize_batch``.

    The feed clock and watermark advance from their values in ``previous``.
    """
    rejected_counts = count_rejected_by_reason(summary)
    event_times_s = (row.last_second for row in summary if row.reason is None)
    watermarks_s = (ts - watermark_delay_s for ts in event_times_s if ts is not None)
    return BatchMetrics(
        batch_id=previous.batch_id + 1,
        messages=sum(row.messages for row in summary),
        bad_messages=sum(row.messages for row in summary if row.is_bad),
        untimely_messages=sum(rejected_counts[reason] for reason in UNTIMELY_REASONS),
        dropped_by_watermark=rejected_counts[BEHIND_WATERMARK],
        feed_clock_us=_max_timestamp(
            (row.last_arrival_us for row in summary), previous.feed_clock_us
        ),
        watermark_s=_max_timestamp(watermarks_s, previous.watermark_s),
    )


def decode_alerts_by_arrival_time(
    messages: DataFrame, delay_s: int = MAX_DELAY_S
) -> DataFrame:
    """Return a stream's valid alerts and heartbeats, using arrival time as event time."""
    valid_df = decode_alerts(messages).filter(
        F.col("reason").isNull() | F.col("msg_id").isNull()
    )
    event_time = F.when(F.col("msg_id").isNull(), _heartbeat_time()).otherwise(
        F.col("arrived_at")
    )
    return with_event_time(
        valid_df.select("msg_id", *ALERT_FIELDS, "arrived_at"), delay_s, event_time
    )
