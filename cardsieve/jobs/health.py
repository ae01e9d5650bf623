"""Detector health metrics: throughput, dropped messages, backlog and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import MICROS_PER_SECOND, epoch_seconds, period_index
from cardsieve.rules import DEFAULT_THRESHOLDS
from cardsieve.sources.tables import KeyedTable
from cardsieve.sources.topics import Topic
from cardsieve.sources.wire import accepted_alerts, decode_alerts
from cardsieve.streaming.run import StreamRun


def _backlog_per_batch(
    batches: DataFrame, source: Topic, since_s: int | None
) -> DataFrame:
    """Count the messages that arrived in a later second than each batch's ``feed_clock``."""
    arrivals = (
        source.read()
        .filter(F.col("arrived_at") >= F.timestamp_seconds(F.lit(since_s).cast("long")))
        .groupBy(epoch_seconds("arrived_at").alias("second"))
        .agg(F.count("msg_id").alias("arrivals"))
    )
    batch_progress = batches.select(
        epoch_seconds("feed_clock").alias("second"), "batch_id"
    )
    backlog_window = Window.orderBy(F.desc("second")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        arrivals.unionByName(batch_progress, allowMissingColumns=True)
        .select(
            "batch_id", F.sum("arrivals").over(backlog_window).alias("backlog_messages")
        )
        .dropna()
    )


def _alerts_per_batch(
    batches: DataFrame, sink: Topic, since_us: int, window_s: int
) -> DataFrame:
    """Aggregate alerts by the batch that closed their payment's event-time window."""
    published_df = sink.read().filter(
        F.col("arrived_at") >= F.timestamp_micros(F.lit(since_us))
    )
    window_stats = (
        accepted_alerts(decode_alerts(published_df))
        .groupBy(((period_index("ts", window_s) + 1) * window_s).alias("watermark_s"))
        .agg(
            F.count("*").alias("alerts"),
            F.sum(epoch_seconds("ts").cast("double")).alias("sum_s"),
            F.min(epoch_seconds("ts")).alias("first_s"),
            F.max(F.unix_micros("arrived_at")).alias("sent_us"),
        )
    )
    closing_batch_id = F.min("batch_id").over(Window.orderBy(F.desc("watermark_s")))
    return (
        window_stats.unionByName(
            batches.select("watermark_s", "batch_id"), allowMissingColumns=True
        )
        .withColumn("batch_id", closing_batch_id)
        .groupBy("batch_id")
        .agg(
            F.sum("alerts").alias("alerts"),
            (F.sum("sum_s") / F.sum("alerts")).alias("mean_s"),
            F.min("first_s").alias("first_s"),
            F.max("sent_us").alias("sent_us"),
        )
    )


def compute_detector_health(
    run: StreamRun,
    source: Topic,
    sink: Topic,
    window_s: int = DEFAULT_THRESHOLDS.window_s,
    since_us: int = 0,
) -> DataFrame:
    """Return one row of metrics per micro-batch since ``since_us``, across all detector runs.

    * Throughput: ``messages`` read and ``messages_per_s``.
    * Dropped: ``bad_messages``, ``untimely_messages`` and ``dropped_by_watermark``, all of which
      are quarantined. The last should be zero; if not, the topic is read too far out of order.
    * Backlog: ``feed_clock`` is the latest arrival time read so far, and ``backlog_messages`` is
      the number of messages on the topic that arrived in later seconds.
    * Latency: for the ``alerts`` in the windows that the batch closed, the seconds from the payment
      to ``feed_clock``, and ``publish_delay_s`` from batch start to the last published alert.

    Messages and alerts are pre-aggregated by second or window, so their contribution to the
    unpartitioned window functions is bounded by the time range rather than the message volume.
    """
    batches = run.ledger.read().withColumn(
        "feed_clock", F.timestamp_micros("feed_clock_us")
    )
    recent_batches = batches.filter(F.col("started_us") >= since_us)
    (since_s,) = recent_batches.agg(F.min(epoch_seconds("feed_clock"))).first()
    feed_clock_s = F.col("feed_clock_us") / MICROS_PER_SECOND
    duration_s = F.col("duration_us") / MICROS_PER_SECOND
    return (
        recent_batches.join(
            _backlog_per_batch(recent_batches, source, since_s), "batch_id", "left"
        )
        .join(_alerts_per_batch(batches, sink, since_us, window_s), "batch_id", "left")
        .fillna(0, ["backlog_messages", "alerts"])
        .select(
            "batch_id",
            F.timestamp_micros("started_us").alias("started_at"),
            duration_s.alias("duration_s"),
            "messages",
            F.try_divide("messages", duration_s).alias("messages_per_s"),
            "bad_messages",
            "untimely_messages",
            "dropped_by_watermark",
            "feed_clock",
            "backlog_messages",
            "alerts",
            (feed_clock_s - F.col("mean_s")).alias("mean_latency_s"),
            (feed_clock_s - F.col("first_s")).alias("max_latency_s"),
            ((F.col("sent_us") - F.col("started_us")) / MICROS_PER_SECOND).alias(
                "publish_delay_s"
            ),
        )
    )


def record_health(
    run: StreamRun,
    source: Topic,
    sink: Topic,
    target: str,
    window_s: int = DEFAULT_THRESHOLDS.window_s,
    every_s: float = 300,
) -> KeyedTable:
    """Periodically upsert detector health metrics by ``batch_id`` until the run terminates.

    Alerts lag behind their batch, so a batch's metrics are recomputed until a later batch has
    produced alerts.
    """
    since_us = 0
    while True:
        terminated = run.wait(every_s)
        health_df = compute_detector_health(run, source, sink, window_s, since_us)
        table = KeyedTable(run.spark, target, health_df.schema, "batch_id")
        table.upsert(health_df)
        if terminated:
            return table
        batches_with_alerts = table.read().filter("alerts > 0")
        since_us = (
            batches_with_alerts.agg(F.max(F.unix_micros("started_at"))).first()[0] or 0
        )
