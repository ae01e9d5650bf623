"""Ingest raw topics into typed tables, routing invalid messages to a quarantine table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import SECONDS_PER_DAY, epoch_seconds
from cardsieve.sources.tables import AppendTable, KeyedTable
from cardsieve.sources.topics import Topic
from cardsieve.sources.wire import (
    accepted_alerts,
    accepted_transactions,
    decode_alerts,
    decode_transactions,
    get_rejected_messages,
)
from cardsieve.streaming.monitors import deduplicate_payments
from cardsieve.streaming.run import StreamRun
from cardsieve.streaming.windows import Flow, unless_empty

# A failed publisher is expected to retry within this interval.
RETRY_HORIZON_S = SECONDS_PER_DAY


def _filter_new_messages(
    table: AppendTable, messages: DataFrame, horizon_s: int
) -> DataFrame:
    """Deduplicate by ``msg_id`` and drop already stored ids, looking back only ``horizon_s``."""
    messages = messages.dropDuplicates(["msg_id"])
    if not table.folder.exists():
        return messages
    (min_arrival_s,) = messages.agg(F.min(epoch_seconds("arrived_at"))).first()
    cutoff = F.timestamp_seconds(F.lit(min_arrival_s).cast("long") - horizon_s)
    return messages.join(
        table.read().filter(F.col("arrived_at") >= cutoff), "msg_id", "left_anti"
    )


def _ingest_with_quarantine(
    run: StreamRun,
    query_name: str,
    decoded: DataFrame,
    filter_accepted: Callable[[DataFrame], DataFrame],
    target: str,
    quarantine: str,
    retry_horizon_s: int | None = None,
) -> AppendTable:
    """Write the target and quarantine tables from one query, so each message is decoded once."""
    table = AppendTable(run.spark, target, filter_accepted(decoded).schema)
    write_quarantine = run.quarantiner(quarantine)

    def write_batch(batch: DataFrame, load: str) -> bool:
        write_quarantine(get_rejected_messages(batch), load)
        accepted = filter_accepted(batch)
        if retry_horizon_s is not None:
            accepted = _filter_new_messages(table, accepted, retry_horizon_s)
        return table.append(accepted, load)

    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    run.start(
        query_name,
        Flow(decoded.withColumn("payload", rejected_payload), prepare=unless_empty),
        write_batch,
    )
    return table


def ingest_messages(
    run: StreamRun, source: Topic, target: str, quarantine: str
) -> AppendTable:
    """Append valid transaction messages, including late ones, to the history table ``target``."""
    decoded = decode_transactions(source.read_stream())
    return _ingest_with_quarantine(
        run, "history", decoded, accepted_transactions, target, quarantine
    )


def receive_alerts(
    run: StreamRun, source: Topic, target: str, quarantine: str
) -> AppendTable:
    """Append valid alert messages to ``target``, reading from the start of the topic.

    Publisher retries are deduplicated by ``msg_id``.
    """
    decoded = decode_alerts(source.read_stream())
    return _ingest_with_quarantine(
        run, "receiver", decoded, accepted_alerts, target, quarantine, RETRY_HORIZON_S
    )


def drop_resends(
    run: StreamRun, source: Topic, target: str, quarantine: str
) -> AppendTable:
    """Append on-time payments to ``target``, deduplicating resends even if their ids differ."""
    return run.append(
        "payments",
        deduplicate_payments(run.timely_payments(source, quarantine)),
        target,
    )


def quarantine_bad_messages(messages: DataFrame, quarantine: str) -> KeyedTable:
    """Quarantine invalid transaction messages with their rejection reason, keyed by ``msg_id``."""
    rejected = get_rejected_messages(decode_transactions(messages))
    table = KeyedTable(messages.sparkSession, quarantine, rejected.schema, "msg_id")
    table.merge(rejected)
    return table
