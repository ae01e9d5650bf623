"""Start the queries of a streaming job and manage their shared lifecycle."""

from __future__ import annotations

import logging
import math
import time
from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.columns import holds
from cardsieve.operators.cleaning import MAX_DELAY_S
from cardsieve.schema import PAYMENT_FIELDS, TRANSACTION_COLUMNS
from cardsieve.session import cached, is_single_machine, using_settings
from cardsieve.sources.folders import Folder
from cardsieve.sources.tables import AppendTable
from cardsieve.sources.topics import FolderTopic, Topic
from cardsieve.streaming import intake
from cardsieve.streaming.windows import Flow, with_event_time

log = logging.getLogger(__name__)

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"
_STATE_STORE_CONFS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Takes a micro-batch's results and a load ID that is stable across retries. Returns False if that
# load was already written, in which case the DataFrame is not evaluated.
BatchWriter = Callable[[DataFrame, str], bool]
LoadHandler = Callable[[DataFrame, str], object]


def _num_state_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at one per core on one machine to cut overhead."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return min(partitions, cores) if is_single_machine(spark) else partitions


class StreamRun:
    """A single run of a streaming job, whose queries share a checkpoint directory and a trigger.

    As a context manager, it awaits its queries on exit and stops them all if one fails.
    A later run with the same checkpoint resumes where this one stopped.

    Args:
        interval_s: Trigger interval in seconds. If None, the run processes all available data
            and terminates.
        slack_s: Tolerance in seconds for reading a topic out of arrival order, e.g. when one Kafka
            partition lags behind the others. Windows stay open that much longer. Rows that arrive
            even later are quarantined.
        partitions: Number of state partitions. Fixed by the first run of a checkpoint.

    Attributes:
        queries: Started queries, keyed by name.
        ledger: Per-batch intake metrics for this run and all previous runs.
        set_aside: Number of rows quarantined in this run, by reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        interval_s: float | None = None,
        slack_s: int = 0,
        partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.checkpoint = Folder(spark, checkpoint)
        self.interval_s = interval_s
        self.slack_s = slack_s
        self.partitions = partitions or _num_state_partitions(spark)
        self.queries: dict[str, StreamingQuery] = {}
        self.ledger = intake.BatchMetricsLog(self.checkpoint / "ledger")
        self.set_aside: Counter[str] = Counter()

    def __enter__(self) -> StreamRun:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        try:
            if exc_type is None:
                self.wait()
        finally:
            self.stop()

    def require_unchanged(self, **settings: object) -> None:
        """Record ``settings`` in the checkpoint, raising if they differ from the stored values."""
        settings_dir = self.checkpoint / "settings"
        for setting, value in settings.items():
            requested = f"{setting}={value}"
            for recorded in settings_dir.names(f"{setting}="):
                if recorded != requested:
                    raise ValueError(
                        f"this checkpoint needs {recorded}; use a new one for {value}"
                    )
            (settings_dir / requested).create()

    def _as_in_first_run(self, setting: str, value: int) -> int:
        recorded = (self.checkpoint / "settings").names(f"{setting}=")
        value = int(recorded[0].partition("=")[2]) if recorded else value
        self.require_unchanged(**{setting: value})
        return value

    def wait(self, timeout_s: float = math.inf) -> bool:
        """Return whether all queries terminate within ``timeout_s``; raise as soon as one fails."""
        running, deadline = list(self.queries.values()), time.monotonic() + timeout_s
        while running and time.monotonic() < deadline:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
        return not running

    def catch_up(self) -> None:
        """Block until each query, in start order, has processed all available data."""
        for query in self.queries.values():
            # The first call may be satisfied by a trigger that polled the source before the call.
            query.processAllAvailable()
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries.values():
            query.stop()

    def _launch(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each batch, its ID and a load ID.

        The load ID is stable across retries.
        """

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # Spark disables AQE for streaming queries, but the joins on each micro-batch need it.
            with using_settings(
                batch.sparkSession,
                {_AQE_ENABLED_CONF: self.spark.conf.get(_AQE_ENABLED_CONF)},
            ):
                process_batch(batch, batch_id, f"{query_id}-{batch_id:010d}")

        writer = stream.writeStream.outputMode(mode).foreachBatch(handle_batch)
        if self.interval_s is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval_s} seconds")
        settings = {
            **_STATE_STORE_CONFS,
            "spark.sql.shuffle.partitions": self.partitions,
        }
        # A query captures its config at start, so the session's config can be restored afterwards.
        with using_settings(self.spark, settings):
            self.queries[name] = writer.start(
                checkpointLocation=(self.checkpoint / name).path
            )
        return self.queries[name]

    def start(
        self, name: str, flow: Flow, write_batch: BatchWriter, mode: str = "append"
    ) -> None:
        """Start ``flow`` and pass the results of each micro-batch to ``write_batch``."""

        def process_batch(batch: DataFrame, _batch_id: int, load_id: str) -> None:
            if flow.prepare is not None:
                with cached(batch):
                    if flow.recall is None:
                        prepared_df = flow.prepare(batch)
                    else:
                        prepared_df = flow.recall(
                            batch, self.checkpoint / name, load_id
                        )
                    if prepared_df is not None:
                        write_batch(flow.finish(prepared_df), load_id)
            elif not write_batch(flow.finish(batch), load_id):
                # State is only committed when the batch is evaluated, so force a noop write.
                batch.write.format("noop").mode("append").save()

        self._launch(name, flow.stream, process_batch, mode)

    def appender(self, path: str, pass_on: LoadHandler | None = None) -> BatchWriter:
        """Return a writer that appends each batch to the table at ``path`` exactly once.

        Args:
            pass_on: Callback invoked at least once with each written load and its ID.
        """

        def write_batch(df: DataFrame, load_id: str) -> bool:
            table = AppendTable(self.spark, path, df.schema)
            appended = table.append(df, load_id)
            if pass_on is not None:
                pass_on(table.read(load_id), load_id)
            return appended

        return write_batch

    def quarantiner(
        self, path: str, pass_on: LoadHandler | None = None
    ) -> Callable[..., bool]:
        """Return an ``appender`` for rejected rows that also reports counts by ``reason``.

        Pass precomputed ``counts`` to the writer to avoid an extra scan.
        """

        def report_counts(
            counts: Mapping[str, int] | None, df: DataFrame, load_id: str
        ) -> None:
            if counts is None:
                counts = dict(df.groupBy("reason").count().collect())
            if counts:
                log.info("set aside in %s, load %s: %s", path, load_id, dict(counts))
                self.set_aside.update(counts)
                if pass_on is not None:
                    pass_on(df, load_id)

        def write_batch(
            df: DataFrame, load_id: str, counts: Mapping[str, int] | None = None
        ) -> bool:
            if counts is not None and not counts:
                # Nothing was rejected: still write an empty load, but skip scanning the batch.
                df = df.limit(0)
            return self.appender(path, pass_on=partial(report_counts, counts))(
                df, load_id
            )

        return write_batch

    def append(
        self, name: str, flow: Flow, path: str, pass_on: LoadHandler | None = None
    ) -> AppendTable:
        """Start ``flow`` with an ``appender`` and return the output table."""
        self.start(name, flow, self.appender(path, pass_on))
        return AppendTable(self.spark, path, flow.result_schema())

    def timely_payments(
        self,
        source: Topic,
        quarantine_path: str,
        max_delay_s: int = MAX_DELAY_S,
        tap: LoadHandler | None = None,
        on_set_aside: LoadHandler | None = None,
    ) -> DataFrame:
        """Start ingesting a transaction topic and return the stream of valid, on-time rows.

        Args:
            tap: Callback for the seven payment fields of every valid message, including late ones.
            on_set_aside: Callback for each non-empty load written to ``quarantine_path``.
        """
        messages = source.read_stream()
        watermark_delay_s = max_delay_s + self.slack_s
        validated_df = intake.validate_stream(messages, max_delay_s)
        # The rule queries read at least as many files per trigger as a load contains, so a load
        # spans at most two of their batches, and Spark takes two batches to apply a new watermark.
        max_files = self._as_in_first_run(
            "staged_files", self.spark.sparkContext.defaultParallelism
        )
        schema = validated_df.select(*TRANSACTION_COLUMNS).schema.toNullable()
        staging_topic = FolderTopic(
            self.spark, (self.checkpoint / "staged").path, schema, max_files
        )
        write_quarantine = self.quarantiner(quarantine_path, on_set_aside)
        is_accepted = F.col("reason").isNull()

        def ingest_batch(batch: DataFrame, batch_id: int, load_id: str) -> None:
            started_us = time.time_ns() // 1_000
            previous_metrics = self.ledger.before(batch_id)
            classified_df = intake.with_watermark_applied(
                batch, previous_metrics.watermark_s
            )
            with cached(intake.drop_valid_payloads(classified_df)) as df:
                groups = intake.summarize_batch(df)
                metrics = intake.compute_batch_metrics(
                    groups, previous_metrics, watermark_delay_s
                )
                rejected_df = df.filter(~is_accepted).select(
                    *messages.columns, "reason"
                )
                write_quarantine(
                    rejected_df, load_id, intake.count_rejected_by_reason(groups)
                )
                nonempty_partitions = {
                    group.partition for group in groups if group.reason is None
                }
                staging_topic.publish(
                    intake.limit_output_files(
                        df.filter(is_accepted), max_files, nonempty_partitions
                    ),
                    load_id,
                )
                if tap is not None:
                    valid_df = df.filter(
                        F.col("txn_id").isNotNull() & ~holds(intake.is_bad())
                    )
                    tap(valid_df.select(*PAYMENT_FIELDS), load_id)
            duration_us = time.time_ns() // 1_000 - started_us
            self.ledger.record(
                metrics._replace(started_us=started_us, duration_us=duration_us)
            )

        query = self._launch("intake", validated_df, ingest_batch)
        if self.interval_s is None:
            query.awaitTermination()
        return with_event_time(staging_topic.read_stream(), watermark_delay_s)

    def arriving_alerts(self, source: Topic) -> DataFrame:
        """Return the valid messages of an alert topic, using arrival time as event time."""
        return intake.decode_alerts_by_arrival_time(
            source.read_stream(), MAX_DELAY_S + self.slack_s
        )
