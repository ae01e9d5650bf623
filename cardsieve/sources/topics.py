"""Topics: ordered, replayable message logs backed by Kafka or a directory.

A message is a row of ``msg_id``, ``arrived_at`` and ``payload``. A row with a null id is a
*heartbeat*, which only signals that the feed's clock has reached its ``arrived_at``. Streaming
rules buffer rows until the watermark passes them, so an idle or finished feed needs a heartbeat to
flush the remaining rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.functions.columns import ColumnOrName
from cardsieve.schema import MESSAGES_SCHEMA
from cardsieve.sources.tables import AppendTable

MAX_TIMESTAMP = datetime.max.replace(tzinfo=timezone.utc)

BYTES_PER_TASK = 64 * 2**20


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def read_stream(self) -> DataFrame:
        """Stream the topic from its earliest message, in micro-batches of bounded size."""

    def publish(self, messages: DataFrame, load_id: str) -> bool:
        """Publish ``messages``. Return False if ``load_id`` is known to be published already."""

    def publish_in_order(self, messages: DataFrame, load_id: str) -> bool:
        """Like ``publish``, but streaming consumers receive the messages in arrival order."""


def heartbeat(
    spark: SparkSession, timestamp: datetime, schema: StructType | None = None
) -> DataFrame:
    """Create a heartbeat at ``timestamp``. One at ``MAX_TIMESTAMP`` closes a topic permanently."""
    schema = schema or StructType.fromDDL(MESSAGES_SCHEMA)
    exprs = (
        F.lit(timestamp if column.name == "arrived_at" else None).cast(column.dataType)
        for column in schema
    )
    return spark.range(1, numPartitions=1).select(*exprs).toDF(*schema.names)


class FolderTopic(AppendTable):
    """Topic backed by Parquet files, which are read in write order.

    It can also hold typed rows instead of messages, using any ``schema`` that starts with an id
    column and includes ``arrived_at``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str = MESSAGES_SCHEMA,
        files_per_batch: int | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.files_per_batch = files_per_batch

    def read_stream(self) -> DataFrame:
        """Stream the topic from its earliest file."""
        self.folder.create()
        if self.files_per_batch:
            # Disable the listing cache: exhausting it yields a short batch despite pending files.
            rate_limits = {
                "maxFilesPerTrigger": self.files_per_batch,
                "maxCachedFiles": 0,
            }
        else:
            rate_limits = {
                "maxBytesPerTrigger": _default_parallelism(self.spark) * BYTES_PER_TASK
            }
        reader = self.spark.readStream.schema(self.schema)
        return reader.options(recursiveFileLookup=True, **rate_limits).parquet(
            self.folder.path
        )

    def publish(self, messages: DataFrame, load_id: str) -> bool:
        """Append ``messages`` atomically, exactly once per ``load_id``."""
        return self.append(messages, load_id)

    def publish_in_order(
        self,
        messages: DataFrame,
        load_id: str,
        files: int | None = None,
        order_by: Sequence[ColumnOrName] = (),
        encode: Callable[[DataFrame], DataFrame] | None = None,
    ) -> bool:
        """Publish rows so that streaming consumers receive them in arrival order.

        Args:
            files: Number of range partitions to write. By default Spark decides.
            order_by: Ordering columns. Defaults to ``arrived_at`` and the id column.
            encode: Row-wise conversion to messages, applied after partitioning. Anything upstream
                of the partitioning is computed twice, as Spark samples it to find range boundaries.
        """
        if self.has_load(load_id):
            return False
        order_by = order_by or ["arrived_at", self.schema.names[0]]
        partitioned_df = messages.repartitionByRange(
            *([files] if files else []), *order_by
        )
        if encode is not None:
            partitioned_df = encode(partitioned_df)
        started_ms = time.time_ns() // 1_000_000
        with self.loading(load_id) as staging_dir:
            partitioned_df.select(*self.schema.names).write.parquet(staging_dir.path)
            staging_dir.date_in_part_order(started_ms)
        return True

    def publish_history(
        self,
        df: DataFrame,
        load_id: str,
        files: int,
        order_by: Sequence[ColumnOrName] = (),
        encode: Callable[[DataFrame], DataFrame] | None = None,
    ) -> bool:
        """Publish ``df`` in order and close the topic. ``encode`` also gets the final heartbeat."""
        final_heartbeat = heartbeat(self.spark, MAX_TIMESTAMP, self.schema)
        combined_df = df.unionByName(final_heartbeat, allowMissingColumns=True)
        return self.publish_in_order(combined_df, load_id, files, order_by, encode)


def _default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    The id and arrival time come from the headers written by ``to_kafka_records``, if present.
    """

    def get_header(name: str) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == name)
        return F.get(matches, 0)["value"].cast("string")

    fallback_id = F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")
    msg_id = F.coalesce(get_header("msg_id").try_cast("bigint"), fallback_id)
    sent_at = F.timestamp_micros(get_header("arrived_at").try_cast("bigint"))
    return records.select(
        F.when(~get_header("msg_id").eqNullSafe("heartbeat"), msg_id).alias("msg_id"),
        F.coalesce(sent_at, "timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert messages to unkeyed Kafka records whose value is the UTF-8 payload."""
    header_values = {
        "msg_id": F.coalesce(F.col("msg_id").cast("string"), F.lit("heartbeat")),
        "arrived_at": F.unix_micros("arrived_at").cast("string"),
    }
    headers = (
        F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value"))
        for name, value in header_values.items()
    )
    return messages.select(
        F.col("payload").cast("binary").alias("value"),
        F.array(*headers).alias("headers"),
        *passthrough_cols,
    )


@dataclass(frozen=True)
class KafkaTopic:
    """Topic backed by Kafka. Requires Spark's Kafka connector on the classpath.

    Publishing is at-least-once, and a resent message keeps its ``msg_id``. The ``partitions``
    option sets how many of the topic's partitions ordered loads are distributed across.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return connector options to read from the earliest offsets; ``options`` override them."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return connector options for writing; ``options`` override them."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.reader_options())
        )

    def read_stream(self) -> DataFrame:
        """Stream the topic from its earliest offsets."""
        options = {
            "maxOffsetsPerTrigger": _default_parallelism(self.spark) * 500_000,
            **self.reader_options(),
        }
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame, load_id: str) -> bool:
        """Publish ``messages`` unconditionally, since Kafka does not track load ids."""
        to_kafka_records(messages).write.save(format="kafka", **self.writer_options())
        return True

    def ordered_records(self, messages: DataFrame) -> DataFrame:
        """Return Kafka records with an assigned ``partition``, sorted by arrival time.

        Kafka only preserves order within a partition, so each one is written by a single task.
        """
        partition_id = F.pmod(
            F.xxhash64("msg_id"), F.lit(int(self.options.get("partitions", 1)))
        )
        partitioned_df = messages.withColumn(
            "partition", partition_id.cast("int")
        ).repartition("partition")
        return to_kafka_records(
            partitioned_df.sortWithinPartitions("arrived_at", "msg_id"), "partition"
        )

    def publish_in_order(self, messages: DataFrame, load_id: str) -> bool:
        """Publish ``messages`` in arrival order within each partition."""
        self.ordered_records(messages).write.save(
            format="kafka", **self.writer_options()
        )
        return True


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the topic at ``kafka://host:port,host:port/name?option=value`` or a directory path."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "kafka":
        return KafkaTopic(
            spark,
            parsed_uri.netloc,
            parsed_uri.path.lstrip("/"),
            dict(parse_qsl(parsed_uri.query)),
        )
    return FolderTopic(spark, uri)
