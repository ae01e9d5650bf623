"""Tests for folder topics and Kafka record conversion. These tests do not use a broker."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cardsieve import schema
from cardsieve.sources import topics
from cardsieve.sources.folders import Folder
from cardsieve.sources.replay import ReplayConfig, replay
from tests.awkward_feed import generate_bursts
from tests.support import at, frame, to_tuples, make_txn


def read_arrival_times(path):
    return pq.read_table(path, coerce_int96_timestamp_unit="us")[
        "arrived_at"
    ].to_pylist()


def test_replay_file_mtimes_follow_arrival_order_with_final_heartbeat(spark, tmp_path):
    rows = generate_bursts(seed=7)
    for _ in range(2):
        replay(frame(spark, rows), str(tmp_path), ReplayConfig(batches=3, tasks=8))
    files = sorted(
        Path(tmp_path).rglob("part-*.parquet"), key=lambda path: path.stat().st_mtime_ns
    )
    arrivals_per_file = [sorted(read_arrival_times(path)) for path in files]
    arrival_times = [ts for file_arrivals in arrivals_per_file for ts in file_arrivals]
    assert len(files) > 3
    assert len(arrival_times) == len(rows) + 1
    assert arrival_times == sorted(arrival_times)


def test_replay_distributes_duplicate_rows_across_files(spark, tmp_path):
    rows = [make_txn(n, n) for n in range(800)] + [make_txn(400, 400)] * 800
    replay(frame(spark, rows), str(tmp_path), ReplayConfig(batches=2, tasks=4))
    assert (
        max(len(read_arrival_times(path)) for path in tmp_path.rglob("part-*.parquet"))
        < 400
    )


def test_six_digit_part_numbers_sort_last(spark, tmp_path):
    names = [
        f"part-{number:05d}-job.parquet" for number in (2, 10_001, 99_999, 100_000)
    ]
    for name in reversed(names):
        (tmp_path / name).touch()
    Folder(spark, str(tmp_path)).date_in_part_order(after_ms=10**12)
    files_by_mtime = sorted(
        tmp_path.iterdir(), key=lambda path: path.stat().st_mtime_ns
    )
    assert [path.name for path in files_by_mtime] == names


def test_ordered_records_are_sorted_within_each_kafka_partition(spark):
    messages = frame(
        spark, [(n, at(-n), f"{99 - n:02d}") for n in range(99)], schema.MESSAGES_SCHEMA
    )
    topic = topics.open_topic(spark, "kafka://one:9092/Transaction?partitions=3")
    records = to_tuples(topic.ordered_records(messages), "partition", "value")
    values_by_partition = [
        [value for partition, value in records if partition == partition_id]
        for partition_id in range(3)
    ]
    assert sum(map(len, values_by_partition)) == 99
    assert all(values and values == sorted(values) for values in values_by_partition)


def test_open_topic_parses_uris(spark):
    kafka = topics.open_topic(
        spark, "kafka://one:9092,two:9092/Anomaly?startingOffsets=latest"
    )
    assert kafka.reader_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "Anomaly",
        "startingOffsets": "latest",
        "includeHeaders": "true",
    }
    assert topics.open_topic(
        spark, "kafka://one:9092/Transaction"
    ).writer_options() == {
        "kafka.bootstrap.servers": "one:9092",
        "topic": "Transaction",
    }
    assert isinstance(
        topics.open_topic(spark, "hdfs://cluster/topic"), topics.FolderTopic
    )


def simulate_kafka_read(records):
    broker_metadata = {
        "partition": F.lit(2),
        "offset": F.expr("5L"),
        "timestamp": F.lit(at(99)),
    }
    return topics.from_kafka_records(records.withColumns(broker_metadata))


def test_messages_and_heartbeats_round_trip_through_kafka_records(spark):
    messages = [(-3, at(1.5), '{"note": "é✓"}'), (4, at(2), None), (None, at(3), None)]
    records = topics.to_kafka_records(frame(spark, messages, schema.MESSAGES_SCHEMA))
    assert to_tuples(simulate_kafka_read(records)) == messages


def test_record_without_headers_gets_id_from_partition_and_offset(spark):
    record_schema = "value BINARY, headers ARRAY<STRUCT<key STRING, value BINARY>>"
    records = frame(spark, [(b"{}", None)], record_schema)
    assert to_tuples(simulate_kafka_read(records)) == [((2 << 48) + 5, at(99), "{}")]
