"""Tests for the amount of data each streaming intake task reads."""

import pytest
from pyspark.sql import functions as F

from cardsieve import schema
from cardsieve.session import cached
from cardsieve.sources.topics import FolderTopic
from cardsieve.streaming import intake
from cardsieve.streaming.run import StreamRun
from tests.support import frame, message, payload, to_tuples, make_txn


def test_only_quarantined_messages_retain_payload(spark, tmp_path, monkeypatch):
    cached_payloads = {}

    def cached_spy(df):
        cached_payloads.update(to_tuples(df, "msg_id", "payload"))
        return cached(df)

    monkeypatch.setattr("cardsieve.streaming.run.cached", cached_spy)
    valid_txn = make_txn(1, 900)
    invalid_txn = make_txn(2, 900, lat=91)
    late_txn = make_txn(3, 0)
    source = FolderTopic(spark, f"{tmp_path}/source", files_per_batch=1)
    for load_id, rows in enumerate([[valid_txn, invalid_txn], [late_txn]]):
        source.publish(
            frame(spark, map(message, rows), schema.MESSAGES_SCHEMA).coalesce(1),
            str(load_id),
        )
    with StreamRun(spark, f"{tmp_path}/checkpoint") as run:
        run.timely_payments(source, f"{tmp_path}/quarantine")
    quarantined_payloads = dict(
        to_tuples(spark.read.parquet(f"{tmp_path}/quarantine"), "msg_id", "payload")
    )
    assert quarantined_payloads == {2: payload(invalid_txn), 3: payload(late_txn)}
    assert cached_payloads == {1: None, **quarantined_payloads}


@pytest.mark.parametrize(
    "filled, sizes",
    [((0, 1), [100, 100]), ((1, 2), [100, 100]), ((0, 1, 2), [150, 150])],
)
def test_staged_files_are_limited_in_number_and_balanced(
    spark, tmp_path, filled, sizes
):
    df = spark.range(400, numPartitions=4).filter(F.expr("id div 100").isin(*filled))
    intake.limit_output_files(df, 2).write.parquet(f"{tmp_path}/staged")
    files = spark.read.parquet(f"{tmp_path}/staged").inputFiles()
    assert [spark.read.parquet(file).count() for file in files] == sizes
