"""Test which messages an archive replay publishes and at what stage they are encoded."""

from cardsieve.jobs.rehearsal import replay_archive
from cardsieve.sources.replay import ReplayConfig
from cardsieve.sources.topics import MAX_TIMESTAMP, FolderTopic
from cardsieve.sources.wire import encode_transactions
from tests.support import assert_same_rows, frame, to_tuples, make_txn


def test_transactions_are_range_partitioned_before_encoding(
    spark, tmp_path, monkeypatch
):
    df_class = type(spark.range(0))
    encoded_row_counts = []
    original_repartition_by_range = df_class.repartitionByRange

    def spy_repartition_by_range(df, *keys):
        encoded_row_counts.append(df.filter("payload IS NOT NULL").count())
        return original_repartition_by_range(df, *keys)

    monkeypatch.setattr(df_class, "repartitionByRange", spy_repartition_by_range)
    valid_rows = [
        make_txn(None, 5),
        *(make_txn(n, 100 - n, lag=n % 3 * 90) for n in range(20)),
    ]
    invalid_rows = [
        make_txn(30, 0)._replace(card_id=None),
        make_txn(31, 0)._replace(ts=None),
        make_txn(32, 0, lat=91),
    ]
    replay_archive(
        frame(spark, [*valid_rows, *invalid_rows, *valid_rows[:5]]).coalesce(1),
        str(tmp_path),
        ReplayConfig(2, 1),
    )
    assert encoded_row_counts == [0]

    published_df = FolderTopic(spark, f"{tmp_path}/transactions").read()
    expected = to_tuples(encode_transactions(frame(spark, valid_rows)))
    assert_same_rows(published_df, [*expected, (None, MAX_TIMESTAMP, None)])
    first_df, second_df = (
        spark.read.parquet(path) for path in sorted(published_df.inputFiles())
    )
    assert max(to_tuples(first_df, "arrived_at")) < min(
        to_tuples(second_df, "arrived_at")
    )
