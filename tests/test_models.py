"""Tests for model accuracy on held-out data and the absence of look-ahead leakage."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cardsieve import schema
from cardsieve.jobs import scoring
from cardsieve.models.ceilings import CeilingModel
from cardsieve.models.fraud import QualityMetrics
from cardsieve.models.rarity import RarityModel
from cardsieve.models.segments import build_user_profiles, with_segment
from cardsieve.models.signals import log_limit_use
from cardsieve.operators.ranking import with_top_flag
from cardsieve.plans import learning, live
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.inputs import archive, read_valid_transactions
from cardsieve.session import using_settings
from cardsieve.sources.dataset import read_table
from cardsieve.sources.replay import ReplayConfig, replay
from cardsieve.sources.topics import FolderTopic
from cardsieve.streaming.run import StreamRun
from tests.awkward_feed import generate_bursts
from tests.brute_force import in_order
from tests.support import assert_same_rows, at, frame, ids, records, to_tuples, make_txn


def table(df):
    return pd.DataFrame(records(df))


def area_under_roc(scores_pdf, verdicts):
    labelled_pdf = scores_pdf.merge(
        table(verdicts.select("txn_id", "is_fraud").dropna())
    )
    is_fraud = labelled_pdf["is_fraud"]
    return (
        labelled_pdf["score"].rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2
    ) / (~is_fraud).sum()


@pytest.fixture(scope="module")
def verdicts(spark, sample_dir):
    return read_table(spark, sample_dir, "txn_reviews")


@pytest.fixture(scope="module")
def users(spark, sample_dir):
    return read_table(spark, sample_dir, "card_users")


@pytest.fixture(scope="module")
def backtest(spark, sample_dir, users, verdicts, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("fraud") / "model")
    txns_df = archive(spark, sample_dir)
    return model_path, *scoring.backtest_fraud_model(
        txns_df, users, verdicts, model_path, learning.CUTOFF
    )


def test_signals_are_finite_and_ignore_future_transactions(spark, awkward_dir):
    users_df = read_table(spark, awkward_dir, "card_users")
    rows = in_order(
        [*generate_bursts(seed=14), make_txn(9_000, 0, value=1.7e308, limit=5e-324)]
    )
    prefix_signals, all_signals = (
        to_tuples(
            scoring.compute_history_signals(frame(spark, subset), users_df).drop("ts")
        )
        for subset in (rows[:333], rows)
    )
    assert set(prefix_signals) < set(all_signals)
    assert all(math.isfinite(signal) for row in all_signals for signal in row)


def test_fraud_model_auc_on_holdout_data(spark, sample_dir, verdicts, backtest):
    _, scores_df, metrics = backtest
    scores_pdf = table(scores_df)
    holdout_df = read_valid_transactions(spark, sample_dir).where(
        F.col("ts") >= learning.CUTOFF
    )
    assert sorted(scores_pdf["txn_id"]) == ids(holdout_df.distinct())
    assert scores_pdf["score"].between(0, 1).all()
    assert area_under_roc(scores_pdf, verdicts) > 0.85
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(scores_pdf, verdicts), abs=0.005
    )


def test_verdicts_after_cutoff_do_not_affect_scores(
    spark, sample_dir, users, verdicts, backtest, tmp_path
):
    is_after_cutoff = F.col("reviewed_at") >= learning.CUTOFF
    flipped_df = verdicts.withColumn(
        "is_fraud", F.col("is_fraud") != is_after_cutoff
    ).repartition(3)
    scores_df, _ = scoring.backtest_fraud_model(
        archive(spark, sample_dir),
        users,
        flipped_df,
        str(tmp_path / "model"),
        learning.CUTOFF,
    )
    assert_same_rows(scores_df, backtest[1])


@pytest.mark.parametrize("known, score", [([], 0.0), ([(1, True, at(1))], 1.0)])
def test_fraud_model_scores_with_minimal_training_data(
    spark, users, tmp_path, known, score
):
    txns_df = frame(spark, [make_txn(1, 0), make_txn(2, 10)])
    verdicts = frame(spark, known, schema.VERDICTS_SCHEMA)
    model_path = str(tmp_path / "model")
    scores_df, metrics = scoring.backtest_fraud_model(
        txns_df, users, verdicts, model_path, at(5)
    )
    assert to_tuples(scores_df) == [(2, 1, score)]
    assert metrics == QualityMetrics(0, 0, None)


def test_streaming_scores_match_batch_scores(spark, users, backtest, tmp_path):
    txns_df = frame(spark, generate_bursts(seed=15, lags=(0, 1, 30, 59)))
    source = replay(txns_df, f"{tmp_path}/source", ReplayConfig(batches=2, tasks=8))
    sink = FolderTopic(spark, f"{tmp_path}/sink")
    settings = {"model_path": backtest[0], "users": users, "min_score": 0.3}
    with StreamRun(spark, f"{tmp_path}/checkpoint") as run:
        stored_scores = scoring.score_live(
            run, source, sink, f"{tmp_path}/scores", f"{tmp_path}/bad", **settings
        )
    expected_df = PipelineModel.load(backtest[0]).transform(
        scoring.compute_history_signals(txns_df, users)
    )
    assert_same_rows(
        stored_scores.read().select("txn_id", "score"),
        expected_df.select("txn_id", "score"),
    )
    assert 0 < sink.read().count() == expected_df.where(F.col("score") >= 0.3).count()


def test_streaming_scores_all_on_time_messages_with_low_alert_rate(
    spark, sample_dir, run_sql, monkeypatch
):
    cutoffs = []
    original_train = scoring.train_and_save
    monkeypatch.setattr(
        scoring,
        "train_and_save",
        lambda *args: cutoffs.append(args[3]) or original_train(*args),
    )
    scores_pdf = table(live.stream_fraud_scoring(spark, sample_dir))
    first_arrival = run_sql("SELECT min(arrived_at) FROM txn_messages", sample_dir)
    assert [tuple(cutoffs)] == to_tuples(first_arrival)
    on_time_txns = run_sql(
        f"WITH {sql.TIMELY_MESSAGES_CTE} SELECT txn_id FROM txns", sample_dir
    )
    assert sorted(scores_pdf["msg_id"]) == sorted(on_time_txns["txn_id"].to_pylist())
    assert 0.002 < scores_pdf["is_alert"].mean() < 0.1


def test_unsupervised_anomaly_score_ranks_fraud_higher(spark, sample_dir, verdicts):
    scores_pdf = table(learning.unsupervised_anomaly_score(spark, sample_dir))
    ranked_pdf = scores_pdf.sort_values(["score", "txn_id"], ascending=[False, True])
    assert sorted(scores_pdf["txn_id"]) == ids(
        read_valid_transactions(spark, sample_dir).distinct()
    )
    assert list(ranked_pdf["is_outlier"]) == [
        n < len(scores_pdf) / 100 for n in range(len(scores_pdf))
    ]
    assert np.isfinite(scores_pdf["score"]).all()
    assert area_under_roc(scores_pdf, verdicts) > 0.8


@pytest.mark.parametrize("size, wanted", [(0, 0), (1, 1), (700, 49), (701, 50)])
def test_top_flag_selects_exact_fraction_with_ties(spark, size, wanted):
    scores_df = spark.range(size, numPartitions=3).withColumn("score", F.col("id") % 2)
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        top_df = with_top_flag(scores_df, "top", "score", "id", share=0.07).where("top")
    assert ids(top_df, "id") == sorted(range(size), key=lambda n: -(n % 2))[:wanted]


def test_per_card_ceilings_outperform_global_ratio_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    txns_pdf = (
        read_valid_transactions(spark, data_dir)
        .distinct()
        .where("card_limit > 0")
        .toArrow()
        .to_pandas()
    )
    train_pdf = txns_pdf[txns_pdf["ts"] < learning.CUTOFF]
    holdout_pdf = (
        learning.spend_ceiling_model(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(txns_pdf)
    )

    def pinball_loss(ceiling):
        residual = holdout_pdf["value"] - ceiling
        return np.maximum(0.95 * residual, -0.05 * residual).sum()

    global_ratio = (train_pdf["value"] / train_pdf["card_limit"]).quantile(0.95)
    assert len(train_pdf) + len(holdout_pdf) == len(txns_pdf)
    assert holdout_pdf["is_above"].equals(
        holdout_pdf["value"] > holdout_pdf["spend_ceiling"]
    )
    assert 0.035 < holdout_pdf["is_above"].mean() < 0.07
    assert pinball_loss(holdout_pdf["spend_ceiling"]) < 0.95 * pinball_loss(
        global_ratio * holdout_pdf["card_limit"]
    )


def test_rarity_score_does_not_saturate_on_extreme_values(spark):
    counts_and_values = [
        *[(1, 0.5)] * 50,
        (20, 0.5),
        (20_000, 0.5),
        (1, 10),
        (1, 10**6),
    ]
    signals_df = frame(spark, counts_and_values, "recent_txns DOUBLE, value DOUBLE")
    signals_df = signals_df.withColumn("card_limit", F.lit(1.0)).withColumn(
        "use", log_limit_use()
    )
    model = RarityModel.fit(signals_df, ["recent_txns", "use"])
    baseline, burst, extreme_burst, over_limit, extreme_over_limit = (
        s for (s,) in to_tuples(signals_df.select(model.score()))[-5:]
    )
    assert baseline < burst < extreme_burst
    assert baseline < over_limit < extreme_over_limit


def test_ceilings_adapt_to_spend_far_above_card_limit(spark):
    def make_txns(first_id):
        return [
            make_txn(first_id + n, n, card=n % 2, value=(2_000, 90_000)[n % 2])
            for n in range(200)
        ]

    predictions_df = CeilingModel.fit(frame(spark, make_txns(0))).transform(
        frame(spark, make_txns(200))
    )
    ceilings = dict(to_tuples(predictions_df, "card_id", "spend_ceiling"))
    assert ceilings == pytest.approx({0: 2_000, 1: 90_000}, rel=0.15)


def test_ceiling_defaults_to_card_limit_without_history(spark):
    model = CeilingModel.fit(frame(spark, [make_txn(1, 0, limit=0)]))
    predictions_df = model.transform(
        frame(spark, [make_txn(2, 5), make_txn(3, 5, limit=0)])
    )
    assert to_tuples(predictions_df, "txn_id", "spend_ceiling", "is_above") == [
        (2, 100.0, True)
    ]


def assign_clusters(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def compute_centroids(points, labels):
    return pd.DataFrame(points).groupby(labels).mean().to_numpy()


def spread(points, labels):
    return (
        ((points - pd.DataFrame(points).groupby(labels).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def test_segments_converge_with_inertia_close_to_reference_kmeans(
    spark, sample_dir, run_sql
):
    segments_df = learning.user_behaviour_segments(spark, sample_dir)
    profiles_sql = f"""WITH {sql.TXNS_CTE}
        SELECT t.user_id, count(*), avg((t.value > t.card_limit)::INT),
               coalesce(sum(distance_km), 0)
        FROM txns t LEFT JOIN {sql.legs("txns")} USING (txn_id) GROUP BY t.user_id"""
    assert_same_rows(segments_df.drop("segment"), run_sql(profiles_sql, sample_dir))

    segments_pdf = table(segments_df)
    points = np.c_[
        np.log(segments_pdf.txns),
        segments_pdf.over_limit_share,
        np.log1p(segments_pdf.travelled_km),
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = segments_pdf.segment.to_numpy()
    rng = np.random.default_rng(16)
    reference_inertias = []
    for _ in range(20):
        reference_labels = assign_clusters(points, rng.choice(points, 5, replace=False))
        for _ in range(30):
            reference_labels = assign_clusters(
                points, compute_centroids(points, reference_labels)
            )
        reference_inertias.append(spread(points, reference_labels))
    assert set(labels) == set(range(5))
    assert (
        assign_clusters(points, compute_centroids(points, labels)) == labels
    ).mean() > 0.97
    assert spread(points, labels) < 1.2 * min(reference_inertias)


def test_fewer_users_than_segments(spark):
    txns_df = frame(
        spark, [make_txn(1, 0), make_txn(2, 0, user=2), make_txn(3, 0, user=3, value=1)]
    )
    segment_by_user = dict(
        to_tuples(
            with_segment(build_user_profiles(txns_df), attempts=1), "user_id", "segment"
        )
    )
    assert segment_by_user[1] == segment_by_user[2] != segment_by_user[3]
