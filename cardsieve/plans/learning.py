"""Queries that train and apply models on the transaction archive."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.jobs.scoring import backtest_fraud_model
from cardsieve.models.ceilings import CeilingModel
from cardsieve.models.rarity import compute_anomaly_scores
from cardsieve.models.segments import build_user_profiles, with_segment
from cardsieve.plans.inputs import archive, read_valid_transactions
from cardsieve.session import new_work_dir
from cardsieve.sources.dataset import read_table

# Train/test split: backtests train on data available before this time and score later data.
CUTOFF = datetime(2024, 3, 6, tzinfo=timezone.utc)


def fraud_score_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train a fraud model on labels available before ``cutoff`` and score later transactions."""
    users, reviews = (
        read_table(spark, data_dir, name) for name in ("card_users", "txn_reviews")
    )
    model_path = new_work_dir(spark, "fraud-model")
    scores, _ = backtest_fraud_model(
        archive(spark, data_dir), users, reviews, model_path, cutoff
    )
    return scores


def unsupervised_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score per transaction and flag the top 1% as outliers."""
    return compute_anomaly_scores(
        read_valid_transactions(spark, data_dir),
        read_table(spark, data_dir, "card_users"),
    )


def spend_ceiling_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compare transactions from ``cutoff`` on with their card's predicted 95th-percentile amount."""
    txns = read_valid_transactions(spark, data_dir)
    is_before_cutoff = F.col("ts") < cutoff
    predictions = CeilingModel.fit(txns.filter(is_before_cutoff)).transform(
        txns.filter(~is_before_cutoff)
    )
    return predictions.select("txn_id", "card_id", "value", "spend_ceiling", "is_above")


def user_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by activity, over-limit rate and distance travelled."""
    return with_segment(build_user_profiles(read_valid_transactions(spark, data_dir)))
