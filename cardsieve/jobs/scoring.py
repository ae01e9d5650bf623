"""Train the fraud model and use it to score historical and streaming payments."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.models.fraud import (
    QualityMetrics,
    evaluate_scores,
    train_fraud_model,
    build_training_examples,
)
from cardsieve.models.signals import (
    SIGNAL_LOOKBACK_S,
    SIGNALS,
    with_leg_signals,
    with_signals,
)
from cardsieve.operators.cleaning import filter_valid_rows
from cardsieve.schema import TRANSACTION_COLUMNS
from cardsieve.session import materialize_as_parquet
from cardsieve.sources.tables import AppendTable
from cardsieve.sources.topics import Topic
from cardsieve.sources.wire import encode_alerts
from cardsieve.streaming.run import StreamRun
from cardsieve.streaming.travel import (
    compute_batch_legs,
    sample_payments,
    windows_with_origins,
)
from cardsieve.streaming.windows import DUE_COL, WindowSpan

log = logging.getLogger(__name__)

FRAUD_LABEL = "Likely fraud"
MIN_ALERT_SCORE = 0.5


def compute_history_signals(archive: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``txn_id``, ``user_id``, ``ts`` and the fraud signals for each valid transaction."""
    return with_signals(filter_valid_rows(archive), users).select(
        "txn_id", "user_id", "ts", *SIGNALS
    )


def train_and_save(
    signals: DataFrame,
    verdicts: DataFrame,
    model_path: str,
    cutoff: datetime | None = None,
) -> None:
    """Train on the verdicts known before ``cutoff`` and save the model to a new path."""
    train_fraud_model(build_training_examples(signals, verdicts, cutoff)).save(
        model_path
    )


def backtest_fraud_model(
    archive: DataFrame,
    users: DataFrame,
    verdicts: DataFrame,
    model_path: str,
    cutoff: datetime,
) -> tuple[DataFrame, QualityMetrics]:
    """Train as of ``cutoff``, score later payments with the saved model, and evaluate the scores.

    The holdout metrics are also written as JSON to the model's ``quality`` subdirectory.
    """
    signals = materialize_as_parquet(compute_history_signals(archive, users))
    train_and_save(signals, verdicts, model_path, cutoff)
    holdout = signals.filter(F.col("ts") >= cutoff)
    scores = (
        PipelineModel.load(model_path)
        .transform(holdout)
        .select("txn_id", "user_id", "score")
    )
    metrics = evaluate_scores(scores, verdicts)
    log.info("model %s on the verdicts since %s: %s", model_path, cutoff, metrics)
    report = archive.sparkSession.range(1).select(F.lit(json.dumps(asdict(metrics))))
    report.write.text(f"{model_path}/quality")
    return scores, metrics


def score_live(
    run: StreamRun,
    source: Topic,
    sink: Topic,
    target: str,
    quarantine: str,
    *,
    model_path: str,
    users: DataFrame,
    saved: DataFrame | None = None,
    min_score: float = MIN_ALERT_SCORE,
) -> AppendTable:
    """Append each on-time payment's score to ``target`` and publish high scores as alerts."""
    model = PipelineModel.load(model_path)

    def score_batch(batch: DataFrame) -> DataFrame:
        sample = sample_payments(batch)
        scored = model.transform(
            with_leg_signals(compute_batch_legs(batch, sample), users, sample).filter(
                DUE_COL
            )
        )
        is_alert = (F.col("score") >= min_score).alias("is_alert")
        return scored.select(*TRANSACTION_COLUMNS, "score", is_alert)

    def publish_alerts(scores: DataFrame, load: str) -> None:
        alerts = scores.filter("is_alert").withColumn("anomaly", F.lit(FRAUD_LABEL))
        sink.publish(encode_alerts(alerts), load)

    span = WindowSpan(SIGNAL_LOOKBACK_S, before_s=SIGNAL_LOOKBACK_S)
    windows = windows_with_origins(run.timely_payments(source, quarantine), span, saved)
    return run.append(
        "scoring", windows.then(score_batch), target, pass_on=publish_alerts
    )
