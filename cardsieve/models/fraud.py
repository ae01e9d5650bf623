"""Supervised fraud scoring model trained on analyst verdicts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.draws import DEFAULT_SEED
from cardsieve.models.signals import SIGNALS
from cardsieve.session import checkpoint_reliably

_EXAMPLE_BYTES = 8 * (len(SIGNALS) + 2)
_SMALLEST_PARTITION_BYTES = 2 * 2**20
_LARGEST_PARTITION_BYTES = 128 * 2**20


@dataclass(frozen=True)
class QualityMetrics:
    """Evaluation metrics for fraud scores. ROC AUC is None unless both classes are present."""

    verdicts: int
    frauds: int
    area_under_roc: float | None


def build_training_examples(
    signals: DataFrame, verdicts: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Return transactions labeled by verdict, using only data known before ``cutoff`` if given."""
    labeled = verdicts.filter(F.col("is_fraud").isNotNull())
    if cutoff is not None:
        labeled = labeled.filter(F.col("reviewed_at") < cutoff)
        signals = signals.filter(F.col("ts") < cutoff)
    label = F.col("is_fraud").cast("double").alias("label")
    return signals.join(labeled, "txn_id").select("txn_id", *SIGNALS, label)


def num_training_partitions(num_examples: int) -> int:
    """Return the partition count: up to 64 small partitions for parallelism, then larger ones."""
    num_bytes = num_examples * _EXAMPLE_BYTES
    return (
        max(
            min(num_bytes // _SMALLEST_PARTITION_BYTES, 63),
            num_bytes // _LARGEST_PARTITION_BYTES,
        )
        + 1
    )


def train_fraud_model(examples: DataFrame, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Train a model that adds ``score``, the fraud rate among similar training examples.

    A random forest captures feature interactions: distance from home alone may just be a holiday,
    but is suspicious combined with rapid transactions. With no examples, every score is zero.
    """
    examples = checkpoint_reliably(examples)
    num_examples = examples.count()
    if num_examples == 0:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0D AS score FROM __THIS__")]
        )
    # Randomize trees by feature subsampling only. Bootstrapping could give a tree an empty sample.
    forest = RandomForestRegressor(
        predictionCol="score",
        numTrees=24,
        maxDepth=6,
        minInstancesPerNode=3,
        featureSubsetStrategy="onethird",
        bootstrap=False,
        seed=seed,
    )
    assembler = VectorAssembler(inputCols=list(SIGNALS), outputCol="features")
    pipeline = Pipeline(stages=[assembler, forest])
    # Split candidates are sampled by row position, so fix partitioning and order for reproducibility.
    num_partitions = num_training_partitions(num_examples)
    return pipeline.fit(
        examples.repartition(num_partitions, "txn_id").sortWithinPartitions("txn_id")
    )


def evaluate_scores(scores: DataFrame, verdicts: DataFrame) -> QualityMetrics:
    """Evaluate transaction scores against the available verdicts."""
    label = F.col("is_fraud").cast("double").alias("label")
    labeled = checkpoint_reliably(
        scores.join(verdicts, "txn_id").select("score", label).dropna()
    )
    total, frauds = labeled.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return QualityMetrics(
        total, frauds, evaluator.evaluate(labeled) if 0 < frauds < total else None
    )
