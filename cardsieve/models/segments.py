"""Behavioral user segmentation, so that thresholds can be set per segment."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import exceeds_card_limit, sum_or_zero
from cardsieve.functions.draws import DEFAULT_SEED
from cardsieve.operators.travel import with_legs
from cardsieve.session import checkpoint_reliably


def build_user_profiles(txns: DataFrame) -> DataFrame:
    """Aggregate transaction count, over-limit rate and distance travelled per user."""
    return (
        with_legs(txns)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("txns"),
            F.avg(exceeds_card_limit().cast("int")).alias("over_limit_share"),
            sum_or_zero("distance_km").alias("travelled_km"),
        )
    )


def with_segment(
    profiles: DataFrame,
    num_segments: int = 5,
    attempts: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``segment`` by running k-means on the three standardized profile features.

    K-means can converge to a poor local optimum, so keep the lowest-cost of ``attempts`` runs.
    """
    features = F.array(F.log("txns"), "over_limit_share", F.log1p("travelled_km"))
    users = checkpoint_reliably(profiles).withColumn(
        "_measures", array_to_vector(features)
    )
    if users.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    scaler = StandardScaler(inputCol="_measures", outputCol="features", withMean=True)
    scaled = scaler.fit(users).transform(users)

    def fit_kmeans(attempt: int) -> KMeansModel:
        kmeans = KMeans(k=num_segments, maxIter=60, tol=0.01, seed=seed + attempt)
        return kmeans.setPredictionCol("segment").fit(scaled)

    with ThreadPoolExecutor(attempts) as pool:
        models = pool.map(
            inheritable_thread_target(profiles.sparkSession)(fit_kmeans),
            range(attempts),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*profiles.columns, "segment")
