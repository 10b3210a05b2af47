"""Cluster patients by device usage, AHI and leak rate."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.functions.numbers import is_finite
from somnolake.sources.scratch import materialize

log = logging.getLogger(__name__)

NUM_PROFILES = 4
MIN_SESSIONS = 7
FEATURES = {
    "mean_minutes": "duration_minutes",
    "mean_ahi": "ahi",
    "mean_leak_lpm": "leak_rate_avg_lpm",
}

# K-means can converge to a poor local optimum, so restart it while the unexplained variance ratio exceeds this.
MAX_UNEXPLAINED_VARIANCE_RATIO = 0.5
MAX_INITIALIZATIONS = 5
MAX_ITERATIONS = 200


def build_therapy_profiles(
    sessions_df: DataFrame, num_profiles: int = NUM_PROFILES
) -> DataFrame:
    """Return feature means and a k-means ``profile_id`` for each patient with enough valid sessions."""
    patients_df = materialize(
        sessions_df.filter(is_finite("ahi") & is_finite("leak_rate_avg_lpm"))
        .groupBy("patient_key")
        .agg(
            F.count("*").alias("sessions"),
            *(F.avg(source_col).alias(name) for name, source_col in FEATURES.items())
        )
        .filter(F.col("sessions") >= MIN_SESSIONS)
        .drop("sessions")
    )
    patient_count, *moments = patients_df.agg(
        F.count("*"),
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in FEATURES)
    ).first()
    if patient_count == 0:
        return patients_df.withColumn("profile_id", F.lit(0))

    scaled_features = [
        (F.col(feature) - mean) / std if std > 1e-12 * abs(mean) else F.lit(0.0)
        for feature, (mean, std) in zip(FEATURES, moments, strict=True)
    ]
    features_df = patients_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    return (
        _fit_kmeans(
            features_df, num_profiles, total_variance=patient_count * len(FEATURES)
        )
        .transform(features_df)
        .drop("features")
    )


def _fit_kmeans(
    features_df: DataFrame, num_clusters: int, total_variance: float
) -> KMeansModel:
    models = []
    for seed in range(MAX_INITIALIZATIONS):
        models.append(
            KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=MAX_ITERATIONS,
                predictionCol="profile_id",
            ).fit(features_df)
        )
        if (
            models[-1].summary.trainingCost
            <= MAX_UNEXPLAINED_VARIANCE_RATIO * total_variance
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        log.warning("the profiles had not settled after %d steps", MAX_ITERATIONS)
    return best_model
