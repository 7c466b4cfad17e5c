"""Dealer segmentation."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.dealers import build_dealer_profiles
from lotwatch.scaling.workspace import checkpoint

PROFILE_COLUMNS = ["median_price", "median_discount_rate", "median_days"]


def dealer_segments(
    cleaned: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster dealers by median price, discount rate and days on market using k-means.

    Features are standardized first; otherwise price would dominate the distance metric.
    """
    profiles = checkpoint(build_dealer_profiles(cleaned))
    if len(profiles.select(PROFILE_COLUMNS).distinct().take(2)) < 2:
        return profiles.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=PROFILE_COLUMNS, outputCol="profile"),
        StandardScaler(inputCol="profile", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        ),
    ]
    clustered = Pipeline(stages=stages).fit(profiles).transform(profiles)
    return clustered.select("dealer", *PROFILE_COLUMNS, "segment")
