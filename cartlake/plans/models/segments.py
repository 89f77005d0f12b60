"""Customer segmentation using k-means on RFM metrics."""

from __future__ import annotations

from operator import attrgetter

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import ORDERS
from cartlake.plans.customers.behaviour import compute_rfm_metrics
from cartlake.plans.models.training import ModelRun
from cartlake.sources.lake import Lake
from cartlake.workspace import run_concurrently, materialize

NUM_SEGMENTS = 5
RFM_FEATURES = ("recency_days", "frequency", "monetary")

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
INIT_SEEDS = (1, 2, 3, 4)


def segment_buyers(lake: Lake, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster buyers on log-transformed, standardised recency, frequency and spend.

    The scaler and the k-means model are saved together as a Spark ML pipeline.
    """
    rfm_metrics = materialize(compute_rfm_metrics(lake.feed(ORDERS).read()))
    if len(rfm_metrics.select(*RFM_FEATURES).distinct().take(2)) < 2:
        return rfm_metrics.withColumn("segment", F.lit(0))
    buyers = rfm_metrics.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, RFM_FEATURES)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True).fit(
        buyers
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments, seed=seed, maxIter=60, tol=0.005, predictionCol="segment"
        )
        return kmeans.fit(scaler.transform(buyers))

    best_model = min(
        run_concurrently(lake.spark, fit_kmeans, INIT_SEEDS),
        key=attrgetter("summary.trainingCost"),
    )
    model = PipelineModel([scaler, best_model])
    model.save(ModelRun(lake, "segments").model_path)
    return model.transform(buyers).select(*rfm_metrics.columns, "segment")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments by recency, frequency and spend."""
    return segment_buyers(Lake.scratch(spark, data_dir))
