"""Shared utilities for training, saving and evaluating models."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import union_all
from cartlake.sources.lake import Lake
from cartlake.sources.storage import Storage
from cartlake.workspace import materialize

HOLDOUT_DAYS = 21
NUM_HASHED_FEATURES = 4096

# L2 penalty strength in equivalent training examples, so its effect shrinks as the data grows.
REGULARIZATION_EXAMPLES = 3

log = logging.getLogger(__name__)


class ModelRun:
    """A training run, stored under `models/<name>/<version>` alongside earlier versions."""

    def __init__(self, lake: Lake, name: str):
        model_dir = lake.path(f"models/{name}")
        versions = [
            int(entry)
            for entry in Storage(lake.spark, model_dir).names(model_dir)
            if entry.isdigit()
        ]
        self._lake = lake
        self._folder = f"models/{name}/{max(versions, default=0) + 1}"
        self.model_path = lake.path(f"{self._folder}/model")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        return self._lake.save(f"{self._folder}/{name}", df)

    def report_quality(self, metrics: DataFrame) -> None:
        """Save and log a single-row DataFrame of evaluation metrics."""
        log.info("%s: %s", self._folder, self.save("quality", metrics).first().asDict())


def train_and_score(
    examples: DataFrame,
    features: Mapping[str, Column],
    run: ModelRun,
    probability_col: str,
) -> DataFrame:
    """Run `fit_and_score_holdout` for a single model and save its scores and evaluation metrics."""
    return save_scores(
        fit_and_score_holdout(examples, features, run.model_path, probability_col), run
    )


def fit_and_score_holdout(
    examples: DataFrame,
    features: Mapping[str, Column],
    model_path: str,
    probability_col: str,
) -> DataFrame:
    """Fit and save a logistic regression, then score the holdout set with the reloaded model.

    The first two columns of `examples` must be an id and a boolean label, and it must have a
    boolean `held_out` column. String features are treated as categorical; numeric features should
    be centred and roughly unit scale. Nulls and unseen categories don't contribute to the score.
    """
    id_col, label_col = examples.columns[:2]
    feature_exprs = (feature.alias(name) for name, feature in features.items())
    target = F.col(label_col).cast("double").alias("label")
    examples = materialize(
        examples.select(id_col, label_col, target, "held_out", *feature_exprs)
    )
    # Laplace smoothing: one featureless example per class keeps the fit finite if one is absent.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).toDF("label")
    training = union_all([examples.where(~F.col("held_out")), pseudo_examples])

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    classifier = LogisticRegression(
        regParam=REGULARIZATION_EXAMPLES / training.count(),
        standardization=False,
        tol=1e-5,
    )
    Pipeline(stages=[hasher, classifier]).fit(training).save(model_path)

    predictions = PipelineModel.load(model_path).transform(examples.where("held_out"))
    score = vector_to_array(F.col("probability"))[1].alias(probability_col)
    return predictions.select(id_col, label_col, score)


def save_scores(scores: DataFrame, run: ModelRun) -> DataFrame:
    """Save (id, boolean label, probability) rows and report their evaluation metrics."""
    scores = run.save("scores", scores)
    _, label_col, probability_col = scores.columns
    target = F.col(label_col).cast("double").alias("label")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    metrics = scores.agg(
        F.count("*").alias("held_out"),
        F.count_if(label_col).alias("positives"),
        F.lit(evaluator.evaluate(scores.select(probability_col, target))).alias(
            "area_under_roc"
        ),
    )
    run.report_quality(metrics)
    return scores
