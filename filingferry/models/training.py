"""Helpers to train a model on historical data, save it and evaluate it on a held-out test set."""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.sources.folders import Folder
from filingferry.sources.scratch import materialize

_log = logging.getLogger(__name__)

# Feature hashing needs no vocabulary, and unseen categories get no weight instead of an error.
_HASHED_FEATURES = 512


@dataclass(frozen=True)
class Predictions:
    """Test set predictions (``rows``) and their evaluation metrics (``quality``)."""

    rows: DataFrame
    quality: Mapping[str, float | None]


def report_predictions(
    predictions: DataFrame, metrics: Mapping[str, float | None], workspace: str
) -> Predictions:
    """Log a model's held-out quality, save it as ``<workspace>/quality.json``, and return both."""
    report = json.dumps(metrics)
    Folder(predictions.sparkSession, workspace).create_text("quality.json", report)
    _log.info("Held-out quality of %s: %s", workspace, report)
    return Predictions(predictions, metrics)


def split_examples(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    is_train: Column,
    *extra_cols: str,
) -> tuple[DataFrame, DataFrame]:
    """Materialize features and ``label``, then split into labelled train rows and all test rows.

    String features are treated as categorical and numeric features are used as is.
    """
    columns = {**features, "label": label.cast("double"), "is_past": is_train}
    examples = materialize(
        df.withColumns(columns).select(*extra_cols, *columns), "examples"
    )
    return examples.filter("is_past").dropna(subset="label"), examples.filter(
        ~F.col("is_past")
    )


def with_prior_examples(train_df: DataFrame, labels: Sequence[float]) -> DataFrame:
    """Add one example with null features per label, so that the training set is never empty."""
    prior = train_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias("label")
    )
    return train_df.unionByName(prior, allowMissingColumns=True)


def fit_and_save(
    train_df: DataFrame, features: Iterable[str], estimator: Estimator, workspace: str
) -> PipelineModel:
    """Fit a pipeline, save it to ``<workspace>/model`` and return the reloaded model."""
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    Pipeline(stages=[hasher, estimator]).fit(train_df).save(f"{workspace}/model")
    return PipelineModel.load(f"{workspace}/model")


def fit_log_scale_regression(
    train_df: DataFrame, test_df: DataFrame, features: Iterable[str], workspace: str
) -> tuple[DataFrame, dict[str, float | None]]:
    """Fit a ridge regression on a log-scale label in one pass, using the normal equations.

    Returns the test rows with ``prediction`` clipped to the range of the training labels, and the
    mean absolute errors of the model and of a baseline that always predicts the training median.
    """
    label = F.col("label")
    prediction = F.col("prediction")
    min_label, median, max_label = train_df.agg(
        F.min(label), F.percentile_approx(label, 0.5), F.max(label)
    ).first()
    if median is None:
        _log.warning(
            "There are no past rows to learn from; all predictions are the least possible"
        )
        train_df = with_prior_examples(train_df, [0.0])
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    scored = fit_and_save(train_df, features, estimator, workspace).transform(test_df)
    clipped = F.least(F.greatest(prediction, F.lit(min_label)), F.lit(max_label))
    scored = scored.withColumn("prediction", clipped)
    return scored, compute_mean_absolute_errors(
        scored, label, prediction, F.lit(median)
    )


def compute_mean_absolute_errors(
    df: DataFrame, actual: Column, predicted: Column, baseline: Column
) -> dict[str, float | None]:
    """Compute the mean absolute error of a model and of its baseline."""
    errors = df.agg(
        F.count(actual).alias("n_rows"),
        F.avg(F.abs(predicted - actual)).alias("error"),
        F.avg(F.abs(baseline - actual)).alias("baseline_error"),
    )
    return errors.first().asDict()
