"""Models of copy failure probability and duration, trained on the attempt log."""

from datetime import date
from math import tau

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.dates import micros_between, utc_hour, utc_midnight
from filingferry.models.training import (
    Predictions,
    fit_and_save,
    fit_log_scale_regression,
    report_predictions,
    split_examples,
    with_prior_examples,
)
from filingferry.operators.attempts import was_reachable, with_job_columns
from filingferry.operators.job_queue import worker_limit
from filingferry.sources.scratch import materialize

# Knots of the duration-versus-size curve: latency dominates small files, bandwidth large ones.
_SIZE_KNOTS = (100, 1_000, 10_000)
_DAILY_HARMONICS = (1, 2)


def _with_job_settings(
    attempts: DataFrame, jobs: DataFrame, *columns: str
) -> DataFrame:
    joined = with_job_columns(attempts, jobs, "provider", "max_workers")
    return joined.select(
        "attempt_id", "started_at", "provider", "max_workers", *columns
    ).distinct()


def _build_common_features() -> dict[str, Column]:
    """Build the features that are available before a copy starts.

    Time of day uses a cyclical sine/cosine encoding. A job's copies run in the same hour, so a
    separate weight per hour would overfit to individual jobs.
    """
    angle = utc_hour(F.col("started_at")) * (tau / 24)
    return {
        "provider": F.coalesce("provider", F.lit("unknown")),
        **{f"hour_sin_{n}": F.sin(angle * n) for n in _DAILY_HARMONICS},
        **{f"hour_cos_{n}": F.cos(angle * n) for n in _DAILY_HARMONICS},
        "log_workers": F.log2(F.greatest(worker_limit(), F.lit(1))),
    }


def predict_failures(
    attempts: DataFrame, jobs: DataFrame, cutoff: date, workspace: str
) -> Predictions:
    """Train on first attempts before ``cutoff`` and predict ``failure_probability`` for the rest.

    Attempts that returned 404 are excluded because they are unrelated to time of day or load.
    """
    first_attempts = attempts.filter((F.col("attempt_no") == 1) & was_reachable())
    features = _build_common_features()
    train_df, test_df = split_examples(
        _with_job_settings(first_attempts, jobs, "success"),
        features,
        ~F.col("success"),
        F.col("started_at") < utc_midnight(cutoff),
        "attempt_id",
    )
    # Collapse identical examples into weighted rows so training iterations never rescan the log.
    weighted = (
        with_prior_examples(train_df, [0.0, 1.0]).groupBy(*features, "label").count()
    )
    estimator = LogisticRegression(regParam=0.005, tol=1e-4, weightCol="count")
    model = fit_and_save(materialize(weighted), features, estimator, workspace)
    scored = model.transform(test_df)
    predictions = scored.select(
        "attempt_id",
        F.col("label").cast("boolean").alias("failed"),
        vector_to_array(F.col("probability"))[1].alias("failure_probability"),
    )
    metrics = predictions.agg(
        F.count("*").alias("n_rows"),
        F.avg(F.col("failed").cast("int")).alias("failed_share"),
        F.avg("failure_probability").alias("mean_probability"),
    ).first()
    auc = BinaryClassificationEvaluator().evaluate(scored) if metrics.n_rows else None
    return report_predictions(
        predictions, {**metrics.asDict(), "area_under_roc": auc}, workspace
    )


def predict_durations(
    attempts: DataFrame, jobs: DataFrame, cutoff: date, workspace: str
) -> Predictions:
    """Train on successful copies before ``cutoff`` and return ``predicted_micros`` for the rest."""
    duration = micros_between(F.col("started_at"), F.col("finished_at"))
    copies = attempts.withColumn("actual_micros", duration).filter(
        F.col("success") & (duration > 0)
    )
    size = F.greatest("size_bytes", F.lit(0))
    features = {
        **_build_common_features(),
        "size_unknown": F.col("size_bytes").isNull(),
        **{f"size_over_{knot}": F.log1p(size / knot) for knot in _SIZE_KNOTS},
    }
    train_df, test_df = split_examples(
        _with_job_settings(copies, jobs, "size_bytes", "actual_micros"),
        features,
        F.log("actual_micros"),
        F.col("started_at") < utc_midnight(cutoff),
        "attempt_id",
        "actual_micros",
    )
    scored, metrics = fit_log_scale_regression(train_df, test_df, features, workspace)
    predictions = scored.select(
        "attempt_id", "actual_micros", F.exp("prediction").alias("predicted_micros")
    )
    return report_predictions(predictions, metrics, workspace)
