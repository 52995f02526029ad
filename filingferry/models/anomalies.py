"""Anomaly detection for days on which an account's usage far exceeds its baseline."""

from collections.abc import Callable
from functools import reduce
from math import log1p

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from filingferry.functions.dates import utc_date
from filingferry.functions.numbers import total_amount
from filingferry.operators.replies import parse_distinct_replies
from filingferry.operators.tickets import ticket_facts
from filingferry.sources.scratch import materialize

# The amount of each daily metric that counts as one unit of usage.
_METRIC_UNITS = {"n_lookups": 1, "n_pages": 5, "n_downloads": 1, "total_charge": 0.02}
_LOG_ONE_UNIT = log1p(1)

# Factors that scale a median absolute deviation and an upper decile to a normal standard deviation.
_MAD_TO_SIGMA = 1.4826
_DECILE_TO_SIGMA = 0.7803

# Lower bound on the spread, so that a low-variance account isn't flagged for a small change.
_MIN_SPREAD = 0.4


def aggregate_daily_usage(
    lookups: DataFrame, pages: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Total lookups, pages, downloads and charges per account and UTC day, including refusals."""
    columns = ("account_id", "received_at", "total_charge")
    calls = {
        "n_lookups": lookups.select("account_id", "submitted_at", F.lit(None)).toDF(
            *columns
        ),
        "n_pages": parse_distinct_replies(pages, *columns),
        "n_downloads": ticket_facts(tickets, *columns),
    }
    tagged_dfs = (
        df.select(*columns, F.lit(name).alias("measure")) for name, df in calls.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("account_id", utc_date(F.col("received_at")).alias("usage_day"))
        .agg(
            *(F.count_if(F.col("measure") == name).alias(name) for name in calls),
            total_amount("total_charge").alias("total_charge"),
        )
    )


def score_usage(
    usage: DataFrame, threshold: float = 3.5, min_days: int = 5
) -> DataFrame:
    """Score each row of :func:`aggregate_daily_usage` against its account's baseline.

    Metrics are compared on a log scale and only over their nonzero days, so an occasional download
    isn't flagged but an unusually large one is. The baseline is the account's median and the spread
    is its median absolute deviation, which is robust to outliers. The spread across all accounts is
    used as a lower bound. An account with fewer than ``min_days`` nonzero days falls back to the
    global statistics.

    ``score`` is the highest robust z-score of any metric, and ``top_measure`` names that metric.
    For anomalies, ``suspicion`` is ``runaway_script`` if the top metric is lookups or pages, and
    ``leaked_key`` if it is downloads or charges.
    """
    deviations = _with_baseline_deviations(materialize(usage, "usage"), min_days)
    deciles = _compute_global_quantiles(
        deviations, lambda name: F.col(f"excess_{name}"), 0.9, min_days
    )

    def score_metric(name: str) -> Column:
        deviation = F.col(f"excess_{name}")
        account_spread = _account_median(F.abs(deviation), min_days) * _MAD_TO_SIGMA
        min_spread = max((deciles[name] or 0) * _DECILE_TO_SIGMA, _MIN_SPREAD)
        score = deviation / F.greatest(account_spread, F.lit(min_spread))
        return F.struct(score.alias("score"), F.lit(name).alias("top_measure"))

    is_anomaly = F.col("score") > threshold
    is_scripted = F.col("top_measure").isin("n_lookups", "n_pages")
    suspicion = F.when(
        is_anomaly, F.when(is_scripted, "runaway_script").otherwise("leaked_key")
    )
    return (
        deviations.withColumn("top", F.greatest(*map(score_metric, _METRIC_UNITS)))
        .select(*usage.columns, "top.*")
        .withColumns({"is_anomaly": is_anomaly, "suspicion": suspicion})
    )


def _log_scaled_metric(name: str) -> Column:
    return F.when(F.col(name) > 0, F.log1p(F.col(name) / _METRIC_UNITS[name]))


def _account_median(value: Column, min_days: int) -> Column:
    """Return the median per account. Windows stay small, with at most one row per calendar day."""
    window = Window.partitionBy("account_id")
    return F.when(F.count(value).over(window) >= min_days, F.median(value).over(window))


def _compute_global_quantiles(
    usage: DataFrame,
    value_fn: Callable[[str], Column],
    probability: float,
    min_days: int,
) -> Row:
    """Compute a quantile of each metric across all accounts; null if too few days have a value."""

    def quantile(value: Column) -> Column:
        return F.when(
            F.count(value) >= min_days, F.percentile_approx(value, probability)
        )

    return usage.agg(
        *(quantile(value_fn(name)).alias(name) for name in _METRIC_UNITS)
    ).first()


def _with_baseline_deviations(usage: DataFrame, min_days: int) -> DataFrame:
    global_medians = _compute_global_quantiles(usage, _log_scaled_metric, 0.5, min_days)

    def baseline(name: str) -> Column:
        return F.coalesce(
            _account_median(_log_scaled_metric(name), min_days),
            F.lit(global_medians[name] or _LOG_ONE_UNIT),
        )

    return usage.withColumns(
        {
            f"excess_{name}": _log_scaled_metric(name) - baseline(name)
            for name in _METRIC_UNITS
        }
    )
