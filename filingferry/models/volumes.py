"""Daily filing volume forecasts, used to budget the daily transfers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.numbers import floor_div
from filingferry.models.training import (
    Predictions,
    compute_mean_absolute_errors,
    report_predictions,
)
from filingferry.operators.index import get_current_accessions
from filingferry.operators.lookups import build_date_spine
from filingferry.sources.scratch import materialize

_YEAR_DAYS = 365
_QUARTER_DAYS = 92
_GROWTH_YEARS = 3
_SMOOTHING_DAYS = 3

# Pseudocount for additive smoothing, which shrinks seasonal factors towards 1 when data is sparse.
_PRIOR_FILINGS = 1.0


def forecast_volumes(
    filings: DataFrame, start_date: date, end_date: date, workspace: str
) -> Predictions:
    """Forecast daily filing counts for a date range, returning ``predicted`` and ``actual``.

    The forecast extrapolates the previous year's mean at the recent annual growth rate, then
    applies day-of-week and day-of-quarter seasonal factors, since reports are due at the same point
    in each quarter. The baseline is the previous year's mean alone. Only the first step scans the
    index; all later tables have at most one row per calendar day.
    """
    day = F.col("filing_date")
    actual = F.col("actual")
    volumes = materialize(
        get_current_accessions(filings).groupBy(day).agg(F.count("*").alias("actual")),
        "volumes",
    )
    history = volumes.filter(day < start_date)
    level, growth = _estimate_trend(history, start_date)

    years_ahead = F.datediff(day, F.lit(start_date)) / _YEAR_DAYS + 0.5
    day_of_week = F.dayofweek(day) - 1
    day_of_quarter = F.datediff(day, F.trunc(day, "quarter"))
    predicted = (
        level
        * F.pow(growth, years_ahead)
        * _seasonal_factor(history, day_of_week, 7, smoothing=0)
        * _seasonal_factor(history, day_of_quarter, _QUARTER_DAYS, _SMOOTHING_DAYS)
    )
    predictions = (
        build_date_spine(filings.sparkSession, (start_date, end_date))
        .join(volumes, "filing_date", "left")
        .select(day, F.zeroifnull(actual).alias("actual"), predicted.alias("predicted"))
    )
    metrics = compute_mean_absolute_errors(
        predictions, actual, F.col("predicted"), F.lit(level)
    )
    return report_predictions(predictions, metrics, workspace)


def _estimate_trend(history: DataFrame, start_date: date) -> tuple[float, float]:
    """Return the previous year's mean daily volume and the annual growth factor."""
    years_back = floor_div(F.datediff(F.lit(start_date), "filing_date") - 1, _YEAR_DAYS)
    recent = history.filter(years_back <= _GROWTH_YEARS + 1)
    totals = dict(recent.groupBy(years_back).agg(F.sum("actual")).collect())
    # The oldest year with filings may be incomplete, so exclude it from the growth estimate.
    n_years = max((lag for lag in totals if lag + 1 in totals), default=0)
    growth = (totals.get(0, 0) / totals[n_years]) ** (1 / n_years) if n_years else 1.0
    return totals.get(0, 0) / _YEAR_DAYS, growth


def _seasonal_factor(
    history: DataFrame, position: Column, period: int, smoothing: int
) -> Column:
    """Return the volume at a cycle position relative to the mean, smoothed over its neighbours."""
    window_positions = F.explode(F.sequence(position - smoothing, position + smoothing))
    totals = dict(
        history.withColumn("place", window_positions)
        .groupBy(F.pmod("place", period))
        .agg(F.sum("actual"))
        .collect()
    )
    weights = [totals.get(i, 0) + _PRIOR_FILINGS for i in range(period)]
    return F.lit([weight * period / sum(weights) for weight in weights])[position]
