"""Models trained on the lake's historical data and evaluated on its most recent months."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filingferry.models.anomalies import aggregate_daily_usage, score_usage
from filingferry.models.attempts import predict_durations, predict_failures
from filingferry.models.sizes import predict_sizes
from filingferry.models.volumes import forecast_volumes
from filingferry.plans.index import load_filings_and_sizes
from filingferry.sources.scratch import new_scratch_folder
from filingferry.sources.tables import load_table, load_tables

_LOG_CUTOFF = date(2024, 11, 1)


def object_size_model(spark: SparkSession, lake: str) -> DataFrame:
    """Predict the size of each document filed since 2024."""
    filings, sizes = load_filings_and_sizes(spark, lake)
    return predict_sizes(
        filings, sizes, date(2024, 1, 1), new_scratch_folder(spark, "model")
    ).rows


def transfer_failure_model(spark: SparkSession, lake: str) -> DataFrame:
    """Predict the probability of a transient failure for each first attempt since November 2024."""
    attempts, jobs = load_tables(spark, lake, "transfer_attempts", "transfer_jobs")
    return predict_failures(
        attempts, jobs, _LOG_CUTOFF, new_scratch_folder(spark, "model")
    ).rows


def transfer_duration_model(spark: SparkSession, lake: str) -> DataFrame:
    """Predict the duration of each successful transfer since November 2024."""
    attempts, jobs = load_tables(spark, lake, "transfer_attempts", "transfer_jobs")
    return predict_durations(
        attempts, jobs, _LOG_CUTOFF, new_scratch_folder(spark, "model")
    ).rows


def daily_volume_forecast(spark: SparkSession, lake: str) -> DataFrame:
    """Forecast daily filing volume for the last quarter of 2024."""
    filings = load_table(spark, lake, "filings")
    forecast_range = date(2024, 10, 1), date(2024, 12, 31)
    return forecast_volumes(
        filings, *forecast_range, new_scratch_folder(spark, "forecast")
    ).rows


def usage_anomalies(spark: SparkSession, lake: str) -> DataFrame:
    """Score daily usage per account, flagging days that suggest a leaked API key or runaway script."""
    logs = load_tables(spark, lake, "lookup_requests", "api_pages", "dataset_tickets")
    return score_usage(aggregate_daily_usage(*logs))
