"""Tests that the models outperform their baselines on holdout data."""

import json
import random
from datetime import date, timedelta
from math import isfinite, log, log1p
from statistics import mean, median

import numpy as np
import pytest

from filingferry.models.anomalies import aggregate_daily_usage, score_usage
from filingferry.models.attempts import predict_durations, predict_failures
from filingferry.models.sizes import predict_sizes
from filingferry.models.volumes import forecast_volumes
from filingferry.plans import forecasts
from filingferry.plans.common_sql import ACCESSIONS, ATTEMPTS, SOURCE
from tests.support import (
    at,
    to_multiset,
    make_filing,
    create_df,
    make_response_body,
    run_sql,
)


def test_size_model_beats_median_baseline(spark, lake):
    _, filings = run_sql(
        lake,
        f"""WITH {ACCESSIONS}, {SOURCE} SELECT accession_number, source_bytes, year(filing_date)
            FROM accessions LEFT JOIN source USING (accession_number)
            WHERE filing_date IS NOT NULL""",
    )
    predicted_sizes = dict(forecasts.object_size_model(spark, lake).collect())
    assert set(predicted_sizes) == {
        number for number, _, year in filings if year >= 2024
    }
    labeled_rows = [row for row in filings if row[1] is not None]
    baseline = median(size for _, size, year in labeled_rows if year < 2024)
    holdout = [
        (predicted_sizes[number], size)
        for number, size, year in labeled_rows
        if year >= 2024
    ]
    log_mae = mean(
        abs(log1p(predicted) - log1p(actual)) for predicted, actual in holdout
    )
    assert log_mae <= 0.7 * mean(
        abs(log1p(baseline) - log1p(actual)) for _, actual in holdout
    )


def test_failure_model_meets_auc_and_calibration_thresholds(spark, large_lake):
    rows = forecasts.transfer_failure_model(spark, large_lake).collect()
    positive_scores = np.array([row.failure_probability for row in rows if row.failed])
    negative_scores = np.sort(
        [row.failure_probability for row in rows if not row.failed]
    )
    concordant_counts = (
        np.searchsorted(negative_scores, positive_scores, "left")
        + np.searchsorted(negative_scores, positive_scores, "right")
    ) / 2
    assert concordant_counts.mean() / len(negative_scores) >= 0.6
    assert mean(row.failure_probability for row in rows) == pytest.approx(
        len(positive_scores) / len(rows), abs=0.05
    )


def test_duration_model_beats_median_baseline(spark, lake):
    _, [(baseline,)] = run_sql(
        lake,
        f"""WITH {ATTEMPTS}
            SELECT median(epoch_us(finished_at) - epoch_us(started_at)) FROM attempts
            WHERE success AND finished_at > started_at AND started_at < '2024-11-01'""",
    )
    rows = forecasts.transfer_duration_model(spark, lake).collect()
    log_mae = mean(abs(log(predicted / actual)) for _, actual, predicted in rows)
    assert log_mae <= 0.8 * mean(abs(log(baseline / actual)) for _, actual, _ in rows)


def test_volume_forecast_beats_mean_baseline(spark, lake):
    _, daily_counts = run_sql(
        lake,
        f"WITH {ACCESSIONS} SELECT filing_date, count(*) FROM accessions GROUP BY 1",
    )
    volumes = dict(daily_counts)
    start = date(2024, 10, 1)
    baseline = mean(volumes.get(start - timedelta(lag), 0) for lag in range(1, 366))
    rows = forecasts.daily_volume_forecast(spark, lake).collect()
    forecast_dates = [start + timedelta(offset) for offset in range(92)]
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (day, volumes.get(day, 0)) for day in forecast_dates
    )
    mae = mean(abs(predicted - actual) for _, actual, predicted in rows)
    assert mae <= 0.85 * mean(abs(baseline - actual) for _, actual, _ in rows)


def test_volume_forecast_has_no_leakage_from_forecast_period(spark, tmp_path):
    start = date(2024, 3, 1)

    def run_forecast(rows):
        filings_df = create_df(spark, "filings", rows)
        workspace = f"{tmp_path}/{len(rows)}"
        return to_multiset(
            forecast_volumes(filings_df, start, date(2024, 3, 9), workspace).rows,
            "predicted",
        )

    train_rows = [make_filing(i, day=start - timedelta(i)) for i in range(1, 900, 3)]
    future_rows = [make_filing(1000 + i, day=start + timedelta(i)) for i in range(30)]
    assert run_forecast(
        [*train_rows, *future_rows, make_filing(0, day=None)]
    ) == run_forecast(train_rows)
    assert run_forecast([]) == to_multiset([(0.0,)] * 9)


def test_size_model_handles_edge_cases_without_target_leakage(spark, tmp_path):
    train_rows = [
        make_filing(i, form="AB"[i % 2], day=date(2023, 1, 1)) for i in range(20)
    ]
    holdout_rows = [
        make_filing(20, form="B"),
        make_filing(21, form=None, xbrl=None),
        make_filing(22, form="?", day=date.max),
    ]
    sizes = [(i, 1000 * (i % 2)) for i in range(20)] + [(20, 10**9)]
    predictions = predict_sizes(
        create_df(
            spark, "filings", [*train_rows, *holdout_rows, make_filing(23, day=None)]
        ),
        create_df(spark, "accession_number long, size_bytes long", sizes),
        date(2024, 1, 1),
        str(tmp_path),
    )
    predicted_sizes = dict(predictions.rows.collect())
    assert set(predicted_sizes) == {20, 21, 22}
    assert predicted_sizes[20] == pytest.approx(1000, rel=0.05)
    assert all(0 <= size <= 1001 for size in predicted_sizes.values())
    assert predictions.quality["n_rows"] == 1
    assert json.loads((tmp_path / "quality.json").read_text()) == predictions.quality


@pytest.mark.parametrize("predict", [predict_failures, predict_durations])
@pytest.mark.parametrize("n_past", [0, 3], ids=["no history", "uniform history"])
def test_scores_attempts_with_unknown_job_id(spark, tmp_path, predict, n_past):
    def make_attempt(i, start):
        return i, 9, None, "u", 1, at(start), at(start + 1), True, None, None, None

    attempts = [make_attempt(i, -9) for i in range(n_past)] + [make_attempt(7, 0)] * 2
    input_dfs = create_df(spark, "transfer_attempts", attempts), create_df(
        spark, "transfer_jobs", []
    )
    [(attempt_id, _, prediction)] = predict(
        *input_dfs, date(2024, 7, 1), str(tmp_path)
    ).rows.collect()
    assert attempt_id == 7
    assert isfinite(prediction) and prediction >= 0


def test_flags_injected_anomalies_but_not_normal_high_volume_usage(spark):
    rng = random.Random(4)
    normal_requests = [
        (account, day)
        for account, base_volume in ((1, 3), (2, 60))
        for day in range(40)
        for _ in range(rng.randint(base_volume, 2 * base_volume))
    ]
    requests = normal_requests + [(1, 10)] * 80 + [(3, 5)] * 2
    lookups = [
        (i, account, at(days=day), None, [])
        for i, (account, day) in enumerate(requests)
    ]
    pages = [
        (
            i,
            i,
            1,
            1,
            at(),
            at(days=i),
            rng.choice([make_response_body(charge=0.001), None]),
        )
        for i in range(40)
    ]
    body = make_response_body({"download_url": "u"}, charge=0.5)
    tickets = [(i, i, 2, at(days=20), body, None, None, None) for i in range(30)] * 2
    usage_df = aggregate_daily_usage(
        create_df(spark, "lookup_requests", lookups),
        create_df(spark, "api_pages", pages),
        create_df(spark, "dataset_tickets", tickets),
    )
    anomalies_df = score_usage(usage_df).filter("is_anomaly")
    assert to_multiset(
        anomalies_df, "account_id", "usage_day", "n_downloads", "suspicion"
    ) == to_multiset(
        [
            (1, date(2024, 7, 11), 0, "runaway_script"),
            (2, date(2024, 7, 21), 30, "leaked_key"),
        ]
    )
