"""Tests for streaming jobs with late data, duplicate rows, restarts and replayed micro-batches."""

from datetime import date
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from filingferry import StoredTable
from filingferry.sources.tables import stream_table
from filingferry.streaming.monitoring import CopyLag, FailureBursts, FailureWindows
from filingferry.streaming.replies import AccountBalances, PageRecords
from filingferry.streaming.transfers import DatasetMirror
from tests.support import (
    at,
    to_multiset,
    get_document_name,
    read_files,
    make_filing,
    create_df,
    make_response_body,
    write_table,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that writes new input rows and runs a streaming job.

    With ``crash``, the job fails after committing its output and is then restarted.
    """

    def run_job(job, crash=False, **tables):
        for name, rows in tables.items():
            write_table(tmp_path / name / f"{uuid4().hex}.parquet", name, rows)
        streams = [stream_table(spark, f"{tmp_path}/{name}", name) for name in tables]
        if crash:
            original_apply = job.apply

            def apply_then_fail(*args):
                original_apply(*args)
                raise InterruptedError("lost")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="lost"
            ):
                patch.setattr(job, "apply", apply_then_fail)
                job.catch_up(*streams)
        return job.catch_up(*streams)

    return run_job


def make_attempt(attempt_id, finished_at, success=False, status=503, job_id=1, url="u"):
    return (
        attempt_id,
        job_id,
        None,
        url,
        1,
        finished_at,
        finished_at,
        success,
        status,
        10,
        None,
    )


def page(reply_id, body, received_at=None):
    return reply_id, 1, 1, 1, at(), received_at or at(), body


def test_records_are_appended_exactly_once(spark, deliver, tmp_path):
    job = PageRecords(f"{tmp_path}/job")
    initial_pages = [
        page(1, make_response_body([{"cik": 5}, {"cik": 5}])),
        page(2, None),
    ]
    deliver(job, api_pages=initial_pages, crash=True)
    records_df = deliver(
        job,
        api_pages=[
            *initial_pages,
            page(0, make_response_body({"data": [{"cik": "6"}]})),
        ],
    )
    assert to_multiset(records_df, "reply_id", "pos", "cik") == to_multiset(
        [(1, 1, 5), (1, 2, 5), (0, 1, 6)]
    )
    assert to_multiset(
        job.quarantine(spark).read(), "reply_id", "status"
    ) == to_multiset([(2, "unreadable")])


def test_late_response_adds_charge_without_overwriting_balance(deliver, tmp_path):
    job = AccountBalances(f"{tmp_path}/job")
    ticket = (
        1,
        1,
        1,
        at(),
        make_response_body({"download_url": "u"}, charge=2, balance=2.5),
        None,
        None,
        None,
    )
    pages = [
        page(1, make_response_body(charge=1, balance=9)),
        page(2, make_response_body(charge=4), at(5)),
    ]
    deliver(job, api_pages=pages, dataset_tickets=[ticket], crash=True)
    late_page = page(3, make_response_body(charge=8, balance=50), at(days=-90))
    accounts_df = deliver(job, api_pages=[late_page, *pages], dataset_tickets=[ticket])
    assert to_multiset(accounts_df) == to_multiset(
        [(1, 4, 15, Decimal("2.5"), at(), True)]
    )


def test_older_export_does_not_overwrite_newer_export(spark, deliver, tmp_path):
    catalog_df = create_df(spark, "dataset_catalog", [("a", "A"), ("b", "B")])
    job = DatasetMirror(f"{tmp_path}/job", catalog_df, f"{tmp_path}/bucket")
    files = [
        (2, "a", at(), None, b"new"),
        (3, "b", at(), None, b"old"),
        (4, "c", at(), None, b"?"),
    ]
    deliver(job, dataset_files=files, crash=True)
    initial_stat = (tmp_path / "bucket/latest/a.download").stat()
    latest_df = deliver(
        job, dataset_files=[(9, "a", at(-1), None, b"old"), (5, "b", at(), None, b"")]
    )
    assert read_files(tmp_path / "bucket") == {
        "latest/a.download": b"new",
        "latest/b.download": b"",
    }
    assert (
        tmp_path / "bucket/latest/a.download"
    ).stat().st_mtime_ns == initial_stat.st_mtime_ns
    assert to_multiset(
        latest_df, "dataset", "file_id", "n_files", "size_bytes"
    ) == to_multiset([("a", 2, 2, 3), ("b", 5, 2, 0)])


def test_late_attempts_update_window_aggregates(spark, deliver, tmp_path):
    job = FailureWindows(
        f"{tmp_path}/job", create_df(spark, "transfer_jobs", []), min_attempts=2
    )
    failures = [make_attempt(1, at()), make_attempt(2, at(899))]
    windows_df = deliver(job, transfer_attempts=failures, crash=True)
    assert to_multiset(windows_df, "alert") == to_multiset([(True,)] * 4)
    windows_df = deliver(
        job,
        transfer_attempts=[
            *failures,
            make_attempt(3, at(-1), True),
            make_attempt(4, at(-1), True),
        ],
    )
    updated_windows = [(None, at(minutes=m), 4, 2, 20, False) for m in (-45, -30, -15)]
    boundary_windows = [
        (None, at(minutes=-60), 2, 0, 20, False),
        (None, at(), 2, 2, 0, True),
    ]
    assert to_multiset(windows_df) == to_multiset(updated_windows + boundary_windows)


def test_late_failure_merges_bursts_across_month_boundary(
    deliver, as_if_large, tmp_path
):
    job = FailureBursts(f"{tmp_path}/job")
    failures = [
        make_attempt(1, at(-3), status=429),
        make_attempt(2, at(3), status=None),
        make_attempt(3, at(6.000001)),
    ]
    ignored_attempts = [
        make_attempt(4, at(), status=404),
        make_attempt(5, at(), success=True),
    ]
    assert (
        deliver(
            job,
            transfer_attempts=[
                *failures,
                *ignored_attempts,
                make_attempt(6, at(), job_id=2),
            ],
        ).count()
        == 4
    )
    bursts_df = deliver(
        job,
        transfer_attempts=[*failures, make_attempt(7, at()), make_attempt(8, at(1))],
        crash=True,
    )
    assert to_multiset(bursts_df) == to_multiset(
        [
            (1, at(-3), at(3), 4, 1),
            (1, at(6.000001), at(6.000001), 1, 0),
            (2, at(), at(), 1, 0),
        ]
    )


def test_copy_lag_handles_late_data_in_either_stream(deliver, tmp_path):
    def make_copy_attempt(accession, hours):
        return make_attempt(
            accession,
            at(hours=hours),
            True,
            url=f"https://h/{get_document_name(accession)}?v=2",
        )

    job = CopyLag(f"{tmp_path}/job", since=date(2024, 7, 1))
    initial_filings = [
        make_filing(1, indexed=at(days=40)),
        make_filing(2),
        make_filing(3),
        make_filing(5),
    ]
    deliver(
        job,
        filings=initial_filings,
        transfer_attempts=[
            make_copy_attempt(1, 1),
            make_copy_attempt(1, 961),
            make_copy_attempt(4, 750),
        ],
        crash=True,
    )
    late_filings = [
        make_filing(1),
        make_filing(2, indexed=at(-1)),
        make_filing(4, indexed=at(hours=740)),
    ]
    lags_df = deliver(
        job,
        filings=late_filings,
        transfer_attempts=[
            make_copy_attempt(2, 1),
            make_copy_attempt(3, 72),
            make_copy_attempt(5, 72.001),
        ],
    )
    micros_per_hour = 3600 * 10**6
    assert to_multiset(lags_df, "accession_number", "lag_micros") == to_multiset(
        [
            (1, micros_per_hour),
            (3, 72 * micros_per_hour),
            (4, 10 * micros_per_hour),
            (5, None),
        ]
    )


@pytest.fixture
def partitions_read(monkeypatch):
    """Record which result table partitions are read during the test."""
    partition_names = set()
    original_read = StoredTable.read

    def read_spy(table, partitions=None):
        df = original_read(table, partitions)
        partition_names.update(
            file.split("/")[-2] for file in df.inputFiles() if "/results/" in file
        )
        return df

    monkeypatch.setattr(StoredTable, "read", read_spy)
    return partition_names


def test_failure_bursts_reads_only_affected_month_partitions(
    spark, tmp_path, partitions_read
):
    job = FailureBursts(str(tmp_path))
    table = StoredTable(spark, f"{tmp_path}/results", job.partition_by)
    for batch in (
        [make_attempt(1, at(days=-90)), make_attempt(2, at(days=9))],
        [make_attempt(3, at(days=10))],
    ):
        job.apply(job.changes(create_df(spark, "transfer_attempts", batch)), table, {})
    assert partitions_read == {"month=2024-07-01"}


def test_copy_lag_reads_only_affected_year_partitions(spark, tmp_path, partitions_read):
    job = CopyLag(str(tmp_path), since=date(2024, 7, 1))
    table = StoredTable(spark, f"{tmp_path}/results", job.partition_by)
    attempts_df = create_df(spark, "transfer_attempts", [])
    for batch in (
        [make_filing(23_000001), make_filing(24_000001)],
        [make_filing(24_000002)],
    ):
        job.apply(
            job.changes(create_df(spark, "filings", batch), attempts_df), table, {}
        )
    assert partitions_read == {"accession_year=24"}
