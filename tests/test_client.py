"""End-to-end tests for the client API and the CLI."""

import pytest

from filingferry import Ferry, UrlSource, WebService
from filingferry.cli import parse_filter_value, main
from filingferry.plans import lookups_sql
from filingferry.sources.transports import WebTransport
from tests.fakes import FakeHttpService
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_document_name,
    read_files,
    create_df,
    make_response_body,
    run_sql,
)


@pytest.fixture
def ferry(spark, tmp_path):
    records = [
        {
            "accessionNumber": n,
            "cik": 7,
            "submissionType": form,
            "filingDate": f"202{n}-06-01",
            "containsXBRL": 1,
            "size": 100 + n,
        }
        for n, form in enumerate(["10-K", "10-Q", "10-K", "10-K", "10-K"])
    ]
    ticket = make_response_body(
        {"download_url": f"{FakeHttpService.base_url}/export?path=x%2Findex.parquet"},
        charge=1,
    )
    server = FakeHttpService(
        tmp_path / "calls",
        tables={"sec-filings-lookup": records},
        tickets={"dataset/SEC Accessions Master Index": [ticket] * 2},
        files={"export": b"PAR1"} | {get_document_name(n): b"text" for n in range(5)},
    )
    transport = WebTransport(connect=server.connect)
    return Ferry(
        spark,
        None,
        WebService(server.base_url, None, transport),
        UrlSource(server.base_url, transport),
    )


def test_small_lookup_makes_one_request_and_preserves_all_fields(ferry, tmp_path):
    result_df = ferry.query_database(
        "sec-filings-lookup",
        cik=7,
        submissionType="10-K",
        filingDate=("2024-01-01", "2024-12-31"),
        containsXBRL=1,
    )
    assert to_multiset(result_df, "accession_number", "size") == to_multiset([(4, 104)])
    assert len(read_files(tmp_path / "calls")) == 1


def test_transfer_accepts_accession_dataframe_without_local_index(
    spark, ferry, tmp_path
):
    accessions_df = create_df(
        spark, "accession_text string", [("0-1",), ("1",), ("4",), ("9",), ("n/a",)]
    )
    ferry.bucket_transfer(
        "filings_sgml_r2", f"{tmp_path}/bucket", accession_number=accessions_df
    )
    assert set(read_files(tmp_path / "bucket")) == {
        get_document_name(1),
        get_document_name(4),
    }


def test_local_lookup_accepts_all_accession_formats(spark, lake):
    [(number, n_rows)] = run_sql(
        lake,
        "SELECT accession_number, count(*) FROM filings GROUP BY ALL ORDER BY ALL LIMIT 1",
    )[1]
    digits = f"{number:018d}"
    for accession in (number, digits, [f"{digits[:10]}-{digits[10:12]}-{digits[12:]}"]):
        result_df = Ferry(spark, lake).query_database(
            "sec-filings-lookup", accessionNumber=accession
        )
        assert result_df.count() == n_rows


@pytest.mark.parametrize("force_daily", [True, False])
def test_daily_and_single_batch_transfers_copy_same_objects(
    ferry, tmp_path, force_daily
):
    report = ferry.bucket_transfer(
        "sec_filings_sgml_r2",
        f"{tmp_path}/bucket",
        cik=7,
        submission_type="10-K",
        filing_date=("2020-01-01", "2024-01-01"),
        force_daily=force_daily,
        prefix="",
        max_workers=4,
    )
    assert set(read_files(tmp_path / "bucket")) == {
        get_document_name(n) for n in (0, 2, 3)
    }
    assert (report.by_day and report.by_day.count()) == (1462 if force_daily else None)


def test_bucket_transfer_validates_arguments(ferry, tmp_path):
    with pytest.raises(ValueError, match="Unknown source bucket"):
        ferry.bucket_transfer("other", str(tmp_path))
    with pytest.raises(ValueError, match="can't be combined"):
        ferry.bucket_transfer(
            "filings_sgml_r2", str(tmp_path), cik=7, accession_number=1
        )


def test_downloads_and_transfers_standard_datasets(ferry, tmp_path):
    assert (
        ferry.download_dataset("sec_accessions", f"{tmp_path}/bucket").size_bytes == 4
    )
    report = ferry.datasets_transfer(
        ["sec_accessions", "sec_documents_table"], f"{tmp_path}/bucket", prefix="p"
    )
    assert (report.n_success, report.n_failed) == (1, 1)
    assert read_files(tmp_path / "bucket") == {
        "index.parquet": b"PAR1",
        "p/index.parquet": b"PAR1",
    }


def test_cli_parses_filter_values():
    assert [parse_filter_value(text) for text in ("a", "a,b", "1..2", "..2")] == [
        "a",
        ["a", "b"],
        ("1", "2"),
        (None, "2"),
    ]


def test_cli_query_matches_reference_sql(spark, lake, tmp_path):
    filters = [
        "cik=9000001",
        "submissionType=10-K",
        "filing_date=2024-01-01..2024-12-31",
        "contains_xbrl=1",
    ]
    assert (
        main(
            [
                "--lake",
                lake,
                "query",
                "filings",
                *filters,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), lake, lookups_sql.TABLE_QUERY
    )


def test_cli_transfer_reports_failures_in_exit_code(spark, lake, tmp_path):
    filters = ["--cik=9000001"]
    assert (
        main(
            [
                "--lake",
                lake,
                "transfer",
                str(tmp_path),
                *filters,
                "--one-batch",
                "--retry-errors=0",
            ]
        )
        == 1
    )
    _, expected = run_sql(
        lake,
        """SELECT accession_number FROM filings JOIN filing_objects USING (accession_number)
        WHERE cik = 9000001""",
    )
    assert set(read_files(tmp_path)) == {
        get_document_name(number) for (number,) in expected
    }


def test_cli_lists_and_runs_predefined_queries(spark, lake, capsys):
    assert main(["list"]) == main(["--lake", lake, "run", "accession_type"]) == 0
    stdout = capsys.readouterr().out
    assert "mirror_gap_ranges: The date ranges" in stdout
    assert "no-dash" in stdout
    with pytest.raises(SystemExit):
        main(["--lake", lake, "query", "nowhere"])
