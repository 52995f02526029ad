"""Lookups in the filings index."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from filingferry.operators import lookups, stored_lookups
from filingferry.operators.lookup_counts import count_changes, count_matches
from filingferry.sources.catalog import query_table
from filingferry.sources.scratch import materialize, quarantine_rows
from filingferry.sources.tables import load_table, load_tables

LARGEST_FILER = 9000001
COMPANY_REPORTS = ["10-K", "10-Q", "8-K"]
FOUR_YEARS = ("2020-01-01", "2024-01-01")


def table_query(spark: SparkSession, lake: str) -> DataFrame:
    """Materialize one filer's annual reports filed in 2024 that contain XBRL."""
    matches = query_table(
        spark,
        "filings",
        lake,
        cik=str(LARGEST_FILER),
        submission_type="10-K",
        filing_date=("2024-01-01", "2024-12-31"),
        contains_xbrl=1,
        accession_number=None,
    )
    return materialize(matches, "matches")


def filter_eq(spark: SparkSession, lake: str) -> DataFrame:
    """Select filings without XBRL. A scalar is an equality filter, even when it is 0."""
    return query_table(spark, "filings", lake, contains_xbrl=0)


def filter_in(spark: SparkSession, lake: str) -> DataFrame:
    """Select insider filings. A list is an IN filter."""
    return query_table(spark, "filings", lake, submission_type=["3", "4", "4/A"])


def filter_range(spark: SparkSession, lake: str) -> DataFrame:
    """Select filings from 2023. A tuple is an inclusive range filter."""
    return query_table(spark, "filings", lake, filing_date=("2023-01-01", "2023-12-31"))


def filter_all(spark: SparkSession, lake: str) -> DataFrame:
    """Select recent company reports with XBRL using the API's table and field names."""
    return query_table(
        spark,
        "sec-filings-lookup",
        lake,
        cik=None,
        submissionType=COMPANY_REPORTS,
        filingDate=FOUR_YEARS,
        containsXBRL=1,
        page_size=500,
        quiet=True,
    )


def open_range_query(spark: SparkSession, lake: str) -> DataFrame:
    """Select throttled attempts numbered up to 3 since August 2024, using open-ended ranges."""
    throttled = query_table(
        spark,
        "transfer_attempts",
        lake,
        success=False,
        http_status=[429, "503", 503],
        started_at=(datetime(2024, 8, 1, tzinfo=UTC), None),
        attempt_no=(None, 3),
    )
    return throttled.select(
        "attempt_id", "job_id", "url", "attempt_no", "started_at", "http_status"
    )


def filings_lookup(spark: SparkSession, lake: str) -> DataFrame:
    """Select the index rows for a transfer of one filer's recent company reports."""
    filings = load_table(spark, lake, "filings")
    return lookups.lookup_filings(filings, LARGEST_FILER, COMPANY_REPORTS, FOUR_YEARS)


def url_manifest(spark: SparkSession, lake: str) -> DataFrame:
    """Materialize a URL manifest of annual and quarterly reports filed from 2020 through 2024."""
    reports = lookups.lookup_filings(
        load_table(spark, lake, "filings"),
        submission_type=["10-K", "10-Q"],
        filing_date=("2020-01-01", "2024-12-31"),
    )
    manifest = lookups.with_urls(
        reports.select("accession_number", "cik", "filing_date")
    )
    return materialize(manifest, "manifest")


def accession_lookup(spark: SparkSession, lake: str) -> DataFrame:
    """Look up the index rows for the requested accessions, regardless of their format."""
    filings, requested = load_tables(spark, lake, "filings", "wanted_accessions")
    return lookups.lookup_filings(filings, accession_number=requested)


def page_slice(spark: SparkSession, lake: str) -> DataFrame:
    """Return page 3 of the sorted index with a page size of 100."""
    sort_cols = [
        "accession_number",
        "cik",
        "indexed_at",
        "filing_date",
        "submission_type",
    ]
    return lookups.get_page(
        load_table(spark, lake, "filings"), sort_cols, page=3, page_size=100
    )


def daily_batches(spark: SparkSession, lake: str) -> DataFrame:
    """Build one batch of accessions per day for a four-year transfer."""
    return lookups.build_daily_batches(load_table(spark, lake, "filings"), FOUR_YEARS)


def lookup_batch(spark: SparkSession, lake: str) -> DataFrame:
    """Count the rows and pages that each stored lookup would return."""
    return count_matches(*load_tables(spark, lake, "lookup_requests", "filings"))


def index_as_of(spark: SparkSession, lake: str) -> DataFrame:
    """Count each stored lookup's matches as of submission, and those added or removed since."""
    return count_changes(*load_tables(spark, lake, "lookup_requests", "filings"))


def request_params(spark: SparkSession, lake: str) -> DataFrame:
    """Convert stored lookups to request parameters and quarantine malformed lookups."""
    requests = load_table(spark, lake, "lookup_requests")
    quarantine_rows(stored_lookups.malformed_lookups(requests), "malformed-lookups")
    return stored_lookups.request_params(requests)


def repeated_lookups(spark: SparkSession, lake: str) -> DataFrame:
    """Find lookups that an account repeated within 24 hours, with the cost of each repeat."""
    return stored_lookups.find_repeated_lookups(
        *load_tables(spark, lake, "lookup_requests", "api_pages")
    )
