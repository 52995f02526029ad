"""Look up tables and datasets by name."""

from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from filingferry.functions.filters import build_filter_condition
from filingferry.sources.folders import Folder
from filingferry.sources.stored_table import StoredTable
from filingferry.sources.tables import SCHEMAS, load_table, table_path

# The service's name for the filings index.
FILINGS_LOOKUP = "sec-filings-lookup"

# Maps each standard dataset's user-facing key to the title used by the service.
STANDARD_DATASETS = {
    "sec_accessions": "SEC Accessions Master Index",
    "sec_master_submissions": "SEC Master Submissions Table",
    "sec_accession_cik_table": "SEC Accession CIK Table",
    "sec_documents_table": "SEC Documents Table",
    "sec_submission_details_table": "SEC Submissions Details Table",
    "simple_xbrl_table": "Simple XBRL Table",
    "proxy_voting_records_table": "Proxy Voting Records Table",
    "institutional_holdings_table": "Institutional Holdings Table",
    "metadata_ownership_table": "Insider Ownership Metadata Table",
    "reporting_owner_ownership_table": "Insider Reporting Owner Table",
    "non_derivative_transaction_ownership_table": "Insider Non-Derivative Transactions Table",
    "non_derivative_holding_ownership_table": "Insider Non-Derivative Holdings Table",
    "derivative_transaction_ownership_table": "Insider Derivative Transactions Table",
    "derivative_holding_ownership_table": "Insider Derivative Holdings Table",
    "owner_signature_ownership_table": "Insider Owner Signatures Table",
}


def dataset_catalog(
    spark: SparkSession, titles: Mapping[str, str] | None = None
) -> DataFrame:
    """Build a ``(dataset, title)`` catalog from ``titles``, defaulting to the standard datasets."""
    entries = STANDARD_DATASETS if titles is None else titles
    return spark.createDataFrame(list(entries.items()), SCHEMAS["dataset_catalog"])


def _open_path(spark: SparkSession, path: str) -> DataFrame:
    stored_table = StoredTable(spark, path)
    return stored_table.read() if stored_table.exists() else spark.read.parquet(path)


def open_table(spark: SparkSession, table: str, lake: str | None = None) -> DataFrame:
    """Open a table by its path, by its name in ``lake``, or by its name in Spark's catalog."""
    name = "filings" if table == FILINGS_LOOKUP else table
    try:
        if "/" in name:
            return _open_path(spark, name)
        if lake is None or not Folder(spark, table_path(lake, name)).exists():
            return spark.table(name)
        if name in SCHEMAS:
            return load_table(spark, lake, name)
        return _open_path(spark, table_path(lake, name))
    except AnalysisException as error:
        raise ValueError(f"Unknown table: {table}") from error


def query_table(
    spark: SparkSession, table: str, lake: str | None = None, /, **filters: Any
) -> DataFrame:
    """Return the rows matching all keyword filters, which are pushed down to the table scan."""
    df = open_table(spark, table, lake)
    return df.filter(build_filter_condition(df.schema, filters))
