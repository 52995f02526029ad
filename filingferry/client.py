"""High-level client for querying tables, downloading datasets and copying filings or datasets."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from filingferry.functions.fields import INDEX_FIELDS, Field
from filingferry.functions.filters import normalize_accession_filter
from filingferry.jobs.datasets import DatasetTransfer
from filingferry.jobs.paged_query import query_service
from filingferry.jobs.reports import TransferReport
from filingferry.jobs.service_lookups import resolve_accessions
from filingferry.jobs.transfers import Transfer
from filingferry.operators.copying import CopySettings
from filingferry.operators.lookups import check_filing_filters, lookup_filings
from filingferry.sources.catalog import (
    FILINGS_LOOKUP,
    dataset_catalog,
    open_table,
    query_table,
)
from filingferry.sources.documents import (
    ArchiveSource,
    DocumentSource,
    check_source_name,
)
from filingferry.sources.folders import Folder
from filingferry.sources.paging import Paging
from filingferry.sources.scratch import new_scratch_folder
from filingferry.sources.service import WebService
from filingferry.sources.tables import table_path
from filingferry.stores import ObjectStore


@dataclass(frozen=True)
class Ferry:
    """Client that holds the data source configuration for queries and transfers.

    Tables are read from ``service`` if set, otherwise from the ``lake`` directory or the Spark
    catalog. Documents are read from ``documents``, falling back to the ``filing_objects`` table.
    Datasets always require a ``service``.

    Transfer methods forward extra keyword arguments, such as ``max_workers`` and ``retry_errors``,
    to :class:`CopySettings`. Results and error files are written to ``workspace``, which defaults
    to a new directory under ``spark.checkpoint.dir``. ``errors_name=None`` disables error files.
    """

    spark: SparkSession
    lake: str | None = None
    service: WebService | None = None
    documents: DocumentSource | None = None

    def query_database(
        self,
        database: str,
        /,
        *,
        page_size: int = Paging.page_size,
        n_slices: int = Paging.n_slices,
        max_workers: int | None = None,
        quiet: bool = False,
        fields: Sequence[Field] | None = None,
        **filters: Any,
    ) -> DataFrame:
        """Return the table rows matching all keyword filters (each a scalar, list or range).

        For service queries, ``fields`` selects the fields to read. If omitted, every field becomes
        a column, with the five standard filings index fields typed and listed first. A single-page
        result takes one request; see :class:`Paging` for how larger results are paginated.
        """
        if self.service is None:
            return query_table(self.spark, database, self.lake, **filters)
        return query_service(
            self.spark,
            self.service,
            database,
            filters,
            fields=fields or (INDEX_FIELDS if database == FILINGS_LOOKUP else None),
            keep_others=not fields,
            quiet=quiet,
            page_size=page_size,
            n_slices=n_slices,
            max_workers=max_workers,
        ).rows

    def bucket_transfer(
        self,
        source_bucket: str,
        destination: str | ObjectStore,
        *,
        cik: Any = None,
        submission_type: Any = None,
        filing_date: Any = None,
        accession_number: Any = None,
        force_daily: bool = True,
        prefix: str | None = None,
        workspace: str | None = None,
        errors_name: str | None = "errors",
        **settings: Any,
    ) -> TransferReport:
        """Look up filings and copy their documents to ``destination``.

        ``accession_number`` also accepts a DataFrame of any size.
        """
        check_source_name(source_bucket)
        transfer = Transfer(
            self.documents
            or ArchiveSource(open_table(self.spark, "filing_objects", self.lake)),
            destination,
            workspace or new_scratch_folder(self.spark, "transfer"),
            prefix,
            CopySettings(**settings),
            errors_name,
        )
        filings_df = self._lookup(
            transfer, cik, submission_type, filing_date, accession_number
        )
        return transfer.copy_filings(filings_df, filing_date if force_daily else None)

    def download_dataset(
        self,
        dataset: str,
        destination: str | ObjectStore,
        filename: str | None = None,
        **settings: Any,
    ) -> Row:
        """Download one dataset into ``destination``; return its name, size, hashes and cost."""
        transfer = self._datasets(destination, CopySettings(**settings), None)
        return transfer.download(dataset, filename)

    def datasets_transfer(
        self,
        datasets: Sequence[str],
        destination: str | ObjectStore,
        *,
        prefix: str | None = None,
        workspace: str | None = None,
        errors_name: str | None = "errors",
        **settings: Any,
    ) -> TransferReport:
        """Copy datasets to ``destination``, requesting a new download URL on each retry."""
        workspace = workspace or new_scratch_folder(self.spark, "datasets")
        errors_path = f"{workspace}/{errors_name}" if errors_name else None
        transfer = self._datasets(destination, CopySettings(**settings), errors_path)
        return transfer.copy_datasets(datasets, prefix)

    def _lookup(
        self,
        transfer: Transfer,
        cik: Any,
        submission_types: Any,
        dates: Any,
        accessions: Any,
    ) -> DataFrame:
        check_filing_filters(cik, submission_types, dates, accessions)
        if self.service is None:
            index_df = open_table(self.spark, FILINGS_LOOKUP, self.lake)
            return lookup_filings(index_df, cik, submission_types, dates, accessions)
        if isinstance(accessions, DataFrame):
            result = resolve_accessions(
                self.spark, self.service, accessions, transfer.workspace
            )
            return result.rows.filter("n_records > 0")
        return self.query_database(
            FILINGS_LOOKUP,
            fields=INDEX_FIELDS,
            cik=cik,
            submissionType=submission_types,
            filingDate=dates,
            accessionNumber=normalize_accession_filter(accessions),
        )

    def _datasets(
        self,
        destination: str | ObjectStore,
        settings: CopySettings,
        errors_path: str | None,
    ) -> DatasetTransfer:
        if self.service is None:
            raise ValueError("Datasets are handed out by a service, and none was given")
        if (
            self.lake
            and Folder(self.spark, table_path(self.lake, "dataset_catalog")).exists()
        ):
            catalog_df = open_table(self.spark, "dataset_catalog", self.lake)
        else:
            catalog_df = dataset_catalog(self.spark)
        return DatasetTransfer(
            self.service, catalog_df, destination, settings, errors_path
        )
