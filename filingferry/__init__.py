"""Look up, copy and audit regulatory filings with Spark."""

import logging

from filingferry.client import Ferry
from filingferry.functions.accessions import accession_form, format_accession
from filingferry.functions.fields import Field
from filingferry.jobs.dataset_tables import DatasetTable
from filingferry.jobs.datasets import DatasetTransfer
from filingferry.jobs.paged_query import query_service
from filingferry.operators.copying import CopySettings
from filingferry.session import build_session
from filingferry.sources.catalog import query_table
from filingferry.sources.documents import ArchiveSource, UrlSource
from filingferry.sources.exports import ExportBinding
from filingferry.sources.service import WebService
from filingferry.sources.stored_table import StoredTable
from filingferry.stores import GcsStore, S3Store

__all__ = [
    "ArchiveSource",
    "CopySettings",
    "DatasetTable",
    "DatasetTransfer",
    "ExportBinding",
    "Ferry",
    "Field",
    "GcsStore",
    "S3Store",
    "StoredTable",
    "UrlSource",
    "WebService",
    "accession_form",
    "build_session",
    "format_accession",
    "query_service",
    "query_table",
]

logging.getLogger(__name__).addHandler(logging.NullHandler())
