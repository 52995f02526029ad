"""Download whole datasets from the service via expiring download URLs."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from filingferry.functions.keys import (
    dataset_filename,
    is_safe_key,
    prefixed_key,
    strip_url_credentials,
)
from filingferry.functions.numbers import TOTAL_AMOUNT_TYPE
from filingferry.jobs.reports import TransferReport, report_transfer
from filingferry.operators.chunks import copy_files
from filingferry.operators.copying import CopySettings
from filingferry.operators.tickets import read_tickets, resolve_datasets
from filingferry.sources.scratch import materialize
from filingferry.sources.service import DatasetService
from filingferry.stores import ObjectStore

# Optional request columns and their types. Only request_id and dataset are required.
_OPTION_TYPES = {
    "file_name": "string",
    "key_prefix": "string",
    "retry_errors": "int",
    "folder": "string",
}

# Request columns preserved across retry attempts.
_PASSTHROUGH_COLUMNS = [
    "request_id",
    "dataset",
    "locator",
    "retry_errors",
    "folder",
    "name",
    "declared",
    "attempts",
    "total_charge",
]


@dataclass(frozen=True)
class DatasetTransfer:
    """Transfers datasets listed in ``catalog`` from ``service`` to ``destination``."""

    service: DatasetService
    catalog: DataFrame
    destination: str | ObjectStore
    settings: CopySettings = field(default_factory=CopySettings)
    errors_path: str | None = None

    def download(self, dataset: str, file_name: str | None = None) -> Row:
        """Download one dataset without retries and return its result row. Raise on any failure."""
        requests = self._requests(
            [dataset], file_name=F.lit(file_name), retry_errors=F.lit(0)
        )
        result = self.copy_requests(requests).results.first()
        if result.status in ("unknown_dataset", "unsafe_key"):
            raise ValueError(result.error)
        if not result.success:
            raise OSError(result.error)
        return result

    def copy_datasets(
        self, datasets: Sequence[str], prefix: str | None = None
    ) -> TransferReport:
        """Copy each distinct dataset under ``prefix``. Unknown ones are reported as failures."""
        return self.copy_requests(self._requests(datasets, key_prefix=F.lit(prefix)))

    def copy_requests(self, requests: DataFrame) -> TransferReport:
        """Process ``(request_id, dataset)`` requests, fetching a new URL for each attempt.

        The optional columns ``file_name``, ``key_prefix``, ``retry_errors`` and ``folder`` (within
        the destination) apply per request. The first ticket fixes the object key for all attempts.

        Each result's ``status`` is ``ok``, ``unknown_dataset``, ``unsafe_key``, ``api_error`` (the
        ticket request was rejected; not retried) or ``failed`` (every download attempt failed).
        ``attempts`` counts the URLs tried and ``total_charge`` sums the charges for all tickets.
        """
        resolved = resolve_datasets(
            self._with_options(requests), self.catalog
        ).withColumns(
            {"attempts": F.lit(0), "total_charge": F.lit(0).cast(TOTAL_AMOUNT_TYPE)}
        )
        is_known = F.col("error_text").isNull()
        unknown_results = resolved.filter(~is_known).select(
            "request_id",
            "dataset",
            "attempts",
            "total_charge",
            F.lit(False).alias("success"),
            F.lit("unknown_dataset").alias("status"),
            F.col("error_text").alias("error"),
        )

        pending = resolved.filter(is_known)
        finished_dfs = []
        should_retry = (F.col("status") == "failed") & (
            F.col("attempts") <= F.col("retry_errors")
        )
        for attempt_no in count(1):
            self.settings.wait_before(attempt_no)
            attempt_results = self._attempt(pending, attempt_no)
            finished_dfs.append(attempt_results.filter(~should_retry))
            pending = attempt_results.filter(should_retry).select(_PASSTHROUGH_COLUMNS)
            if pending.isEmpty():
                break

        results = (
            reduce(DataFrame.unionByName, finished_dfs)
            .drop("locator", "retry_errors")
            .withColumnsRenamed({"name": "object_key", "declared": "declared_bytes"})
            .unionByName(unknown_results, allowMissingColumns=True)
        )
        return report_transfer(materialize(results, "datasets"), self.errors_path)

    def _requests(self, datasets: Sequence[str], **options: Column) -> DataFrame:
        request_rows = list(enumerate(dict.fromkeys(datasets), start=1))
        spark = self.catalog.sparkSession
        requests = spark.createDataFrame(
            request_rows, "request_id bigint, dataset string"
        )
        return requests.withColumns(options)

    def _with_options(self, requests: DataFrame) -> DataFrame:
        options = {
            name: (F.col(name) if name in requests.columns else F.lit(None)).cast(
                data_type
            )
            for name, data_type in _OPTION_TYPES.items()
        }
        options["retry_errors"] = F.coalesce(
            options["retry_errors"], F.lit(self.settings.retry_errors)
        )
        return requests.withColumns(options).select("request_id", "dataset", *options)

    def _attempt(self, pending: DataFrame, attempt_no: int) -> DataFrame:
        """Fetch a ticket for each pending request and attempt the download."""
        ticket_requests = pending.withColumnRenamed("total_charge", "charged")
        tickets = read_tickets(
            self.service.ask(ticket_requests, attempt_no, self.settings)
        )
        url, name = F.col("download_url"), F.col("name")
        has_ticket = url.isNotNull()
        if attempt_no == 1:
            file_name = F.coalesce("file_name", dataset_filename(url, F.col("dataset")))
            key = F.when(has_ticket, prefixed_key(F.col("key_prefix"), file_name))
            tickets = tickets.withColumns(
                {"name": key, "declared": F.col("declared_bytes")}
            )

        link = F.col("link") if "link" in tickets.columns else url
        cumulative_charge = (F.col("charged") + F.zeroifnull("total_charge")).cast(
            TOTAL_AMOUNT_TYPE
        )
        files = tickets.withColumn("total_charge", cumulative_charge).select(
            *_PASSTHROUGH_COLUMNS,
            "remaining_balance",
            "error_text",
            F.when(has_ticket & is_safe_key(name), link).alias("link"),
            prefixed_key(F.col("folder"), name).alias("object_key"),
            strip_url_credentials(url).alias("source_url"),
        )
        copy_results = copy_files(
            files, self.service.transport, self.destination, self.settings
        )

        was_attempted = F.col("link").isNotNull()
        status = (
            F.when(F.col("success"), "ok")
            .when(was_attempted, "failed")
            .when(F.col("error_text").isNotNull(), "api_error")
            .otherwise("unsafe_key")
        )
        rejection_reason = F.coalesce(
            "error_text", F.concat(F.lit("Unsafe key: "), name)
        )
        return copy_results.withColumns(
            {
                "status": status,
                "attempts": F.col("attempts") + was_attempted.cast("int"),
                "error": F.when(was_attempted, F.col("error")).otherwise(
                    rejection_reason
                ),
            }
        ).drop("link", "object_key", "error_text")
