"""Streaming jobs that copy newly published filings and datasets."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingferry.functions.keys import dataset_locator, fallback_filename, prefixed_key
from filingferry.jobs.reports import note_failures
from filingferry.jobs.transfers import Transfer
from filingferry.operators.copying import CopySettings, write_objects
from filingferry.operators.lookups import lookup_filings
from filingferry.sources.scratch import materialize
from filingferry.sources.stored_table import CommitMetadata, StoredTable
from filingferry.stores import ObjectStore
from filingferry.streaming.base import StreamJob


class IncrementalTransfer(StreamJob):
    """Streams the index and copies each filing that matches ``filters`` when it first appears.

    Later rows for a filing never trigger another copy, even after a failure. Failures are logged
    in the error files.
    """

    def __init__(self, transfer: Transfer, **filters: Any):
        super().__init__(transfer.workspace)
        self._transfer = transfer
        self._filters = filters

    def changes(self, filings: DataFrame) -> DataFrame:
        return (
            lookup_filings(filings, **self._filters)
            .select("accession_number")
            .dropDuplicates()
        )

    def apply(
        self, changes: DataFrame, table: StoredTable, metadata: CommitMetadata
    ) -> None:
        results = self._transfer.copy(changes)
        note_failures(results, self._transfer.errors_path)
        self._transfer.record(results, **metadata)


class DatasetMirror(StreamJob):
    """Mirrors the latest export of each catalog dataset to ``<prefix>/<key>.download``."""

    has_state = False

    def __init__(
        self,
        workspace: str,
        catalog: DataFrame,
        destination: str | ObjectStore,
        prefix: str = "latest",
        settings: CopySettings | None = None,
    ):
        super().__init__(workspace)
        self._catalog = catalog
        self._destination = destination
        self._prefix = prefix
        self._settings = settings or CopySettings()

    def changes(self, files: DataFrame) -> DataFrame:
        return files.join(self._catalog, "dataset")

    def apply(
        self, changes: DataFrame, table: StoredTable, metadata: CommitMetadata
    ) -> None:
        version_cols = ["dataset", "published_at", "file_id"]
        versions = changes.select(*version_cols, F.lit(1).alias("n_files"))
        if table.exists():
            versions = versions.union(table.read().select(versions.columns))
        # Select the latest version of each catalog dataset without shuffling payloads.
        latest = materialize(
            versions.groupBy("dataset")
            .agg(
                F.max(F.struct(*version_cols)).alias("latest"),
                F.sum("n_files").alias("n_files"),
            )
            .select("latest.*", "n_files")
        )
        new_exports = changes.join(
            F.broadcast(latest), version_cols, "left_semi"
        ).select(
            *version_cols,
            "payload",
            "content_type",
            prefixed_key(self._prefix, fallback_filename(F.col("dataset"))).alias(
                "object_key"
            ),
            dataset_locator(F.col("title")).alias("source_url"),
        )
        objects = write_objects(new_exports, self._destination, self._settings)
        if table.exists():
            objects = objects.union(table.read().select(objects.columns))
        table.replace(
            latest.join(objects.dropDuplicates(version_cols), version_cols),
            notes=metadata,
        )
