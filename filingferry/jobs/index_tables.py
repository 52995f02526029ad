"""Local tables derived from the raw filings index."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingferry.functions.accessions import accession_year
from filingferry.functions.dates import utc_midnight, utc_month
from filingferry.operators.index import INDEX_KEY, validate_filings, get_latest_records
from filingferry.sources.stored_table import CommitMetadata, StoredTable
from filingferry.sources.tables import check_schema


def publish_index(
    filings: DataFrame, workspace: str, years: Sequence[int] | None = None
) -> tuple[StoredTable, StoredTable]:
    """Publish valid index rows partitioned by filing year, and quarantine the rest.

    If ``years`` is given, only those partitions are overwritten. Returns the tables
    ``<workspace>/published`` and ``<workspace>/quarantine``; the latter has a ``verdict`` column.
    """
    filings = check_schema(filings, "filings")
    if years is not None:
        filings = filings.filter(F.year("filing_date").isin(list(years)))
    validated = validate_filings(filings)
    is_valid = F.col("verdict") == "published"
    published, quarantine = (
        StoredTable(
            filings.sparkSession, f"{workspace}/{name}", partition_by="filing_year"
        )
        for name in ("published", "quarantine")
    )
    published.replace(validated.filter(is_valid).drop("verdict"), years)
    quarantine.replace(validated.filter(~is_valid), years)
    return published, quarantine


class CurrentIndex:
    """A stored table of the latest record per filing and filer, with its first-indexed timestamp.

    The table is partitioned by accession year, so a batch of new filings and recent corrections
    rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, partition_by="accession_year")

    def read(self) -> DataFrame:
        """Return the current index rows."""
        return self._table.read().drop("accession_year")

    def merge(self, batch: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Upsert raw index rows. The merge is idempotent and independent of batch order."""
        updates = batch.withColumns(
            {
                "accession_year": accession_year(F.col("accession_number")),
                "first_indexed_at": F.col("indexed_at"),
            }
        )
        merge_keys = [*INDEX_KEY, "accession_year"]
        first_indexed_at = F.min("first_indexed_at")
        self._table.merge(
            updates,
            lambda df: get_latest_records(
                df, merge_keys, first_indexed_at=first_indexed_at
            ),
            metadata,
        )

    def catch_up(self, filings: DataFrame, first_load_before: date) -> list[str]:
        """Merge rows indexed before ``first_load_before`` as one batch, and later rows by month.

        Each batch's row count is stored in the commit metadata, and batches with an unchanged count
        are skipped. A restart therefore resumes at the first unmerged batch, and a month with new
        rows is merged again. Returns the names of the merged batches.
        """
        filings = check_schema(filings, "filings")
        indexed_at = F.col("indexed_at")
        batch_name = F.when(
            indexed_at < utc_midnight(first_load_before), f"before {first_load_before}"
        )
        batches = (
            filings.groupBy(
                batch_name.otherwise(utc_month(indexed_at).cast("string")).alias("name")
            )
            .agg(
                F.unix_micros(F.min(indexed_at)),
                F.unix_micros(F.max(indexed_at)),
                F.count("*"),
            )
            .collect()
        )
        committed_counts = self._table.notes()
        merged_batches = []
        for batch_name, min_micros, max_micros, n_rows in sorted(
            batches, key=lambda batch: batch[1]
        ):
            if committed_counts.get(batch_name) != n_rows:
                bounds = (
                    F.timestamp_micros(F.lit(micros))
                    for micros in (min_micros, max_micros)
                )
                self.merge(
                    filings.filter(indexed_at.between(*bounds)), {batch_name: n_rows}
                )
                merged_batches.append(batch_name)
        if not self._table.exists():
            self.merge(filings)
        return merged_batches
