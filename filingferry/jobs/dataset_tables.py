"""Incrementally load downloaded dataset exports into typed tables, ingesting each file once."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingferry.functions.accessions import accession_year
from filingferry.operators.index import compare_with_index
from filingferry.operators.skew import broadcast_if_small
from filingferry.sources.exports import ExportBinding
from filingferry.sources.stored_table import CommitMetadata, StoredTable

_PARTITION_COLUMN = "key_group"
_N_HASHED_PARTITIONS = 64


class DatasetTable:
    """Target table for a dataset's exports, stored in ``<workspace>/<dataset>``.

    ``files`` has columns ``(file_id, url, size_bytes, published_at)`` and defaults to all files at
    the binding's location. Previously ingested files are skipped. The file manifest and quarantine
    are written first and become visible only once the main table commits their load id, so an
    interrupted load can be safely retried.
    """

    def __init__(self, spark: SparkSession, binding: ExportBinding, workspace: str):
        self._spark = spark
        self._binding = binding
        dataset_dir = f"{workspace}/{binding.dataset}"
        self._rows = StoredTable(spark, f"{dataset_dir}/rows", _PARTITION_COLUMN)
        self._files = StoredTable(spark, f"{dataset_dir}/files")
        self._quarantine = StoredTable(spark, f"{dataset_dir}/quarantine")

    def read(self) -> DataFrame:
        """Return the rows loaded so far."""
        return self._rows.read().drop(_PARTITION_COLUMN)

    def quarantine(self) -> DataFrame:
        """Return invalid records and unreadable files, with ``file_id`` and ``reason``."""
        return self._committed(self._quarantine)

    def load(self, files: DataFrame | None = None) -> DataFrame:
        """Append valid records from new files and return the table."""

        def append(
            valid_df: DataFrame, new_files_df: DataFrame, metadata: CommitMetadata
        ) -> None:
            self._rows.append(
                valid_df.withColumn(_PARTITION_COLUMN, F.lit(0)), metadata
            )

        return self._take_in(files, append)

    def merge(self, key: Sequence[str], files: DataFrame | None = None) -> DataFrame:
        """Upsert valid records from new files by ``key`` and return the table.

        Keeps the record from the latest file, breaking ties within a file by the greatest values,
        so the result is independent of merge order. ``n_files`` counts the files containing a key.

        Only partitions with new records are rewritten. Rows are partitioned by accession year if
        the key includes ``accession_number``, and by a hash of the key otherwise.
        """
        if "accession_number" in key:
            partition = accession_year(F.col("accession_number"))
        else:
            partition = F.pmod(F.hash(*key), F.lit(_N_HASHED_PARTITIONS))
        value_cols = [name for name in self._binding.columns if name not in key]
        latest = F.max(F.struct("published_at", "file_id", *value_cols)).alias("winner")

        def merge_by_key(df: DataFrame) -> DataFrame:
            merged_df = df.groupBy(*key).agg(latest, F.sum("n_files").alias("n_files"))
            return merged_df.select(
                *key, "winner.*", "n_files", partition.alias(_PARTITION_COLUMN)
            )

        def upsert(
            valid_df: DataFrame, new_files_df: DataFrame, metadata: CommitMetadata
        ) -> None:
            dates_df = broadcast_if_small(
                new_files_df.select("file_id", "published_at"), 32
            )
            per_file_df = (
                valid_df.join(dates_df, "file_id").groupBy(*key, "file_id").agg(latest)
            )
            updates_df = per_file_df.select(
                *key, "winner.*", F.lit(1).cast("bigint").alias("n_files")
            )
            self._rows.merge(
                updates_df.withColumn(_PARTITION_COLUMN, partition),
                merge_by_key,
                metadata,
            )

        return self._take_in(files, upsert)

    def _committed(self, side_table: StoredTable) -> DataFrame:
        committed_load_ids = list(self._rows.notes())
        return (
            side_table.read()
            .filter(F.col("load_id").isin(committed_load_ids))
            .drop("load_id")
        )

    def _take_in(
        self,
        files: DataFrame | None,
        commit: Callable[[DataFrame, DataFrame, CommitMetadata], None],
    ) -> DataFrame:
        new_files_df = self._binding.list_files(self._spark) if files is None else files
        new_files_df = new_files_df.dropDuplicates(["file_id"])
        if self._rows.exists():
            new_files_df = new_files_df.join(
                self._committed(self._files), "file_id", "left_anti"
            )
            if new_files_df.isEmpty():
                return self.read()

        load_id = uuid4().hex
        load_id_col = F.lit(load_id).alias("load_id")
        self._files.append(
            new_files_df.select(
                "file_id", "url", "size_bytes", "published_at", load_id_col
            )
        )
        new_files_df = self._files.read().filter(F.col("load_id") == load_id)

        parsed_df = self._binding.parse(new_files_df)
        is_valid = F.col("reason").isNull()
        self._quarantine.append(
            parsed_df.filter(~is_valid).select("file_id", "line", "reason", load_id_col)
        )
        valid_df = parsed_df.filter(is_valid).select("file_id", *self._binding.columns)
        commit(valid_df, new_files_df, {load_id: True})
        return self.read()


def reconcile_links(
    binding: ExportBinding, files: DataFrame, filings: DataFrame, workspace: str
) -> DataFrame:
    """Reconcile filer link exports against the index and return per-file counts by outcome.

    Records missing from or conflicting with the index are written to ``<workspace>/mismatches``.
    """
    links_df = (
        binding.parse(files).filter(F.col("reason").isNull()).drop("line", "reason")
    )
    finding = F.col("finding")
    mismatch_table = StoredTable(files.sparkSession, f"{workspace}/mismatches")
    mismatch_table.replace(
        compare_with_index(links_df, filings).filter(finding != "equal")
    )
    n_lines, n_unindexed, n_different = (
        F.count_if(finding == name) for name in ("line", "unindexed", "different")
    )
    return (
        links_df.select("file_id", F.lit("line").alias("finding"))
        .union(mismatch_table.read().select("file_id", finding))
        .unionByName(files.select("file_id"), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            n_lines.alias("n_lines"),
            n_unindexed.alias("n_unindexed"),
            (n_lines - n_unindexed - n_different).alias("n_equal"),
            n_different.alias("n_different"),
        )
    )
