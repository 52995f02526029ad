"""Streaming jobs that monitor the copy attempt log."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.accessions import parse_object_name, accession_year
from filingferry.functions.dates import micros_between, utc_midnight, utc_month
from filingferry.functions.keys import url_key
from filingferry.functions.numbers import sum_or_zero
from filingferry.functions.text import with_pushdown_barrier
from filingferry.operators.attempts import copied_bytes, was_reachable
from filingferry.operators.ordered import max_before, running_max, scan_in_order
from filingferry.operators.skew import salted_join
from filingferry.sources.scratch import materialize
from filingferry.sources.stored_table import CommitMetadata, StoredTable
from filingferry.streaming.base import StreamJob

_MICROSECOND = timedelta(microseconds=1)


def _add_microseconds(timestamp: Column, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def _explode_months(since: Column, until: Column) -> Column:
    """Explode a time range into one row per ``month`` it overlaps."""
    months = F.sequence(utc_month(since), utc_month(until), F.expr("INTERVAL 1 MONTH"))
    return F.explode(months).alias("month")


class FailureWindows(StreamJob):
    """Aggregates attempts, failures and bytes per provider and sliding window, including late data.

    ``alert`` is set when a window has at least ``min_attempts`` attempts and more than half failed.
    """

    partition_by = "month"

    def __init__(
        self,
        workspace: str,
        jobs: DataFrame,
        length: str = "1 hour",
        slide: str = "15 minutes",
        min_attempts: int = 10,
    ):
        super().__init__(workspace)
        self._providers = jobs.select("job_id", "provider")
        self._window = F.window("finished_at", length, slide)
        self._min_attempts = min_attempts

    def changes(self, attempts: DataFrame) -> DataFrame:
        projected = attempts.select(
            "attempt_id", "job_id", "finished_at", "success", "size_bytes"
        )
        return projected.dropDuplicates(["attempt_id"])

    def apply(
        self, changes: DataFrame, table: StoredTable, metadata: CommitMetadata
    ) -> None:
        metrics = {
            "n_attempts": F.count("*"),
            "n_failed": F.count_if(~F.col("success")),
            "bytes_copied": sum_or_zero(copied_bytes()),
        }
        increments = (
            salted_join(
                changes, self._providers, ["job_id"], "left", spread_by=["attempt_id"]
            )
            .groupBy("provider", self._window["start"].alias("window_start"))
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .withColumn(self.partition_by, utc_month(F.col("window_start")))
        )
        n_attempts = F.col("n_attempts")
        alert = (n_attempts >= self._min_attempts) & (
            F.col("n_failed") * 2 > n_attempts
        )

        def sum_metrics(windows: DataFrame) -> DataFrame:
            grouped = windows.groupBy("provider", "window_start", self.partition_by)
            totals = grouped.agg(*(F.sum(name).alias(name) for name in metrics))
            return totals.withColumn("alert", alert)

        table.merge(
            materialize(increments.withColumn("alert", alert)), sum_metrics, metadata
        )


class FailureBursts(StreamJob):
    """Sessionizes each job's transient failures into bursts separated by more than ``gap``.

    Spark finalizes session windows once the watermark passes. Here each new failure starts as its
    own burst and is merged with adjacent stored bursts, so a late event can still merge two bursts.
    """

    partition_by = "month"

    def __init__(self, workspace: str, gap: timedelta = timedelta(seconds=3)):
        super().__init__(workspace)
        self._gap_micros = gap // _MICROSECOND

    def changes(self, attempts: DataFrame) -> DataFrame:
        return (
            attempts.filter(~F.col("success") & was_reachable())
            .select("attempt_id", "job_id", "finished_at", "http_status")
            .dropDuplicates(["attempt_id"])
            .select(
                "job_id",
                F.col("finished_at").alias("first_at"),
                F.col("finished_at").alias("last_at"),
                F.lit(1).cast("bigint").alias("n_failures"),
                F.col("http_status")
                .eqNullSafe(429)
                .cast("bigint")
                .alias("n_throttled"),
            )
        )

    def apply(
        self, changes: DataFrame, table: StoredTable, metadata: CommitMetadata
    ) -> None:
        candidates = None
        max_duration = table.notes().get("longest_micros", 0)
        if table.exists():
            # Bursts are partitioned by start month, so look back by the longest burst's duration.
            ts, gap = F.col("first_at"), self._gap_micros
            months = _explode_months(
                _add_microseconds(ts, -max_duration - gap), _add_microseconds(ts, gap)
            )
            stored = table.read(table.partitions_of(changes.select(months)))
            candidates = self._within_reach(stored, changes)
        bursts = (
            changes
            if candidates is None
            else changes.union(candidates.select(changes.columns))
        )
        merged = materialize(
            self._merge(bursts).withColumn("month", utc_month(F.col("first_at")))
        )
        batch_max = merged.agg(
            F.max(micros_between(F.col("first_at"), F.col("last_at")))
        ).first()[0]
        metadata = {**metadata, "longest_micros": max(max_duration, batch_max or 0)}
        table.upsert(merged, ["job_id", "first_at"], candidates, metadata)

    def _within_reach(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the stored bursts within ``gap`` of the time range of their job's new failures."""
        time_ranges = changes.groupBy("job_id").agg(
            F.min("first_at").alias("since"), F.max("last_at").alias("until")
        )
        return materialize(
            salted_join(stored, time_ranges, ["job_id"], spread_by=["first_at"])
            .filter(
                micros_between(F.col("last_at"), F.col("since")) <= self._gap_micros
            )
            .filter(
                micros_between(F.col("until"), F.col("first_at")) <= self._gap_micros
            )
            .select(stored.columns)
        )

    def _merge(self, bursts: DataFrame) -> DataFrame:
        first_at = F.col("first_at")
        prev_end = F.col("reach")
        starts_burst = prev_end.isNull() | (
            micros_between(prev_end, first_at) > self._gap_micros
        )
        sessionized = scan_in_order(
            bursts.groupBy("job_id", first_at).agg(*self._totals()),
            ["job_id"],
            ["first_at"],
            {"reach": max_before(F.col("last_at"))},
            {"start": running_max(F.when(starts_burst, first_at))},
        )
        return sessionized.groupBy("job_id", F.col("start").alias("first_at")).agg(
            *self._totals()
        )

    @staticmethod
    def _totals() -> list[Column]:
        sums = (F.sum(name).alias(name) for name in ("n_failures", "n_throttled"))
        return [F.max("last_at").alias("last_at"), *sums]


class CopyLag(StreamJob):
    """Tracks the lag from when a filing is first indexed to its first copy within ``deadline``.

    Only filings first indexed on or after ``since`` are included.

    A late index row can move a filing's first-indexed time earlier and change which copies qualify,
    so a watermarked stream-stream join would not work. Instead, the state store holds each filing's
    first-indexed time and ``<workspace>/copies`` holds the copies, partitioned by month. Each batch
    recomputes the filings affected by either input. Results are partitioned by accession year, so a
    batch reads only the partitions it affects.
    """

    partition_by = "accession_year"

    def __init__(
        self, workspace: str, since: date, deadline: timedelta = timedelta(hours=72)
    ):
        super().__init__(workspace)
        self._since = since
        self._deadline = deadline

    def changes(self, filings: DataFrame, attempts: DataFrame) -> DataFrame:
        accession = with_pushdown_barrier(
            parse_object_name(url_key(F.col("url")))
        ).alias("accession_number")
        is_eligible = F.col("success") & (
            F.col("finished_at") >= utc_midnight(self._since)
        )
        copies = attempts.filter(is_eligible).select(accession, "finished_at").dropna()
        return (
            filings.select("accession_number", "indexed_at")
            .unionByName(copies, allowMissingColumns=True)
            .groupBy("accession_number", "finished_at")
            .agg(F.min("indexed_at").alias("first_indexed_at"))
        )

    def apply(
        self, changes: DataFrame, table: StoredTable, metadata: CommitMetadata
    ) -> None:
        indexed_at = F.col("first_indexed_at")
        finished_at = F.col("finished_at")
        copies = StoredTable(changes.sparkSession, f"{self.workspace}/copies", "month")
        # Copies are only aggregated with min, so duplicates from a replayed batch are harmless.
        new_copies = changes.select("accession_number", finished_at).dropna()
        copies.append(new_copies.withColumn("month", utc_month(finished_at)))

        filings = changes.select("accession_number", indexed_at)
        existing = None
        if table.exists():
            changed_keys = changes.select("accession_number").distinct()
            stored = table.read(table.partitions_of(self._by_year(changes)))
            existing = materialize(
                stored.join(changed_keys, "accession_number", "left_semi")
            )
            filings = filings.union(existing.select(filings.columns))
        filings = filings.groupBy("accession_number").agg(
            F.min(indexed_at).alias("first_indexed_at")
        )
        lags = self._lags(
            filings.filter(indexed_at >= utc_midnight(self._since)), copies
        )
        table.upsert(
            materialize(self._by_year(lags)), ["accession_number"], existing, metadata
        )

    def _by_year(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.partition_by, accession_year(F.col("accession_number"))
        )

    def _lags(self, filings: DataFrame, copies: StoredTable) -> DataFrame:
        indexed_at = F.col("first_indexed_at")
        finished_at = F.col("finished_at")
        due_at = _add_microseconds(indexed_at, self._deadline // _MICROSECOND)
        candidates = copies.read(
            copies.partitions_of(filings.select(_explode_months(indexed_at, due_at)))
        )
        return (
            salted_join(
                candidates, filings, ["accession_number"], spread_by=["finished_at"]
            )
            .filter(finished_at.between(indexed_at, due_at))
            .unionByName(filings, allowMissingColumns=True)
            .groupBy("accession_number", indexed_at)
            .agg(F.min(finished_at).alias("copied_at"))
            .withColumn("lag_micros", micros_between(indexed_at, F.col("copied_at")))
        )
