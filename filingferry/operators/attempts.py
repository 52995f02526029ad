"""Reports on the copy attempt log. The log may contain duplicate rows, which are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.dates import MICROS_PER_SECOND, micros_between
from filingferry.functions.keys import is_safe_key, prefixed_key, url_key
from filingferry.functions.numbers import sum_or_zero
from filingferry.operators.job_queue import is_daily, job_days, worker_limit
from filingferry.operators.ordered import last_before, running_sum, scan_in_order
from filingferry.operators.skew import salted_join

TOTAL_COLUMNS = ["n_total", "n_success", "n_failed", "total_bytes"]


def copied_bytes() -> Column:
    """Return ``size_bytes`` for a successful copy and null for a failed one."""
    return F.when(F.col("success"), F.col("size_bytes"))


def transfer_aggregates() -> list[Column]:
    """Build the ``TOTAL_COLUMNS`` aggregate expressions from ``success`` and ``size_bytes``."""
    success = F.col("success")
    return [
        F.count(success).alias("n_total"),
        F.count_if(success).alias("n_success"),
        F.count_if(~success).alias("n_failed"),
        sum_or_zero(copied_bytes()).alias("total_bytes"),
    ]


def was_reachable() -> Column:
    """Check whether an attempt could have succeeded: any status except 404, or no response."""
    return ~F.col("http_status").eqNullSafe(404)


def outcomes(attempts: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest attempt for each job and URL."""
    latest = F.max_by(F.struct(*columns), "attempt_id").alias("last")
    return (
        attempts.groupBy("job_id", "url").agg(latest).select("job_id", "url", "last.*")
    )


def with_job_columns(attempts: DataFrame, jobs: DataFrame, *columns: str) -> DataFrame:
    """Left join the given job columns onto each attempt; they are null if the job is unknown."""
    settings = jobs.select("job_id", *columns)
    return salted_join(attempts, settings, ["job_id"], "left", spread_by=["attempt_id"])


def get_destination_keys(attempts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the object key for each job and URL, with and without the job's prefix."""
    urls = attempts.select("job_id", "url").distinct()
    prefixes = jobs.select("job_id", "key_prefix")
    return (
        salted_join(urls, prefixes, ["job_id"], "left", spread_by=["url"])
        .withColumn("url_key", url_key(F.col("url")))
        .withColumn("object_key", prefixed_key(F.col("key_prefix"), F.col("url_key")))
        .withColumn("is_safe", is_safe_key(F.col("object_key")))
        .drop("key_prefix")
    )


def get_final_failures(attempts: DataFrame) -> DataFrame:
    """Return an error file entry for each job and URL whose latest attempt failed."""
    latest = outcomes(attempts, "batch_date", "success", "error_text")
    return latest.filter(~F.col("success")).withColumnRenamed("error_text", "error")


def compute_job_totals(attempts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute document, byte and attempt totals for every job in either table."""
    attempt_counts = attempts.groupBy("job_id").agg(
        F.count_distinct("attempt_id").alias("n_attempts")
    )
    return (
        outcomes(attempts, "success", "size_bytes")
        .unionByName(jobs.select("job_id"), allowMissingColumns=True)
        .groupBy("job_id")
        .agg(*transfer_aggregates())
        .join(attempt_counts, "job_id", "left")
        .fillna(0, "n_attempts")
    )


def compute_daily_totals(attempts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute totals per daily job and batch date, zero-filling dates with no attempts."""
    batch_dates = jobs.filter(is_daily()).select(
        "job_id", F.explode(F.array_distinct(job_days())).alias("batch_date")
    )
    totals = (
        outcomes(attempts, "batch_date", "success", "size_bytes")
        .groupBy("job_id", "batch_date")
        .agg(*transfer_aggregates())
    )
    return batch_dates.join(totals, ["job_id", "batch_date"], "left").fillna(
        0, TOTAL_COLUMNS
    )


def compute_cumulative_bytes(attempts: DataFrame) -> DataFrame:
    """Accumulate files and bytes per batch in URL order; completion order is nondeterministic."""
    progress = {
        "files_done": running_sum(F.lit(1)),
        "bytes_done": running_sum(copied_bytes()),
    }
    latest = outcomes(attempts, "batch_date", "success", "size_bytes")
    running_totals = scan_in_order(latest, ["job_id", "batch_date"], ["url"], progress)
    return running_totals.select("job_id", "url", "batch_date", "success", *progress)


def get_unresolved_failures(attempts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Summarize failures since the last success for each provider and URL, across all jobs."""
    sort_key = F.struct("finished_at", "attempt_id")
    enriched = with_job_columns(attempts, jobs, "provider").select(
        # A struct join key is null-safe, so rows with an unknown provider still match.
        F.struct("provider", "url").alias("target"),
        "attempt_id",
        "job_id",
        "finished_at",
        "success",
        "http_status",
        "error_text",
    )
    last_success = (
        enriched.filter("success")
        .groupBy("target")
        .agg(F.max(sort_key).alias("succeeded"))
    )
    failures = enriched.filter(~F.col("success")).distinct()
    return (
        salted_join(
            failures, last_success, ["target"], "left", spread_by=["attempt_id"]
        )
        .filter(F.col("succeeded").isNull() | (sort_key > F.col("succeeded")))
        .groupBy("target.provider", "target.url")
        .agg(
            F.count("*").alias("n_failures"),
            F.count_distinct("job_id").alias("n_jobs"),
            F.min("finished_at").alias("failing_since"),
            F.max_by("http_status", sort_key).alias("last_status"),
            F.max_by("error_text", sort_key).alias("last_error"),
        )
    )


def summarize_errors(attempts: DataFrame) -> DataFrame:
    """Group failed attempts by HTTP status and first error line, masking the URL and numbers."""
    first_line = F.substring_index("error_text", "\n", 1)
    pattern = F.regexp_replace(
        F.replace(first_line, "url", F.lit("<url>")), "[0-9]+", "#"
    )
    return (
        attempts.filter(~F.col("success"))
        .groupBy("http_status", pattern.alias("pattern"))
        .agg(
            F.count_distinct("attempt_id").alias("n_attempts"),
            F.count_distinct("url").alias("n_urls"),
            F.count_distinct("job_id").alias("n_jobs"),
            F.min("finished_at").alias("first_at"),
            F.max("finished_at").alias("last_at"),
        )
    )


def compute_retry_effectiveness(attempts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute the success rate and early retry count per provider and attempt number.

    A retry is *linked* if the previous attempt for the job and URL failed and was numbered one
    lower. It is *early* if it also started before the default backoff (1, 2, 4... seconds) elapsed.
    """
    enriched = with_job_columns(attempts, jobs, "provider").select(
        "attempt_id",
        "job_id",
        "url",
        "provider",
        "attempt_no",
        "started_at",
        "finished_at",
        "success",
    )
    lag_columns = {
        "previous": last_before(F.struct("attempt_no", "success", "finished_at"))
    }
    lagged = scan_in_order(
        enriched.distinct(), ["job_id", "url"], ["attempt_id"], lag_columns
    )

    previous = F.col("previous")
    attempt_no = F.col("attempt_no").cast("bigint")
    is_linked = ~previous["success"] & (previous["attempt_no"] == attempt_no - 1)
    delay = micros_between(previous["finished_at"], F.col("started_at"))
    return lagged.groupBy("provider", "attempt_no").agg(
        F.count("*").alias("n_attempts"),
        F.count_if("success").alias("n_success"),
        (F.count_if("success") / F.count("*")).alias("success_rate"),
        F.count_if(is_linked).alias("n_linked"),
        F.count_if(
            is_linked & (delay < F.pow(2, attempt_no - 2) * MICROS_PER_SECOND)
        ).alias("n_early"),
    )


def compute_peak_concurrency(attempts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Find each job's peak concurrency, when it first occurred and if it exceeded the limit."""

    def build_event(timestamp_col: str, delta: int) -> Column:
        return F.struct(F.col(timestamp_col).alias("at"), F.lit(delta).alias("change"))

    events = (
        attempts.filter(F.col("finished_at") > F.col("started_at"))
        .select("attempt_id", "job_id", "started_at", "finished_at")
        .distinct()
        .select(
            "job_id",
            F.inline(
                F.array(build_event("started_at", 1), build_event("finished_at", -1))
            ),
        )
    )
    # End events sort before start events with the same timestamp, so the sum never overcounts.
    running_count = {"running": running_sum(F.col("change"))}
    return (
        scan_in_order(events, ["job_id"], ["at", "change"], running_count)
        .groupBy("job_id")
        .agg(
            F.max("running").alias("peak"),
            F.min_by("at", F.struct(-F.col("running"), "at")).alias("peak_at"),
        )
        .join(jobs, "job_id", "left")
        .select("job_id", "peak", "peak_at", worker_limit().alias("worker_limit"))
        .withColumn("exceeded", F.col("peak") > F.col("worker_limit"))
    )
