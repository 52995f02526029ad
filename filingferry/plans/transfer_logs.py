"""Queries over the transfer job queue and attempt log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingferry.operators import attempts, job_queue
from filingferry.operators.dry_run import size_jobs
from filingferry.operators.mirror import build_source_inventory
from filingferry.sources.error_files import read_error_lines, write_error_file
from filingferry.sources.scratch import materialize, new_scratch_folder, quarantine_rows
from filingferry.sources.tables import load_table, load_tables


def _load_attempts_and_jobs(spark: SparkSession, lake: str) -> list[DataFrame]:
    return load_tables(spark, lake, "transfer_attempts", "transfer_jobs")


def transfer_job_validation(spark: SparkSession, lake: str) -> DataFrame:
    """Validate each queued job's arguments and quarantine rejected jobs."""
    results = job_queue.validate_jobs(load_table(spark, lake, "transfer_jobs"))
    quarantine_rows(results.filter(F.col("verdict") != "valid"), "rejected-jobs")
    return results.select("job_id", "verdict", "n_batches")


def date_spine(spark: SparkSession, lake: str) -> DataFrame:
    """Build a date spine for each job and quarantine jobs with unparseable dates."""
    jobs = load_table(spark, lake, "transfer_jobs")
    quarantine_rows(jobs.filter(job_queue.has_bad_dates()), "jobs-with-bad-dates")
    return job_queue.date_spine(jobs)


def transfer_job_plan(spark: SparkSession, lake: str) -> DataFrame:
    """Count the documents and bytes that each valid job would transfer."""
    jobs, filings, objects = load_tables(
        spark, lake, "transfer_jobs", "filings", "filing_objects"
    )
    return size_jobs(jobs, filings, build_source_inventory(objects))


def late_filing_backfill(spark: SparkSession, lake: str) -> DataFrame:
    """Materialize a backfill manifest of late-indexed filings that daily transfers missed."""
    late_filings = job_queue.missed_filings(
        *load_tables(spark, lake, "transfer_jobs", "filings")
    )
    return materialize(late_filings, "manifest")


def error_manifest(spark: SparkSession, lake: str) -> DataFrame:
    """Write the final failures of all jobs to JSON error files and read them back."""
    failures = attempts.get_final_failures(load_table(spark, lake, "transfer_attempts"))
    path = new_scratch_folder(spark, "errors")
    if write_error_file(failures, path):
        failures = read_error_lines(spark, path, failures.schema.toNullable().toDDL())
    return failures.select(
        "job_id", "url", "batch_date", F.col("error").alias("error_text")
    )


def transfer_summary(spark: SparkSession, lake: str) -> DataFrame:
    """Aggregate document counts (succeeded, failed, total), bytes and attempts per job."""
    return attempts.compute_job_totals(*_load_attempts_and_jobs(spark, lake))


def daily_summary(spark: SparkSession, lake: str) -> DataFrame:
    """Aggregate document counts, bytes and attempts per day for each daily job."""
    return attempts.compute_daily_totals(*_load_attempts_and_jobs(spark, lake))


def running_bytes(spark: SparkSession, lake: str) -> DataFrame:
    """Compute cumulative file and byte counts for each batch."""
    return attempts.compute_cumulative_bytes(
        load_table(spark, lake, "transfer_attempts")
    )


def open_failures(spark: SparkSession, lake: str) -> DataFrame:
    """Return the URLs with unresolved failures for each provider."""
    return attempts.get_unresolved_failures(*_load_attempts_and_jobs(spark, lake))


def error_breakdown(spark: SparkSession, lake: str) -> DataFrame:
    """Summarize failed attempts by status and error message pattern."""
    return attempts.summarize_errors(load_table(spark, lake, "transfer_attempts"))


def retry_effectiveness(spark: SparkSession, lake: str) -> DataFrame:
    """Compute retry success rates and backoff compliance by attempt number."""
    return attempts.compute_retry_effectiveness(*_load_attempts_and_jobs(spark, lake))


def peak_concurrency(spark: SparkSession, lake: str) -> DataFrame:
    """Compare each job's peak number of concurrent transfers with its concurrency limit."""
    return attempts.compute_peak_concurrency(*_load_attempts_and_jobs(spark, lake))
