"""SQL equivalents of the queries in :mod:`filingferry.plans.transfer_logs`."""

from filingferry.plans.common_sql import (
    ACCESSIONS,
    ATTEMPTS,
    OBJECT_URL,
    OUTCOMES,
    SOURCE,
    accession_number,
    day,
)

_JOBS = f"""parsed_jobs AS (
    SELECT *, [{day("d", "{1,2}")} FOR d IN filing_dates] AS dates,
           [{accession_number("a")} FOR a IN accessions] AS numbers
    FROM transfer_jobs),
jobs AS (
    SELECT *, coalesce(len(dates) = list_count(dates) AND CASE date_kind WHEN 'list' THEN true
               WHEN 'day' THEN len(dates) = 1 WHEN 'range' THEN len(dates) = 2 END, false)
                   AS readable,
           CASE WHEN readable AND date_kind = 'range'
                THEN generate_series(dates[1], dates[2], INTERVAL 1 DAY)::DATE[]
                WHEN readable THEN dates END AS days,
           coalesce(source_bucket IN ('filings_sgml_r2', 'sec_filings_sgml_r2'), false) AS known,
           CASE WHEN NOT known THEN 'unknown_source'
                WHEN accessions IS NOT NULL AND (cik IS NOT NULL OR submission_types IS NOT NULL
                                                 OR date_kind IS NOT NULL) THEN 'mixed_filters'
                WHEN date_kind IS NOT NULL AND NOT readable THEN 'bad_dates'
                WHEN len(numbers) > list_count(numbers) THEN 'bad_accession'
                ELSE 'valid' END AS verdict
    FROM parsed_jobs)"""

_TOTALS = """count(success) AS n_total, count(*) FILTER (success) AS n_success,
       count(*) FILTER (NOT success) AS n_failed,
       coalesce(sum(size_bytes) FILTER (success), 0)::BIGINT AS total_bytes"""

TRANSFER_JOB_VALIDATION = f"""
WITH {_JOBS}
SELECT job_id, verdict,
       CASE WHEN verdict <> 'valid' THEN NULL
            WHEN date_kind IS NULL OR len(dates) = 0 OR NOT force_daily THEN 1
            ELSE len(list_distinct(days))::INTEGER END AS n_batches
FROM jobs
"""

DATE_SPINE = f"""
WITH {_JOBS}
SELECT job_id, generate_subscripts(days, 1)::INTEGER AS pos, unnest(days) AS filing_date FROM jobs
"""

# Brute-force join: evaluates every job's filters against every filing row.
SELECTED_BY_JOBS = f"""{_JOBS},
queue AS MATERIALIZED (SELECT * FROM jobs WHERE verdict = 'valid'),
selected AS (
    SELECT DISTINCT job_id, accession_number FROM queue JOIN filings
      ON (queue.cik IS NULL OR queue.cik = filings.cik)
     AND (submission_types IS NULL OR list_contains(submission_types, submission_type))
     AND (numbers IS NULL OR list_contains(numbers, accession_number))
     AND (date_kind IS NULL OR if(date_kind = 'range', filing_date BETWEEN dates[1] AND dates[2],
                                  list_contains(dates, filing_date))))"""

TRANSFER_JOB_PLAN = f"""
WITH {SELECTED_BY_JOBS}, {SOURCE}
SELECT job_id, count(accession_number) AS n_objects, n_objects - count(name) AS n_absent,
       coalesce(sum(source_bytes), 0)::BIGINT AS total_bytes
FROM queue LEFT JOIN selected USING (job_id) LEFT JOIN source USING (accession_number)
GROUP BY job_id
"""

LATE_FILING_BACKFILL = f"""
WITH {_JOBS}, {ACCESSIONS},
swept AS (
    SELECT filing_date, max(submitted_at) AS swept_at
    FROM (SELECT unnest(days) AS filing_date, submitted_at FROM jobs
          WHERE known AND cik IS NULL AND submission_types IS NULL AND numbers IS NULL)
    GROUP BY filing_date)
SELECT accession_number, filing_date, swept_at, first_indexed_at, {OBJECT_URL} AS url
FROM accessions JOIN swept USING (filing_date) WHERE first_indexed_at > swept_at
"""

ERROR_MANIFEST = f"""
WITH {OUTCOMES} SELECT job_id, url, batch_date, error_text FROM outcomes WHERE NOT success
"""

TRANSFER_SUMMARY = f"""
WITH {OUTCOMES},
tries AS (
    SELECT job_id, count(DISTINCT attempt_id) AS n_attempts
    FROM transfer_jobs FULL JOIN transfer_attempts USING (job_id) GROUP BY job_id)
SELECT job_id, {_TOTALS}, n_attempts
FROM tries LEFT JOIN outcomes USING (job_id) GROUP BY job_id, n_attempts
"""

DAILY_SUMMARY = f"""
WITH {_JOBS}, {OUTCOMES}
SELECT job_id, batch_date, {_TOTALS}
FROM (SELECT DISTINCT job_id, unnest(days) AS batch_date FROM jobs WHERE force_daily IS NOT FALSE)
LEFT JOIN outcomes USING (job_id, batch_date) GROUP BY job_id, batch_date
"""

RUNNING_BYTES = f"""
WITH {OUTCOMES}
SELECT job_id, url, batch_date, success, count(*) OVER so_far AS files_done,
       coalesce(sum(size_bytes) FILTER (success) OVER so_far, 0)::BIGINT AS bytes_done
FROM outcomes WINDOW so_far AS (PARTITION BY job_id, batch_date ORDER BY url)
"""

OPEN_FAILURES = f"""
WITH {ATTEMPTS},
unresolved AS (
    SELECT * FROM attempts QUALIFY NOT bool_or(success) OVER (
        PARTITION BY provider, url ORDER BY finished_at DESC, attempt_id DESC))
SELECT provider, url, count(*) AS n_failures, count(DISTINCT job_id) AS n_jobs,
       min(finished_at) AS failing_since,
       last(http_status ORDER BY finished_at, attempt_id) AS last_status,
       last(error_text ORDER BY finished_at, attempt_id) AS last_error
FROM unresolved GROUP BY provider, url
"""

ERROR_BREAKDOWN = f"""
WITH {ATTEMPTS}
SELECT http_status,
       regexp_replace(replace(string_split(error_text, chr(10))[1], url, '<url>'),
                      '[0-9]+', '#', 'g') AS pattern,
       count(*) AS n_attempts, count(DISTINCT url) AS n_urls, count(DISTINCT job_id) AS n_jobs,
       min(finished_at) AS first_at, max(finished_at) AS last_at
FROM attempts WHERE NOT success GROUP BY ALL
"""

RETRY_EFFECTIVENESS = f"""
WITH {ATTEMPTS},
paired AS (
    SELECT *, NOT lag(success) OVER tries AND lag(attempt_no) OVER tries = attempt_no - 1 AS linked,
           epoch_us(started_at) - epoch_us(lag(finished_at) OVER tries) AS waited
    FROM attempts WINDOW tries AS (PARTITION BY job_id, url ORDER BY attempt_id))
SELECT provider, attempt_no, count(*) AS n_attempts, count(*) FILTER (success) AS n_success,
       n_success / n_attempts AS success_rate, count(*) FILTER (linked) AS n_linked,
       count(*) FILTER (linked AND waited < pow(2, attempt_no - 2) * 1e6) AS n_early
FROM paired GROUP BY provider, attempt_no
"""

PEAK_CONCURRENCY = f"""
WITH {ATTEMPTS},
runs AS (SELECT * FROM attempts WHERE finished_at > started_at),
instants AS (
    SELECT job_id, instant, count(*) AS running
    FROM (SELECT DISTINCT job_id, started_at AS instant FROM runs) JOIN runs USING (job_id)
    WHERE started_at <= instant AND instant < finished_at GROUP BY ALL)
SELECT job_id, running AS peak, instant AS peak_at, coalesce(max_workers, 4) AS worker_limit,
       peak > worker_limit AS exceeded
FROM instants LEFT JOIN transfer_jobs USING (job_id)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY running DESC, instant) = 1
"""
