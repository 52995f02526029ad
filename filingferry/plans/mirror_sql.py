"""SQL equivalents of the plans in :mod:`filingferry.plans.mirror`."""

from filingferry.plans.common_sql import (
    ACCESSIONS,
    LISTING,
    OBJECT_NAME,
    SOURCE,
    url_key,
)

_IS_STALE = "(size_bytes <> source_bytes OR digest <> source_md5)"

_PROVIDER_PRESENCE = f"""{ACCESSIONS},
holdings AS (
    SELECT *, wanted IN (SELECT object_key FROM mirror_listing WHERE provider = 's3') AS s3,
           wanted IN (SELECT object_key FROM mirror_listing WHERE provider = 'gcs') AS gcs
    FROM (SELECT *, 'filings/' || {OBJECT_NAME} AS wanted FROM accessions))"""

MIRROR_RECONCILE = f"""
WITH {SOURCE}, {LISTING},
expected AS (SELECT DISTINCT accession_number, 'filings/' || {OBJECT_NAME} AS object_key
    FROM filings),
held AS (SELECT * FROM listing WHERE provider = 's3' AND starts_with(object_key, 'filings/'))
SELECT object_key, accession_number,
       CASE WHEN accession_number IS NULL THEN 'orphan' WHEN source_bytes IS NULL THEN 'unavailable'
            WHEN size_bytes IS NULL THEN 'missing' WHEN {_IS_STALE} THEN 'stale'
            WHEN digest IS NULL THEN 'unverified' ELSE 'ok' END AS status,
       source_bytes, size_bytes AS listed_bytes
FROM expected LEFT JOIN source USING (accession_number) FULL JOIN held USING (object_key)
"""

MIRROR_COVERAGE = f"""
WITH {_PROVIDER_PRESENCE}
SELECT year(filing_date)::INTEGER AS filing_year, submission_type, count(*) AS n_accessions,
       count(*) FILTER (s3) AS n_s3, count(*) FILTER (gcs) AS n_gcs,
       count(*) FILTER (NOT s3 AND NOT gcs) AS n_nowhere,
       n_s3 / n_accessions AS s3_share, n_gcs / n_accessions AS gcs_share
FROM holdings GROUP BY filing_year, submission_type
"""

MIRROR_GAP_RANGES = f"""
WITH {_PROVIDER_PRESENCE},
days AS (
    SELECT filing_date, count(*) FILTER (NOT s3) AS missing, missing * 2 > count(*) AS is_gap,
           row_number() OVER (ORDER BY filing_date) AS day_no
    FROM holdings WHERE filing_date IS NOT NULL GROUP BY filing_date)
SELECT min(filing_date) AS start_date, max(filing_date) AS end_date, count(*) AS n_days,
       sum(missing)::BIGINT AS n_missing
FROM (SELECT *, day_no - row_number() OVER (ORDER BY day_no) AS run FROM days WHERE is_gap)
GROUP BY run
"""

MIRROR_PROVENANCE_AUDIT = rf"""
WITH {SOURCE}, {LISTING},
audited AS (
    SELECT *, try_cast(regexp_extract(transfer_date,
        '^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)
            AS copied
    FROM listing LEFT JOIN source USING (name)),
found AS (
    SELECT provider, object_key, unnest([
        CASE WHEN coalesce(source_url, '') = '' THEN 'no_url' END,
        CASE WHEN source_url <> '' AND {url_key("source_url")} <> name THEN 'wrong_url' END,
        CASE WHEN contains(source_url, '?') THEN 'url_has_query' END,
        CASE WHEN coalesce(transfer_date, '') = '' THEN 'no_date' END,
        CASE WHEN transfer_date <> '' AND copied IS NULL THEN 'bad_date' END,
        CASE WHEN modified_at > copied THEN 'source_changed' END]) AS problem
    FROM audited)
SELECT * FROM found WHERE problem IS NOT NULL
"""

CROSS_CLOUD_DIFF = f"""
WITH {LISTING}
SELECT object_key,
       CASE WHEN gcs.provider IS NULL THEN 'only_s3' WHEN s3.provider IS NULL THEN 'only_gcs'
            WHEN s3.size_bytes <> gcs.size_bytes THEN 'size'
            WHEN s3.digest <> gcs.digest THEN 'digest' END AS difference,
       s3.size_bytes AS s3_bytes, gcs.size_bytes AS gcs_bytes
FROM (FROM listing WHERE provider = 's3') AS s3
FULL JOIN (FROM listing WHERE provider = 'gcs') AS gcs USING (object_key)
WHERE difference IS NOT NULL
"""

MIRROR_DUPLICATES = f"""
WITH {LISTING}
SELECT provider, digest, size_bytes, count(*) AS n_copies,
       first(object_key ORDER BY NOT starts_with(object_key, 'filings/'), object_key) AS keep_key,
       size_bytes * (n_copies - 1) AS wasted_bytes
FROM listing WHERE digest IS NOT NULL AND size_bytes > 0
GROUP BY provider, digest, size_bytes HAVING n_copies > 1
"""

MIRROR_AUDIT_SAMPLE = f"""
WITH {SOURCE}, {LISTING}
SELECT provider, object_key,
       (row_number() OVER (PARTITION BY provider
           ORDER BY sha256('audit:' || object_key), object_key)
       )::INTEGER AS draw_no,
       CASE WHEN source_bytes IS NULL THEN 'no_source' WHEN {_IS_STALE} THEN 'stale' ELSE 'ok'
       END AS verdict
FROM listing LEFT JOIN source USING (name) QUALIFY draw_no <= 200
"""
