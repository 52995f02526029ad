"""SQL equivalents of the plans in :mod:`filingferry.plans.names`."""

from filingferry.plans.common_sql import (
    ATTEMPTS,
    accession_number,
    dashed_accession,
    is_safe,
    padded_accession,
    add_key_prefix,
    url_key,
)

_DETECTED_FORMAT = """CASE WHEN contains(accession_text, '-') THEN 'dash'
                WHEN length(accession_text) = 18 THEN 'no-dash'
                WHEN accession_text IS NOT NULL THEN 'int' END"""

ACCESSION_FORMATS = f"""
SELECT line_id, {_DETECTED_FORMAT} AS detected_form, {accession_number("accession_text")} AS as_int,
       {padded_accession("as_int")} AS as_no_dash, {dashed_accession("as_int")} AS as_dash
FROM wanted_accessions
"""

ACCESSION_INT = f"""
SELECT *, {accession_number("accession_text")} AS accession_number
FROM (SELECT job_id, unnest(accessions) AS accession_text FROM transfer_jobs)
"""

ACCESSION_DASH = f"""
SELECT DISTINCT accession_number, {dashed_accession("accession_number")} AS accession_text FROM filings
"""

ACCESSION_NO_DASH = f"""
SELECT DISTINCT accession_number, {padded_accession("accession_number")} AS accession_text FROM filings
"""

ACCESSION_TYPE = f"""
SELECT {_DETECTED_FORMAT} AS detected_form, count(*) AS n_lines FROM wanted_accessions GROUP BY ALL
"""

OBJECT_KEY = f"SELECT DISTINCT url, {url_key('url')} AS url_key FROM transfer_attempts"

PREFIXED_KEY = f"""
SELECT request_id, {add_key_prefix("key_prefix", "file_name")} AS object_key
FROM dataset_requests WHERE file_name IS NOT NULL
"""

OBJECT_KEYS = f"""
WITH {ATTEMPTS},
keyed AS (
    SELECT DISTINCT job_id, url, {url_key("url")} AS url_key,
           {add_key_prefix("key_prefix", "url_key")} AS object_key
    FROM attempts)
SELECT *, {is_safe("object_key")} AS is_safe FROM keyed
"""
