"""SQL equivalents of the plans in :mod:`filingferry.plans.lookups`."""

from filingferry.plans.common_sql import (
    NEWEST_FIRST,
    OBJECT_URL,
    REPLIES,
    accession_number,
    day,
    parse_unsigned_int,
)

TABLE_QUERY = """
SELECT * FROM filings
WHERE cik = 9000001 AND submission_type = '10-K' AND contains_xbrl = 1
  AND filing_date BETWEEN '2024-01-01' AND '2024-12-31'
"""

FILTER_EQ = "SELECT * FROM filings WHERE contains_xbrl = 0"

FILTER_IN = "SELECT * FROM filings WHERE submission_type IN ('3', '4', '4/A')"

FILTER_RANGE = "SELECT * FROM filings WHERE year(filing_date) = 2023"

_RECENT_REPORTS = """
SELECT * FROM filings
WHERE submission_type IN ('10-K', '10-Q', '8-K')
  AND filing_date BETWEEN '2020-01-01' AND '2024-01-01'
"""

FILTER_ALL = f"{_RECENT_REPORTS} AND contains_xbrl = 1"

FILINGS_LOOKUP = f"{_RECENT_REPORTS} AND cik = 9000001"

OPEN_RANGE_QUERY = """
SELECT attempt_id, job_id, url, attempt_no, started_at, http_status FROM transfer_attempts
WHERE NOT success AND http_status IN (429, 503) AND attempt_no <= 3
  AND started_at >= TIMESTAMPTZ '2024-08-01 00:00:00+00'
"""

URL_MANIFEST = f"""
SELECT accession_number, cik, filing_date, {OBJECT_URL} AS url FROM filings
WHERE submission_type IN ('10-K', '10-Q') AND filing_date BETWEEN '2020-01-01' AND '2024-12-31'
"""

ACCESSION_LOOKUP = f"""
SELECT * FROM filings
WHERE accession_number IN (SELECT {accession_number("accession_text")} FROM wanted_accessions)
"""

PAGE_SLICE = """
WITH placed AS (
    SELECT row_number() OVER (ORDER BY accession_number, cik, indexed_at, filing_date NULLS FIRST,
                              submission_type NULLS FIRST, contains_xbrl NULLS FIRST) AS pos, *
    FROM filings)
SELECT *, (SELECT count(*) > 300 FROM filings) AS has_more,
       (count(*) OVER ())::INTEGER AS page_records
FROM placed WHERE pos BETWEEN 201 AND 300
"""

DAILY_BATCHES = """
SELECT filing_date, accession_number, batch_no,
       count(accession_number) OVER (PARTITION BY filing_date) AS batch_size
FROM (SELECT DATE '2020-01-01' + i::INTEGER AS filing_date, i::INTEGER + 1 AS batch_no
      FROM range(1462) AS days(i))
LEFT JOIN (SELECT DISTINCT filing_date, accession_number FROM filings) USING (filing_date)
"""

_FILTERS = """given AS (
    SELECT query_id, place, f.field_name, f.kind, f.vals,
           coalesce(f.field_name IS NOT NULL AND CASE f.kind
               WHEN 'scalar' THEN len(f.vals) = 1 AND list_count(f.vals) = 1
               WHEN 'list' THEN len(f.vals) = list_count(f.vals)
               WHEN 'range' THEN len(f.vals) = 2 END, false) AS well_formed
    FROM (SELECT query_id, unnest(filters) AS f, generate_subscripts(filters, 1) AS place
          FROM lookup_requests)
    WHERE f.kind IS DISTINCT FROM 'none'),
sound AS (
    SELECT * FROM lookup_requests
    WHERE query_id NOT IN (SELECT query_id FROM given WHERE NOT well_formed))"""


def _field_predicate(field_name: str, column: str) -> str:
    return f"""len([c FOR c IN conditions IF c.field_name = '{field_name}' AND NOT coalesce(
        CASE WHEN c.kind = 'range'
             THEN {column} >= coalesce(c.vals[1], {column})
                 AND {column} <= coalesce(c.vals[2], {column})
             ELSE list_contains(c.vals, {column}) END, false)]) = 0"""


# Brute force: evaluate every lookup against every row, encoding values as order-preserving strings.
_VALIDATED_LOOKUPS = f"""{_FILTERS},
typed AS (
    SELECT *, [CASE field_name
                   WHEN 'accessionNumber' THEN printf('%019d', {accession_number("v")})
                   WHEN 'filingDate' THEN {day("v")}::VARCHAR
                   WHEN 'submissionType' THEN v
                   ELSE printf('%019d', {parse_unsigned_int("v")}) END FOR v IN vals] AS sortable
    FROM given),
checked AS (
    SELECT query_id, page_size,
           count(place) = count(place) FILTER (
               well_formed AND list_count(sortable) = list_count(vals) AND field_name IN
               ('accessionNumber', 'cik', 'submissionType', 'filingDate', 'containsXBRL')) AS valid,
           list({{field_name: field_name, kind: kind, vals: sortable}}) AS conditions
    FROM lookup_requests LEFT JOIN typed USING (query_id) GROUP BY query_id, page_size)"""
_SORTABLE_COLUMNS = """printf('%019d', accession_number) AS accession, printf('%019d', cik) AS filer,
    submission_type, filing_date::VARCHAR AS filed, printf('%019d', contains_xbrl) AS flag"""
_MATCH_CONDITION = f"""{_field_predicate("cik", "filer")} AND {_field_predicate("filingDate", "filed")}
    AND {_field_predicate("accessionNumber", "accession")} AND {_field_predicate("containsXBRL", "flag")}
    AND {_field_predicate("submissionType", "submission_type")}"""

LOOKUP_BATCH = f"""
WITH {_VALIDATED_LOOKUPS},
indexed AS MATERIALIZED (SELECT {_SORTABLE_COLUMNS} FROM filings),
matched AS (SELECT query_id, count(*) AS n FROM checked JOIN indexed ON {_MATCH_CONDITION} GROUP BY ALL)
SELECT query_id, valid, CASE WHEN valid THEN coalesce(n, 0) END AS n_rows,
       CASE WHEN valid THEN greatest(ceil(n_rows / if(page_size > 0, page_size, 25000)), 1)::BIGINT
       END AS n_pages
FROM checked LEFT JOIN matched USING (query_id)
"""

INDEX_AS_OF = f"""
WITH {_VALIDATED_LOOKUPS},
versions AS MATERIALIZED (
    SELECT {_SORTABLE_COLUMNS}, indexed_at, lag(indexed_at) OVER (
        PARTITION BY accession_number, cik ORDER BY {NEWEST_FIRST}) AS replaced_at
    FROM filings),
pairs AS (
    SELECT query_id, accession, filer, bool_or(replaced_at IS NULL) AS is_now,
           bool_or(indexed_at <= submitted_at AND (replaced_at > submitted_at) IS NOT FALSE) AS was
    FROM checked JOIN versions ON {_MATCH_CONDITION} JOIN lookup_requests USING (query_id)
    GROUP BY query_id, accession, filer)
SELECT query_id, valid, CASE WHEN valid THEN count(*) FILTER (was) END AS n_rows,
       CASE WHEN valid THEN count(*) FILTER (is_now AND NOT was) END AS n_added,
       CASE WHEN valid THEN count(*) FILTER (was AND NOT is_now) END AS n_removed
FROM checked LEFT JOIN pairs USING (query_id) GROUP BY query_id, valid
"""

REQUEST_PARAMS = f"""
WITH {_FILTERS},
params(query_id, place, param_name, param_value) AS (
    SELECT query_id, place, field_name, coalesce(array_to_string(vals, ','), '')
    FROM given WHERE kind <> 'range'
    UNION ALL SELECT query_id, place, field_name || '_START', vals[1]
    FROM given WHERE kind = 'range'
    UNION ALL SELECT query_id, place, field_name || '_END', vals[2] FROM given WHERE kind = 'range'
    UNION ALL SELECT query_id, len(filters) + 1, 'page', '1' FROM sound
    UNION ALL SELECT query_id, len(filters) + 1, 'pageSize', coalesce(page_size, 25000)::VARCHAR
              FROM sound)
SELECT query_id, param_name, arg_max(param_value, place) AS param_value
FROM params SEMI JOIN sound USING (query_id)
WHERE param_value IS NOT NULL GROUP BY query_id, param_name
"""

REPEATED_LOOKUPS = f"""
WITH {_FILTERS}, {REPLIES},
meanings AS (
    SELECT query_id, list_sort(list(DISTINCT to_json(
        (field_name, kind = 'range', if(kind = 'range', vals, list_sort(list_distinct(vals))))
    )::VARCHAR)) AS meaning
    FROM given GROUP BY query_id),
charges AS (SELECT query_id, sum(total_charge) AS charged FROM replies GROUP BY query_id)
SELECT query_id, account_id, lag(query_id) OVER alike AS previous_query_id,
       epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER alike) AS gap_micros,
       coalesce(charged, 0)::DECIMAL(28,8) AS avoidable_charge
FROM sound LEFT JOIN meanings USING (query_id) LEFT JOIN charges USING (query_id)
WINDOW alike AS (PARTITION BY account_id, meaning ORDER BY submitted_at, query_id)
QUALIFY gap_micros <= 86400000000
"""
