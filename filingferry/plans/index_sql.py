"""SQL equivalents of the plans in :mod:`filingferry.plans.index`."""

from filingferry.plans.common_sql import (
    ACCESSIONS,
    NEWEST_FIRST,
    OBJECT_URL,
    SOURCE,
    dashed_accession,
)

INDEX_PUBLISH = """
SELECT year(filing_date)::INTEGER AS filing_year,
       CASE WHEN filing_date IS NULL THEN 'no_date'
            WHEN filing_date > (indexed_at AT TIME ZONE 'UTC')::DATE THEN 'future_date'
            WHEN coalesce(trim(submission_type, ' '), '') = '' THEN 'no_type'
            ELSE 'published' END AS verdict,
       count(*) AS n_rows, count(DISTINCT accession_number) AS n_accessions
FROM (SELECT DISTINCT * FROM filings) GROUP BY ALL
"""

INDEX_UPSERT = f"""
SELECT *, min(indexed_at) OVER (PARTITION BY accession_number, cik) AS first_indexed_at FROM filings
QUALIFY row_number() OVER (PARTITION BY accession_number, cik ORDER BY {NEWEST_FIRST}) = 1
"""

INDEX_HISTORY = f"""
WITH instants AS (
    SELECT *, to_json((submission_type, filing_date, contains_xbrl))::VARCHAR AS stated FROM filings
    QUALIFY row_number() OVER (
        PARTITION BY accession_number, cik, indexed_at ORDER BY {NEWEST_FIRST}) = 1),
versions AS (
    SELECT * FROM instants QUALIFY stated IS DISTINCT FROM
        lag(stated) OVER (PARTITION BY accession_number, cik ORDER BY indexed_at))
SELECT accession_number, cik, (row_number() OVER in_order)::INTEGER AS version_no, submission_type,
       filing_date, contains_xbrl, indexed_at AS valid_from,
       lead(indexed_at) OVER in_order AS valid_to
FROM versions WINDOW in_order AS (PARTITION BY accession_number, cik ORDER BY indexed_at)
"""

_PAIRS = "pairs AS (SELECT DISTINCT accession_number, cik FROM filings)"

_LINKS = f"""{_PAIRS},
links AS (
    SELECT DISTINCT a.cik, b.cik AS other
    FROM pairs AS a JOIN pairs AS b USING (accession_number))"""

ACCESSION_MASTER = f"""
WITH {ACCESSIONS}, {_PAIRS}
SELECT accession_number, {dashed_accession("accession_number")} AS accession_dashed, submission_type,
       filing_date, contains_xbrl, list(cik ORDER BY cik) AS ciks, count(*)::INTEGER AS n_filers,
       first_indexed_at
FROM accessions JOIN pairs USING (accession_number) GROUP BY ALL
"""

TOP_FILERS_BY_BYTES = f"""
WITH {ACCESSIONS}, {SOURCE}, {_PAIRS},
totals AS (
    SELECT year(filing_date)::INTEGER AS filing_year, cik, count(*) AS n_objects,
           sum(source_bytes)::BIGINT AS total_bytes
    FROM accessions JOIN source USING (accession_number) JOIN pairs USING (accession_number)
    WHERE filing_date IS NOT NULL GROUP BY ALL)
SELECT filing_year,
       (row_number() OVER (PARTITION BY filing_year
           ORDER BY total_bytes DESC, cik))::INTEGER AS place,
       cik, n_objects, total_bytes
FROM totals QUALIFY place <= 10
"""

CO_FILER_GROUPS = f"""
WITH RECURSIVE {_LINKS},
reach(cik, start) AS (
    SELECT cik, cik FROM links GROUP BY cik HAVING min(other) = cik
    UNION SELECT other, start FROM reach JOIN links USING (cik) WHERE other > start),
members AS (SELECT cik, min(start) AS group_id FROM reach GROUP BY cik),
sizes AS (
    SELECT group_id, count(DISTINCT cik) AS n_filers,
           count(DISTINCT accession_number) AS n_accessions
    FROM members JOIN pairs USING (cik) GROUP BY group_id)
SELECT * FROM members JOIN sizes USING (group_id)
"""

RELATED_FILER_MANIFEST = f"""
WITH RECURSIVE {_LINKS},
reach(cik, distance) AS (
    SELECT 9000001::BIGINT, 0
    UNION SELECT other, distance + 1 FROM reach JOIN links USING (cik) WHERE distance < 3)
SELECT accession_number, distance, cik AS via_cik, {OBJECT_URL} AS url
FROM pairs JOIN reach USING (cik)
QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY distance, cik) = 1
"""
