"""Shared SQL expressions and CTEs for the plans' reference queries (DuckDB dialect)."""


def accession_number(text: str) -> str:
    """Parse an accession string as a number, returning null if it is invalid."""
    digits = rf"regexp_extract(replace({text}, '-', ''), '^[\s\v]*([0-9]+)[\s\v]*$', 1)"
    return f"try_cast({digits} AS BIGINT)"


def parse_unsigned_int(text: str, data_type: str = "BIGINT") -> str:
    """Parse a digits-only string as an integer, returning null if it is invalid."""
    return f"try_cast(regexp_extract({text}, '^[0-9]+$') AS {data_type})"


def day(text: str, digits: str = "{2}") -> str:
    """Parse a year-month-day string as a date, returning null if it is invalid."""
    return f"try_cast(regexp_extract({text}, '^[0-9]{{4}}-[0-9]{digits}-[0-9]{digits}$') AS DATE)"


def padded_accession(number: str) -> str:
    """Zero-pad an accession number to at least 18 digits."""
    return f"printf('%018d', {number})"


def dashed_accession(number: str) -> str:
    """Format an accession number as dash-separated groups of 10, 2 and 6 digits."""
    return " || '-' || ".join(
        f"{padded_accession(number)}[{part}]" for part in ("1:10", "11:12", "13:")
    )


def url_key(url: str) -> str:
    """Extract the last segment of a URL's path, up to its first semicolon."""
    path = f"regexp_replace(split_part(split_part({url}, '#', 1), '?', 1), '^[a-z]+://[^/]*', '')"
    return f"split_part(string_split({path}, '/')[-1], ';', 1)"


def add_key_prefix(prefix: str, key: str) -> str:
    """Prepend a prefix to an object key."""
    return f"CASE WHEN {prefix} <> '' THEN rtrim({prefix}, '/') || '/' ELSE '' END || {key}"


def is_safe(key: str) -> str:
    """Check that a key is a valid relative path with no path traversal."""
    invalid_segments = f"[s FOR s IN string_split({key}, '/') IF s IN ('', '.', '..') OR strlen(s) > 255]"
    return f"(len({invalid_segments}) = 0 AND NOT contains({key}, chr(0)))"


def _percent_decode(text: str) -> str:
    """Percent-decode text, first replacing bytes never valid in UTF-8, which DuckDB would reject."""
    return f"url_decode(regexp_replace({text}, '(?i)%(F[5-9A-F]|C[01])', '%EF%BF%BD', 'g'))"


def link_name(url: str) -> str:
    """Extract the file name from a download URL's ``path`` parameter."""
    path = f"regexp_extract(split_part({url}, '#', 1), '[?&]path=([^&]+)', 1)"
    decoded = _percent_decode(f"replace({path}, '+', ' ')")
    return _percent_decode(f"string_split({decoded}, '/')[-1]")


def json_text(document: str, path: str, *json_types: str) -> str:
    """Extract a JSON field as text if its type is in ``json_types`` (string by default)."""
    types = ", ".join(f"'{name}'" for name in json_types or ["VARCHAR"])
    value = f"json_extract_string({document}, '$.{path}')"
    return f"CASE WHEN json_type({document}, '$.{path}') IN ({types}) THEN {value} END"


def json_number(document: str, path: str, data_type: str) -> str:
    """Extract a JSON field as ``data_type``, returning null if it is not numeric."""
    return f"try_cast({json_text(document, path, 'BIGINT', 'UBIGINT', 'DOUBLE')} AS {data_type})"


def _is_truthy(path: str) -> str:
    value = f"coalesce(json_extract(doc, '$.{path}')::VARCHAR, 'null')"
    return f"""{value} NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}')"""


def _record_field_text(name: str) -> str:
    return json_text("record", name, "VARCHAR", "BIGINT", "UBIGINT")


OBJECT_NAME = f"{padded_accession('accession_number')} || '.sgml'"
OBJECT_URL = f"'https://archive.example/' || {OBJECT_NAME}"
NEWEST_FIRST = """indexed_at DESC, filing_date DESC NULLS LAST, submission_type DESC NULLS LAST,
    contains_xbrl DESC NULLS LAST"""
TYPED_FIELDS = f"""
    {accession_number(_record_field_text("accessionNumber"))} AS accession_number,
    {parse_unsigned_int(_record_field_text("cik"))} AS cik,
    {json_text("record", "submissionType")} AS submission_type,
    {day(json_text("record", "filingDate"))} AS filing_date,
    {parse_unsigned_int(_record_field_text("containsXBRL"), "INTEGER")} AS contains_xbrl"""

_DOCUMENT = "CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END"
_CHARGE = f"coalesce({json_number('doc', 'metadata.billing.total_charge', 'DECIMAL(18,8)')}, 0)"
_BALANCE = json_number("doc", "metadata.billing.remaining_balance", "DECIMAL(18,8)")

ACCESSIONS = f"""accessions AS (
    SELECT accession_number, submission_type, filing_date, contains_xbrl,
           min(indexed_at) OVER (PARTITION BY accession_number) AS first_indexed_at
    FROM filings
    QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY {NEWEST_FIRST}) = 1)"""

SOURCE = f"""source AS (
    SELECT accession_number, {OBJECT_NAME} AS name, octet_length(payload) AS source_bytes,
           md5(payload) AS source_md5, sha256(payload) AS source_sha256, fail_first, modified_at,
           coalesce(content_type, 'application/octet-stream') AS source_type
    FROM filing_objects)"""

# Expected transfer result for each indexed accession after at most four attempts.
COPIES = f"""{SOURCE}, copies AS (
    SELECT accession_number, coalesce(fail_first < 4, false) AS success,
           CASE WHEN success THEN greatest(fail_first, 0) + 1 ELSE 4 END AS attempts,
           CASE WHEN success THEN 200 WHEN name IS NULL THEN 404 ELSE 503 END AS http_status,
           CASE WHEN success THEN source_bytes END AS size_bytes,
           CASE WHEN success THEN source_sha256 END AS sha256,
           CASE WHEN success THEN source_type END AS content_type
    FROM (SELECT DISTINCT accession_number FROM filings)
    LEFT JOIN source USING (accession_number))"""

LISTING = """listing AS (
    SELECT *, string_split(object_key, '/')[-1] AS name,
           nullif(regexp_extract(lower(replace(etag, '"', '')), '^[0-9a-f]{32}$'), '') AS digest
    FROM mirror_listing)"""

ATTEMPTS = """attempts AS (
    SELECT DISTINCT a.*, provider, key_prefix, max_workers
    FROM transfer_attempts AS a LEFT JOIN transfer_jobs USING (job_id))"""

OUTCOMES = """outcomes AS (
    SELECT * FROM transfer_attempts
    QUALIFY row_number() OVER (PARTITION BY job_id, url ORDER BY attempt_id DESC) = 1)"""

REPLIES = f"""parsed_replies AS (
    SELECT *, CASE WHEN json_type(doc, '$.data') = 'OBJECT' AND json_exists(doc, '$.data.data')
                   THEN json_extract(doc, '$.data.data')
                       ELSE json_extract(doc, '$.data') END AS data
    FROM (SELECT DISTINCT *, {_DOCUMENT} AS doc FROM api_pages)),
replies AS (
    SELECT * EXCLUDE (body, doc, data),
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN NOT {_is_truthy("success")} THEN 'refused'
                WHEN json_type(data) NOT IN ('ARRAY', 'NULL') THEN 'bad_payload'
                ELSE 'ok' END AS status,
           status = 'ok' AS good,
           CASE WHEN status = 'refused'
                THEN 'API request failed: ' || coalesce({json_text("doc", "error")}, 'None')
           END AS error_text,
           CASE WHEN good THEN coalesce(json_extract(data, '$[*]'), []) END AS records,
           len(records) AS n_records,
           CASE WHEN good THEN coalesce(
               ({json_text("doc", "metadata.pagination.currentPageRecords", "BIGINT", "UBIGINT")}
               )::BIGINT, n_records) END AS declared_records,
           CASE WHEN good THEN {_is_truthy("metadata.pagination.hasMore")} END AS has_more,
           CASE WHEN good THEN {_CHARGE} END AS total_charge,
           CASE WHEN good THEN {_BALANCE} END AS remaining_balance
    FROM parsed_replies)"""

TICKETS = f"""tickets AS (
    SELECT * EXCLUDE (body, doc),
           CASE WHEN {_is_truthy("success")} THEN {json_text("doc", "data.download_url")}
           END AS download_url,
           download_url IS NOT NULL AS good,
           CASE WHEN doc IS NOT NULL AND NOT {_is_truthy("success")}
                THEN 'API error: ' || coalesce({json_text("doc", "error")}, 'Unknown error')
                WHEN NOT good THEN 'Unreadable reply' END AS error_text,
           {json_number("doc", "data.size_gb", "DOUBLE")} AS stated_gb,
           CASE WHEN good AND stated_gb BETWEEN 0 AND 5120 THEN stated_gb END AS size_gb,
           floor(size_gb * 1073741824)::BIGINT AS declared_bytes,
           CASE WHEN good THEN {_CHARGE} END AS total_charge,
           CASE WHEN good THEN {_BALANCE} END AS remaining_balance
    FROM (SELECT DISTINCT *, {_DOCUMENT} AS doc FROM dataset_tickets))"""
