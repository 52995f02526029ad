"""SQL equivalents of the plans in :mod:`filingferry.plans.replies`."""

from filingferry.plans.common_sql import REPLIES, TICKETS, TYPED_FIELDS

UNNEST_RECORDS = (
    "unnest(records) AS record, generate_subscripts(records, 1)::INTEGER AS pos"
)

_PAGES = f"""{REPLIES},
pages AS (
    SELECT * FROM replies
    QUALIFY row_number() OVER (PARTITION BY query_id, page_no ORDER BY reply_id DESC) = 1),
unbroken AS (
    SELECT query_id, page_no FROM pages WHERE has_more AND page_no >= 1
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY page_no) = page_no),
stops AS (
    SELECT query_id, count(page_no)::INTEGER + 1 AS stop_page
    FROM (SELECT query_id FROM pages UNION SELECT query_id FROM lookup_requests)
    LEFT JOIN unbroken USING (query_id) GROUP BY query_id),
complete_pages AS (
    SELECT * FROM pages JOIN stops USING (query_id) WHERE page_no BETWEEN 1 AND stop_page
    QUALIFY bool_or(good AND page_no = stop_page) OVER (PARTITION BY query_id))"""

CALLS = f"""{REPLIES}, {TICKETS},
calls AS (
    SELECT 'page' AS call_kind, reply_id AS call_id, account_id, received_at,
           total_charge AS charge,
           remaining_balance
    FROM replies WHERE good
    UNION ALL SELECT 'ticket', ticket_id, account_id, received_at, total_charge, remaining_balance
    FROM tickets WHERE good)"""

ENVELOPE_STATUS = f"""
WITH {REPLIES}
SELECT reply_id, status, error_text, n_records, declared_records, has_more, total_charge,
       remaining_balance
FROM replies
"""

ENVELOPE_ROWS = f"""
WITH {REPLIES}
SELECT reply_id, pos, {TYPED_FIELDS} FROM (SELECT reply_id, {UNNEST_RECORDS} FROM replies)
"""

PAGE_CONCAT = (
    f"WITH {_PAGES} SELECT query_id, page_no, reply_id, n_records FROM complete_pages"
)

PAGE_INGEST = f"""
WITH {_PAGES}
SELECT query_id, page_no, pos, {TYPED_FIELDS}
FROM (SELECT query_id, page_no, {UNNEST_RECORDS} FROM complete_pages)
"""

QUERY_COMPLETENESS = f"""
WITH {_PAGES}
SELECT query_id,
       CASE any_value(good) FILTER (page_no = stop_page)
            WHEN true THEN 'complete' WHEN false THEN 'failed_page'
                ELSE 'missing_page' END AS status,
       stop_page,
       coalesce(sum(n_records) FILTER (page_no BETWEEN 1 AND stop_page), 0)::BIGINT AS n_records,
       count(*) FILTER (page_no > stop_page) AS n_later_pages
FROM stops LEFT JOIN pages USING (query_id) GROUP BY query_id, stop_page
"""

PAGE_OVERLAP = f"""
WITH {_PAGES},
seen AS (
    SELECT query_id, page_no, {TYPED_FIELDS}
    FROM (SELECT query_id, page_no, {UNNEST_RECORDS} FROM pages))
SELECT query_id, accession_number, cik, count(DISTINCT page_no) AS n_pages,
       min(page_no) AS first_page, max(page_no) AS last_page
FROM seen WHERE accession_number IS NOT NULL AND cik IS NOT NULL GROUP BY ALL HAVING n_pages > 1
"""

RECORD_FIELD_PROFILE = f"""
WITH {REPLIES},
members AS (
    SELECT *, unnest(list_distinct(json_keys(record))) AS field_name
    FROM (SELECT query_id, received_at, {UNNEST_RECORDS} FROM replies))
SELECT field_name,
       CASE json_type(record, '$."' || field_name || '"')
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS n_records, count(DISTINCT query_id) AS n_queries, min(received_at) AS first_seen
FROM members GROUP BY ALL
"""

QUERY_USAGE = f"""
WITH {REPLIES}
SELECT query_id, count(*) FILTER (good) AS n_pages, count(*) FILTER (NOT good) AS n_failed,
       coalesce(sum(n_records), 0)::BIGINT AS n_records,
       coalesce(sum(total_charge), 0)::DECIMAL(28,8) AS total_charge,
       last(remaining_balance ORDER BY page_no, reply_id) FILTER (good) AS remaining_balance,
       epoch_us(max(received_at)) - epoch_us(min(requested_at)) AS elapsed_micros
FROM replies GROUP BY query_id
"""

RUNNING_COST = f"""
WITH {REPLIES}
SELECT reply_id, query_id, page_no, total_charge AS page_charge,
       (sum(total_charge) OVER so_far)::DECIMAL(28,8) AS running_charge,
       (sum(n_records) OVER so_far)::BIGINT AS running_records
FROM replies WHERE good WINDOW so_far AS (PARTITION BY query_id ORDER BY page_no, reply_id)
"""

ACCOUNT_SPEND = f"""
WITH {CALLS}
SELECT account_id, date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE AS spend_month,
       count(*) FILTER (call_kind = 'page') AS n_pages,
       count(*) FILTER (call_kind = 'ticket') AS n_tickets,
       coalesce(sum(charge) FILTER (call_kind = 'page'), 0)::DECIMAL(28,8) AS page_charge,
       coalesce(sum(charge) FILTER (call_kind = 'ticket'), 0)::DECIMAL(28,8) AS ticket_charge,
       coalesce(sum(charge), 0)::DECIMAL(28,8) AS total_charge
FROM calls GROUP BY ROLLUP (account_id, spend_month)
"""

BALANCE_RECONCILE = f"""
WITH {CALLS},
stretches AS (
    SELECT *, count(remaining_balance) OVER (
        PARTITION BY account_id ORDER BY received_at, call_kind, call_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch
    FROM calls),
stated AS (
    SELECT *, sum(charge) OVER (PARTITION BY account_id, stretch) AS charged FROM stretches
    QUALIFY remaining_balance IS NOT NULL)
SELECT call_kind, call_id, account_id, received_at,
       (lag(remaining_balance) OVER (PARTITION BY account_id ORDER BY stretch) - charged
       )::DECIMAL(28,8) AS expected_balance,
       remaining_balance AS reported_balance,
       (reported_balance - expected_balance)::DECIMAL(28,8) AS difference
FROM stated QUALIFY difference <> 0
"""
