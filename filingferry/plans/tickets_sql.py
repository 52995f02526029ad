"""SQL equivalents of the plans in :mod:`filingferry.plans.tickets`."""

from filingferry.plans.common_sql import TICKETS, is_safe, link_name

CATALOG_RESOLVE = """
SELECT request_id, title, 'dataset/' || replace(url_encode(title), '%2F', '/') AS locator,
       CASE WHEN title IS NULL THEN 'Unknown dataset: ' || coalesce(dataset, 'None') END
           AS error_text
FROM dataset_requests LEFT JOIN dataset_catalog USING (dataset)
"""

DATASET_LOCATOR = f"""
SELECT title, locator, count(*) AS n_requests FROM ({CATALOG_RESOLVE})
WHERE title IS NOT NULL GROUP BY ALL
"""

_SHOWN_GIB = "round_even(declared_bytes / 1073741824, 2)::DECIMAL(18,2) AS shown_gib"

DATASET_TICKET = f"""
WITH {TICKETS}
SELECT ticket_id, error_text, download_url, size_gb, size_gb * 1024 AS size_mib, declared_bytes,
       {_SHOWN_GIB}, total_charge, remaining_balance
FROM tickets
"""

SIZE_UNITS = f"""
WITH {TICKETS}
SELECT *, {_SHOWN_GIB}
FROM (SELECT account_id, sum(declared_bytes)::BIGINT AS declared_bytes FROM tickets
      WHERE size_gb IS NOT NULL GROUP BY account_id)
"""

DATASET_FILENAME = f"""
WITH {TICKETS},
named AS (
    SELECT ticket_id, {link_name("download_url")} AS link_name,
           if(link_name = '', dataset || '.download', link_name) AS chosen
    FROM tickets JOIN dataset_requests USING (request_id) WHERE good AND dataset IS NOT NULL)
SELECT ticket_id, chosen AS file_name, link_name = '' AS is_fallback, {is_safe("chosen")} AS is_safe
FROM named
"""

CHUNK_PLAN = f"""
WITH {TICKETS},
starts AS (
    SELECT ticket_id, declared_bytes,
           unnest(if(declared_bytes > 104857600, range(0, declared_bytes, 8388608), [0]))
               AS byte_offset
    FROM tickets WHERE size_gb IS NOT NULL)
SELECT ticket_id, (row_number() OVER in_order)::INTEGER AS chunk_no, byte_offset,
       coalesce(lead(byte_offset) OVER in_order, declared_bytes) - byte_offset AS byte_length,
       (count(*) OVER (PARTITION BY ticket_id))::INTEGER AS n_chunks
FROM starts WINDOW in_order AS (PARTITION BY ticket_id ORDER BY byte_offset)
"""
