"""SQL that computes the expected output of the copies in :mod:`filingferry.plans.transfers`."""

from filingferry.plans.common_sql import OBJECT_URL, SOURCE

OBJECT_SINK = f"""
WITH {SOURCE}
SELECT 'raw/' || name AS object_key, source_bytes AS size_bytes, source_sha256 AS sha256,
       source_type AS content_type, {OBJECT_URL} AS source_url
FROM source
"""
