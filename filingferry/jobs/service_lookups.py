"""Run bulk lookups against the paginated service."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingferry.functions.accessions import ARCHIVE_URL, build_object_url
from filingferry.functions.fields import INDEX_FIELDS
from filingferry.functions.numbers import ceil_div
from filingferry.jobs.paged_query import (
    QueryResult,
    fetch_pages,
    build_query_result,
    persist_responses,
    usage_aggregates,
)
from filingferry.operators.lookups import check_filing_filters, with_accession_number
from filingferry.operators.ordered import running_sum, scan_in_order
from filingferry.operators.replies import flatten_records
from filingferry.operators.skew import salted_join, hint_shuffle_join
from filingferry.operators.stored_lookups import (
    build_first_page_requests,
    malformed_lookups,
)
from filingferry.sources.catalog import FILINGS_LOOKUP
from filingferry.sources.paging import Paging, Params
from filingferry.sources.scratch import materialize
from filingferry.sources.service import PagedService
from filingferry.sources.stored_table import StoredTable

_log = logging.getLogger(__name__)

# Each accession needs up to 19 digits plus a URL-encoded comma. The overhead is an upper bound for
# parameter names and pagination parameters.
_BYTES_PER_ACCESSION = 22
_REQUEST_OVERHEAD_BYTES = 64


def resolve_accessions(
    spark: SparkSession,
    service: PagedService,
    accessions: DataFrame | Sequence[str | int],
    workspace: str,
    *,
    cik: Any = None,
    submission_type: Any = None,
    filing_date: Any = None,
    base_url: str = ARCHIVE_URL,
    **options: Any,
) -> QueryResult:
    """Check which of the given accessions exist by querying the service, without a local index.

    Accession numbers are deduplicated and batched into the largest lookups :class:`Paging` allows.
    The result has one row per number, with its ``lookup_no``, ``n_records`` and, if found, ``url``.
    Rows with a URL are written to ``<workspace>/manifest`` as input for a transfer, and invalid
    input lines to ``<workspace>/invalid_lines``. Other filters are rejected.
    """
    check_filing_filters(cik, submission_type, filing_date, accessions)
    paging = Paging(**options)
    accession_col = F.col("accession_number")
    if not isinstance(accessions, DataFrame):
        accessions = spark.createDataFrame(
            [(str(a),) for a in accessions], "accession_text string"
        )
    parsed_lines = with_accession_number(accessions)
    StoredTable(spark, f"{workspace}/invalid_lines").replace(
        parsed_lines.filter(accession_col.isNull())
    )

    batch_size = max(
        (paging.max_request_bytes - _REQUEST_OVERHEAD_BYTES) // _BYTES_PER_ACCESSION, 1
    )
    distinct_accessions = parsed_lines.select(accession_col).dropna().distinct()
    ranked = scan_in_order(
        distinct_accessions, [], ["accession_number"], {"place": running_sum(F.lit(1))}
    )
    batched = ranked.select(
        accession_col, ceil_div(F.col("place"), batch_size).alias("lookup_no")
    )
    params = {
        "accessionNumber": F.array_join(
            F.sort_array(F.collect_list(accession_col.cast("string"))), ","
        ),
        "page": F.lit("1"),
        "pageSize": F.lit(str(paging.page_size)),
    }
    lookups = batched.groupBy("lookup_no").agg(
        F.map_from_arrays(F.lit(list(params)), F.array(*params.values())).alias(
            "params"
        )
    )
    responses = persist_responses(
        fetch_pages(lookups, service, FILINGS_LOOKUP, paging.max_workers)
    )
    records = responses.select(F.explode("records").alias("record"))
    result = build_query_result(
        flatten_records(records, INDEX_FIELDS, keep_others=False), responses
    )

    record_counts = result.rows.groupBy(accession_col).agg(
        F.count("*").alias("n_records")
    )
    url = F.when(F.col("n_records") > 0, build_object_url(accession_col, base_url))
    resolved = batched.join(
        hint_shuffle_join(record_counts), "accession_number", "left"
    ).fillna(0, "n_records")
    resolved = materialize(resolved.withColumn("url", url), "accessions")
    StoredTable(spark, f"{workspace}/manifest").replace(resolved.dropna(subset="url"))
    _log.info("The lookups of accessions returned %s", result)
    return replace(result, rows=resolved)


@dataclass(frozen=True)
class _ErrorIsolatingService:
    """Converts connection errors to error responses so that only the affected lookup fails."""

    service: PagedService

    def page(self, table: str, params: Params) -> str:
        try:
            return self.service.page(table, params)
        except OSError as error:
            return json.dumps({"success": False, "error": str(error)})


def export_lookups(
    lookups: DataFrame,
    service: PagedService,
    workspace: str,
    table: str = FILINGS_LOOKUP,
    id_param: str | None = None,
    max_workers: int | None = None,
) -> DataFrame:
    """Run stored lookups and write each full record as JSON to ``<workspace>/records``.

    Each page is requested once, and pagination stops at the last page. A lookup that is malformed
    or gets an unsuccessful response yields no records and doesn't affect other lookups.
    ``<workspace>/usage`` stores each lookup's ``failure``, record and page counts, charge and final
    balance. ``id_param`` names a request parameter used to send the ``query_id``, for services that
    trace requests.
    """
    spark = lookups.sparkSession
    params = F.col("params")
    if id_param:
        trace_param = F.create_map(F.lit(id_param), F.col("query_id").cast("string"))
        params = F.map_concat(
            F.map_filter(params, lambda name, _: name != id_param), trace_param
        )
    requests = (
        build_first_page_requests(lookups)
        .select("query_id", params)
        .toDF("lookup_no", "params")
    )
    pages = fetch_pages(requests, _ErrorIsolatingService(service), table, max_workers)
    responses = persist_responses(pages).withColumnRenamed("lookup_no", "query_id")

    malformed = malformed_lookups(lookups).select(
        "query_id", F.lit("Malformed").alias("failure")
    )
    totals = responses.groupBy("query_id").agg(*usage_aggregates(F.lit(True)))
    usage_table = StoredTable(spark, f"{workspace}/usage")
    usage_table.replace(totals.unionByName(malformed, allowMissingColumns=True))

    successful_lookups = (
        usage_table.read().filter(F.isnull("failure")).select("query_id", "n_pages")
    )
    record_json = F.coalesce(F.to_json("record"), F.lit("null"))
    records_table = StoredTable(spark, f"{workspace}/records")
    records_table.replace(
        salted_join(responses, successful_lookups, ["query_id"], spread_by=["page_no"])
        .select(
            "query_id",
            "page_no",
            "n_pages",
            F.posexplode("records").alias("pos", "record"),
        )
        .select(
            "query_id",
            "page_no",
            (F.col("pos") + 1).alias("pos"),
            record_json.alias("record_json"),
            F.sort_array(F.json_object_keys(record_json)).alias("field_names"),
            F.col("n_pages").cast("int").alias("n_requests"),
        )
    )
    return records_table.read()
