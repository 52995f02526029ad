"""Query tables from the paginated service and ingest logged responses."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filingferry.functions.dates import MICROS_PER_SECOND, micros_between
from filingferry.functions.fields import FILING_FIELDS, INDEX_FIELDS, Field
from filingferry.functions.filters import build_filter_condition
from filingferry.functions.numbers import MIB, sum_or_zero, total_amount
from filingferry.operators.pages import (
    complete_pages,
    get_latest_pages,
    find_stop_pages,
)
from filingferry.operators.replies import (
    explode_records,
    failure_reason,
    is_successful,
    raw_records,
    parse_replies,
    flatten_records,
)
from filingferry.operators.skew import broadcast_if_small
from filingferry.sources.paged_source import read_pages
from filingferry.sources.paging import (
    Filters,
    Page,
    Paging,
    iter_pages,
    start_query,
    get_residual_filters,
)
from filingferry.sources.scratch import materialize
from filingferry.sources.service import PagedService
from filingferry.sources.stored_table import StoredTable
from filingferry.tasks import Concurrency

_log = logging.getLogger(__name__)

_LOOKUP_SCHEMA = pa.schema(
    {"lookup_no": pa.int64(), "params": pa.map_(pa.string(), pa.string())}
)
_PAGE_SCHEMA = pa.schema(
    {
        "lookup_no": pa.int64(),
        "page_no": pa.int32(),
        "requested_at": pa.timestamp("us", "UTC"),
        "received_at": pa.timestamp("us", "UTC"),
        "body": pa.string(),
    }
)
# Flush buffered pages to Spark when either the page count or the text size reaches its limit.
_PAGES_PER_BATCH = 1000
_TEXT_SIZE_PER_BATCH = MIB


@dataclass(frozen=True)
class QueryResult:
    """The typed ``rows`` of a paginated query and its usage metrics."""

    rows: DataFrame
    n_records: int
    n_pages: int
    total_charge: Decimal
    remaining_balance: Decimal | None
    elapsed_seconds: float | None

    def __str__(self) -> str:
        return (
            f"{self.n_records} records on {self.n_pages} pages, "
            f"charge {self.total_charge}, balance {self.remaining_balance}"
        )


def query_service(
    spark: SparkSession,
    service: PagedService,
    table: str,
    filters: Filters,
    *,
    fields: Sequence[Field] | None = INDEX_FIELDS,
    keep_others: bool = False,
    quiet: bool = False,
    **options: Any,
) -> QueryResult:
    """Eagerly fetch all pages of a query and parse the records according to ``fields``.

    The driver fetches the first page and the executors fetch the rest; ``options`` are passed to
    :class:`Paging`. Responses are persisted as they arrive, so rereading the rows incurs no further
    charge. Filters that can't be pushed down are applied to the returned records.

    If ``keep_others`` is set or there are no ``fields``, all other record fields become columns
    too. Usage is logged unless ``quiet`` is set. Raises ``ValueError`` if any page is unsuccessful.
    """
    paging, fields = Paging(**options), fields or ()
    plan = start_query(service, table, filters, fields, paging)
    pages = _page_to_dataframe(spark, plan.first)
    if plan.lookups:
        lookup_rows = [
            {"lookup_no": n, "params": p} for n, p in enumerate(plan.lookups, 1)
        ]
        lookups = spark.createDataFrame(
            pa.Table.from_pylist(lookup_rows, _LOOKUP_SCHEMA)
        )
        pages = pages.union(fetch_pages(lookups, service, table, paging.max_workers))

    responses = persist_responses(pages)
    included_responses = (
        responses if plan.keeps_first else responses.where("lookup_no > 0")
    )
    records = included_responses.select(F.explode("records").alias("record"))
    df = flatten_records(records, fields, keep_others or not fields)
    result = build_query_result(
        _apply_residual_filters(df, filters, fields), responses, plan.keeps_first
    )
    if not quiet:
        _log.info("The query of %s returned %s", table, result)
    return result


def scan_service(
    spark: SparkSession,
    service: PagedService,
    table: str,
    filters: Filters,
    *,
    fields: Sequence[Field] = INDEX_FIELDS,
    **options: Any,
) -> DataFrame:
    """Return the rows of :func:`query_service` as a lazy scan, without persisting responses.

    Only the first page is fetched eagerly. Every action refetches the remaining pages and is
    charged for them again, so this is best for results that are written directly to a sink.
    """
    paging = Paging(**options)
    plan = start_query(service, table, filters, fields, paging)
    pages = _page_to_dataframe(spark, plan.first if plan.keeps_first else None).select(
        "body"
    )
    if plan.lookups:
        remaining_pages = read_pages(spark, service, table, plan.lookups).select("body")
        pages = pages.union(
            remaining_pages.coalesce(paging.max_workers or len(plan.lookups))
        )
    df = parse_replies(pages, fields, strict=True).select(F.inline("records"))
    return _apply_residual_filters(df, filters, fields)


def fetch_pages(
    lookups: DataFrame, service: PagedService, table: str, max_workers: int | None
) -> DataFrame:
    """Fetch all pages for each ``(lookup_no, params)`` row on the executors."""
    partitioned_lookups = Concurrency(max_workers).spread(
        lookups.select(_LOOKUP_SCHEMA.names), "lookup_no"
    )
    sorted_lookups = partitioned_lookups.sortWithinPartitions("lookup_no")
    return sorted_lookups.mapInArrow(
        partial(_fetch_page_batches, service, table), from_arrow_schema(_PAGE_SCHEMA)
    )


def persist_responses(pages: DataFrame) -> DataFrame:
    """Parse and materialize pages so they are fetched once, keeping raw ``records`` as variants."""
    responses = parse_replies(pages).withColumn("records", raw_records())
    return materialize(responses.drop("body", "envelope"), "pages")


def usage_aggregates(is_included: Column) -> list[Column]:
    """Return aggregates for the failure reason, if any, and usage of persisted responses."""
    arrival_order = F.when(is_successful(), F.struct("received_at", "page_no"))
    elapsed = (
        micros_between(F.min("requested_at"), F.max("received_at")) / MICROS_PER_SECOND
    )
    return [
        F.min(F.when(~is_successful(), failure_reason())).alias("failure"),
        sum_or_zero(F.when(is_included, F.col("n_records"))).alias("n_records"),
        F.count("*").alias("n_pages"),
        total_amount("total_charge").alias("total_charge"),
        F.max_by("remaining_balance", arrival_order).alias("remaining_balance"),
        elapsed.alias("elapsed_seconds"),
    ]


def build_query_result(
    df: DataFrame, responses: DataFrame, include_first_page: bool = True
) -> QueryResult:
    """Combine ``df`` with the usage totals of ``responses``. Raise if any response failed."""
    failure, *usage = responses.agg(
        *usage_aggregates((F.col("lookup_no") > 0) | include_first_page)
    ).first()
    if failure is not None:
        raise ValueError(failure)
    return QueryResult(df, *usage)


def _page_to_dataframe(spark: SparkSession, page: Page | None) -> DataFrame:
    rows = [{"lookup_no": 0, **vars(page)}] if page else []
    return spark.createDataFrame(pa.Table.from_pylist(rows, _PAGE_SCHEMA))


def _fetch_page_batches(
    service: PagedService, table: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages, text_size = [], 0
    for lookup in (row for batch in batches for row in batch.to_pylist()):
        for page in iter_pages(service, table, dict(lookup["params"])):
            pages.append(lookup | vars(page))
            text_size += len(page.body or "")
            if len(pages) == _PAGES_PER_BATCH or text_size >= _TEXT_SIZE_PER_BATCH:
                yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
                pages, text_size = [], 0
    if pages:
        yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)


def _apply_residual_filters(
    df: DataFrame, filters: Filters, fields: Sequence[Field]
) -> DataFrame:
    """Apply the filters that weren't pushed down. An empty result may lack their columns."""
    columns = {field.name: field.column for field in fields}
    residual = {
        columns.get(name, name): value
        for name, value in get_residual_filters(filters).items()
    }
    if not residual.keys() <= set(df.columns) and df.isEmpty():
        return df
    return df.where(build_filter_condition(df.schema, residual))


def ingest_pages(
    response_log: DataFrame, workspace: str, fields: Sequence[Field] = FILING_FIELDS
) -> DataFrame:
    """Append the records of complete queries in a response log to ``<workspace>/records``.

    Queries that were already ingested are skipped, so reruns are idempotent. Unsuccessful responses
    are written to ``quarantine``, and queries that must be resumed to ``incomplete``.
    Returns the full records table.
    """
    spark = response_log.sparkSession
    responses = materialize(
        parse_replies(response_log, fields).select(
            "reply_id",
            "query_id",
            "page_no",
            "status",
            "error_text",
            "has_more",
            "records",
            F.when(~is_successful(), F.col("body")).alias("body"),
            F.monotonically_increasing_id().alias("row_id"),
        ),
        "replies",
    )
    rejected = (
        responses.where(~is_successful())
        .drop("has_more", "records", "row_id")
        .distinct()
    )
    StoredTable(spark, f"{workspace}/quarantine").replace(rejected)

    stop_pages = materialize(
        find_stop_pages(get_latest_pages(responses, "status", "has_more")), "stops"
    )
    StoredTable(spark, f"{workspace}/incomplete").replace(
        stop_pages.where("outcome != 'complete'")
    )

    records_table = StoredTable(spark, f"{workspace}/records")
    if records_table.exists():
        stop_pages = stop_pages.join(
            records_table.read().select("query_id").distinct(), "query_id", "left_anti"
        )
    # Select responses by row ID only, so the record payloads are shuffled at most once.
    selected_ids = materialize(
        complete_pages(get_latest_pages(responses, "row_id"), stop_pages).select(
            "row_id"
        )
    )
    pages = responses.join(broadcast_if_small(selected_ids, 16), "row_id", "left_semi")
    records_table.append(explode_records(pages, "query_id", "page_no"))
    return records_table.read()
