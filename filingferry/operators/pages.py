"""Reassemble paginated query results from the API reply log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingferry.functions.fields import FILING_FIELDS
from filingferry.functions.numbers import sum_or_zero
from filingferry.operators.replies import explode_records, is_successful, parse_replies
from filingferry.operators.skew import broadcast_if_small, salted_join
from filingferry.sources.scratch import materialize


def get_latest_pages(replies: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest reply for each query and page."""
    latest = F.max_by(F.struct(*columns), "reply_id").alias("latest")
    pages = replies.groupBy("query_id", "page_no").agg(latest)
    return pages.select("query_id", "page_no", "latest.*")


def find_stop_pages(pages: DataFrame, queries: DataFrame | None = None) -> DataFrame:
    """Find where each query's pagination stops, returning ``(query_id, outcome, stop_page)``.

    ``outcome`` is ``complete`` (a successful page without ``has_more``), ``failed_page`` or
    ``missing_page``. Page 1 is always expected, as is the page after any successful page with
    ``has_more``. The stop page is the first expected or stored page that doesn't indicate a next
    page, so a ``min`` aggregation finds it without sorting the query's pages.
    """
    page = F.col("page_no").cast("bigint")
    has_next = is_successful() & F.col("has_more")
    state = (
        F.when(has_next, "goes_on")
        .when(is_successful(), "complete")
        .otherwise("failed_page")
    )
    stored_pages = pages.filter(page >= 1)
    query_ids = pages.select("query_id")
    if queries is not None:
        query_ids = query_ids.union(queries.select("query_id"))
    expected_pages = query_ids.withColumn("page", F.lit(1)).union(
        stored_pages.filter(has_next).select("query_id", page + 1)
    )
    return (
        stored_pages.select("query_id", page.alias("page"), state.alias("state"))
        .unionByName(expected_pages, allowMissingColumns=True)
        .groupBy("query_id", "page")
        .agg(F.coalesce(F.max("state"), F.lit("missing_page")).alias("state"))
        .filter(F.col("state") != "goes_on")
        .groupBy("query_id")
        .agg(
            F.min_by("state", "page").alias("outcome"),
            F.min("page").cast("int").alias("stop_page"),
        )
    )


def complete_pages(pages: DataFrame, stop_pages: DataFrame) -> DataFrame:
    """Return pages 1 through ``stop_page`` for each complete query."""
    complete_queries = stop_pages.filter(F.col("outcome") == "complete").select(
        "query_id", "stop_page"
    )
    joined = salted_join(pages, complete_queries, ["query_id"], spread_by=["page_no"])
    return joined.filter(F.col("page_no").between(1, F.col("stop_page"))).drop(
        "stop_page"
    )


def check_query_completeness(lookups: DataFrame, log: DataFrame) -> DataFrame:
    """Report whether each query's stored pages are complete and which page to resume from."""
    pages = materialize(
        get_latest_pages(parse_replies(log), "status", "has_more", "n_records"), "pages"
    )
    stop_pages = materialize(find_stop_pages(pages, lookups), "stops")
    page = F.col("page_no")
    stop_page = F.col("stop_page")
    return (
        salted_join(pages, stop_pages, ["query_id"], spread_by=["page_no"])
        .unionByName(stop_pages, allowMissingColumns=True)
        .groupBy("query_id", F.col("outcome").alias("status"), stop_page)
        .agg(
            sum_or_zero(F.when(page.between(1, stop_page), F.col("n_records"))).alias(
                "n_records"
            ),
            F.count_if(page > stop_page).alias("n_later_pages"),
        )
    )


def find_page_overlap(
    log: DataFrame, keys: Sequence[str] = ("accession_number", "cik")
) -> DataFrame:
    """Find records duplicated across a query's pages, which indicates an unstable sort order."""
    key_fields = [field for field in FILING_FIELDS if field.column in keys]
    # Identify superseded replies by ID alone to avoid shuffling their records.
    latest = log.groupBy("query_id", "page_no").agg(F.max("reply_id").alias("reply_id"))
    superseded = log.select("reply_id").subtract(latest.select("reply_id"))
    superseded = broadcast_if_small(
        materialize(superseded.toDF("replaced_id"), "replaced"), 16
    )
    return (
        explode_records(
            parse_replies(log, key_fields), "reply_id", "query_id", "page_no"
        )
        .dropna(subset=list(keys))
        .join(superseded, F.col("reply_id") == F.col("replaced_id"), "left")
        .filter(F.isnull("replaced_id"))
        .groupBy("query_id", *keys)
        .agg(
            F.count_distinct("page_no").alias("n_pages"),
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
        )
        .filter(F.col("n_pages") > 1)
    )
