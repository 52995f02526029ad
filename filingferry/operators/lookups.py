"""Look up rows by keyword filters and build manifests, daily batches and pages from the matches."""

from datetime import date, datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingferry.functions.accessions import (
    ARCHIVE_URL,
    build_object_url,
    parse_accession,
)
from filingferry.functions.dates import date_sequence
from filingferry.functions.filters import LIST_TYPES, build_filter_condition
from filingferry.sources.paging import DEFAULT_PAGE_SIZE
from filingferry.sources.scratch import materialize

# Maximum page offset to serve with a top-k query, whose final stage runs in a single task.
_MAX_TOP_ROWS = 100_000
_N_PIVOTS = 100


def filter_table(rows: DataFrame, /, **filters: Any) -> DataFrame:
    """Return the rows matching all keyword filters; see :mod:`filingferry.functions.filters`."""
    return rows.filter(build_filter_condition(rows.schema, filters))


def with_accession_number(df: DataFrame) -> DataFrame:
    """Add a parsed ``accession_number`` column, which is null for invalid input.

    Reads ``accession_text`` if present, otherwise ``accession_number``, in any supported format.
    """
    source_col = (
        "accession_text" if "accession_text" in df.columns else "accession_number"
    )
    return df.withColumn("accession_number", parse_accession(F.col(source_col)))


def check_filing_filters(
    cik: Any, submission_type: Any, filing_date: Any, accessions: Any
) -> None:
    """Accession numbers name filings outright, so they can't be combined with other filters."""
    if accessions is not None and (cik, submission_type, filing_date) != (
        None,
        None,
        None,
    ):
        raise ValueError(
            "accession_number can't be combined with cik, submission_type or filing_date"
        )


def lookup_filings(
    filings: DataFrame,
    cik: Any = None,
    submission_type: Any = None,
    filing_date: Any = None,
    accession_number: Any = None,
) -> DataFrame:
    """Look up index rows either by filer, type and date, or by accession number.

    Each filter is a value, a list or a range. ``accession_number`` may also be a DataFrame.
    """
    check_filing_filters(cik, submission_type, filing_date, accession_number)
    if isinstance(accession_number, DataFrame):
        lookup_keys = (
            with_accession_number(accession_number)
            .select("accession_number")
            .distinct()
        )
        return filings.join(lookup_keys, "accession_number", "left_semi")
    return filter_table(
        filings,
        cik=cik,
        submission_type=submission_type,
        filing_date=filing_date,
        accession_number=accession_number,
    )


def with_urls(rows: DataFrame, base_url: str = ARCHIVE_URL) -> DataFrame:
    """Add each row's document ``url`` to produce a manifest."""
    return rows.withColumn("url", build_object_url(F.col("accession_number"), base_url))


def parse_date(value: str | date) -> date:
    """Convert an argument to a date. Strings are year-month-day, with optional leading zeros."""
    if isinstance(value, str):
        value = datetime.strptime(value, "%Y-%m-%d")
    if not isinstance(value, date):
        raise ValueError(
            f"Expected a day, a list of days or a (start, end) tuple, not {value!r}"
        )
    return value.date() if isinstance(value, datetime) else value


def build_date_spine(spark: SparkSession, selection: Any) -> DataFrame:
    """Expand a date, a list of dates or a range into ``(filing_date, batch_no)`` rows.

    ``batch_no`` is the 1-based position of the date's first occurrence. A reversed range is empty.
    """
    if isinstance(selection, tuple) and len(selection) == 2:
        if None in selection:
            raise ValueError(
                "Working day by day needs both ends of the range; or use one batch"
            )
        dates = date_sequence(*(F.lit(parse_date(bound)) for bound in selection))
    else:
        values = selection if isinstance(selection, LIST_TYPES) else [selection]
        dates = F.lit([parse_date(value) for value in values]).cast("array<date>")
    exploded = spark.range(1, numPartitions=1).select(
        F.posexplode(dates).alias("pos", "filing_date")
    )
    return exploded.groupBy("filing_date").agg((F.min("pos") + 1).alias("batch_no"))


def build_daily_batches(
    filings: DataFrame, filing_date: Any, **filters: Any
) -> DataFrame:
    """Join each selected date to its accessions in one scan.

    A date with no filings gets one row with a null accession. The per-day tables have at most one
    row per date and are broadcast, so high-volume dates don't skew the join.
    """
    daily_accessions = (
        lookup_filings(filings, filing_date=filing_date, **filters)
        .select("filing_date", "accession_number")
        .distinct()
    )
    batch_sizes = daily_accessions.groupBy("filing_date").agg(
        F.count("*").alias("batch_size")
    )
    batches = build_date_spine(filings.sparkSession, filing_date).join(
        batch_sizes, "filing_date", "left"
    )
    empty_batches = batches.filter(F.col("batch_size").isNull()).fillna(0, "batch_size")
    return daily_accessions.join(F.broadcast(batches), "filing_date").unionByName(
        empty_batches, allowMissingColumns=True
    )


def get_page(
    rows: DataFrame,
    sort_cols: list[str],
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page (1-based) of ``rows``, sorted ascending by ``sort_cols``.

    The remaining columns break ties. Adds ``pos`` (the 1-based global row number), ``has_more``
    and ``page_records``.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    sort_cols = sort_cols + [name for name in rows.columns if name not in sort_cols]
    first = (page - 1) * page_size + 1
    last = page * page_size
    pos = F.col("pos")
    max_pos = F.max(pos).over(Window.partitionBy())
    return (
        _slice_by_position(rows, sort_cols, first, last + 1)
        .select(
            pos,
            *rows.columns,
            (max_pos > last).alias("has_more"),
            (F.least(max_pos, F.lit(last)) - first + 1)
            .cast("int")
            .alias("page_records"),
        )
        .filter(pos <= last)
    )


def _slice_by_position(
    rows: DataFrame, sort_cols: list[str], first: int, last: int
) -> DataFrame:
    """Return the rows at sorted positions ``first`` through ``last``, with their ``pos``.

    For large offsets, split the rows into ranges around randomly sampled pivots, count each range
    and recurse into those that overlap the slice. This never shuffles more than a top-k result.
    """
    if first <= max(_MAX_TOP_ROWS, 1):
        pos = F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
        return (
            rows.orderBy(*sort_cols)
            .limit(last)
            .withColumn("pos", pos)
            .filter(F.col("pos") >= first)
        )

    sort_key = F.struct(*sort_cols)
    leading_col = F.col(sort_cols[0])
    sample = (
        rows.select(sort_key.alias("key"), F.rand().alias("lot"))
        .orderBy("lot")
        .limit(_N_PIVOTS)
    )
    pivots = materialize(
        sample.agg(F.collect_set("key").alias("keys")), "pivots"
    ).scalar()
    # Even-numbered ranges lie between pivots. Odd-numbered ranges hold the rows equal to a pivot.
    n_pivots_below = F.size(F.filter("_pivots", lambda pivot: pivot < sort_key))
    range_expr = 2 * n_pivots_below + F.array_contains("_pivots", sort_key).cast("int")
    with_ranges = (
        rows.withColumn("_pivots", pivots)
        .withColumn("_range", range_expr)
        .drop("_pivots")
    )
    range_stats = (
        with_ranges.groupBy("_range")
        .agg(F.count("*"), F.min(leading_col), F.max(leading_col))
        .collect()
    )

    slices, offset = [], 0
    for range_id, n_rows, min_value, max_value in sorted(range_stats):
        local_first = max(first - offset, 1)
        local_last = min(last - offset, n_rows)
        if local_first <= local_last:
            range_rows = with_ranges.filter(F.col("_range") == range_id).drop("_range")
            if type(min_value) in (int, str, date):
                range_rows = range_rows.filter(
                    leading_col.isNull() | leading_col.between(min_value, max_value)
                )
            n_skipped = local_first - 1 if range_id % 2 else 0
            range_slice = _slice_by_position(
                range_rows, sort_cols, local_first - n_skipped, local_last - n_skipped
            )
            slices.append(
                range_slice.withColumn("pos", F.col("pos") + offset + n_skipped)
            )
        offset += n_rows
    return reduce(
        DataFrame.union, slices or [_slice_by_position(rows, sort_cols, 1, 0)]
    )
