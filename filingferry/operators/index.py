"""Views of the filings index, which has one row per filing, filer and version."""

from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.accessions import format_dashed_accession
from filingferry.functions.dates import utc_date
from filingferry.functions.filters import build_filter_condition
from filingferry.operators.ordered import last_before, running_sum, scan_in_order
from filingferry.operators.skew import salted_join, hint_shuffle_join, top_per_group

INDEX_KEY = ["accession_number", "cik"]
INDEX_VALUES = ["submission_type", "filing_date", "contains_xbrl"]

# The latest version is the one that sorts last by these columns. Nulls sort first.
_VERSION_ORDER = ["indexed_at", "filing_date", "submission_type", "contains_xbrl"]


def get_latest_records(
    filings: DataFrame, key: list[str], **extra_aggs: Column
) -> DataFrame:
    """Return the entire latest record for each key, plus any extra aggregates."""
    latest = F.max(F.struct(*_VERSION_ORDER)).alias("newest")
    grouped = filings.groupBy(*key).agg(
        latest, *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    value_cols = [
        f"newest.{name}" for name in [*INDEX_VALUES, "indexed_at"] if name not in key
    ]
    return grouped.select(*key, *value_cols, *extra_aggs)


def get_current_accessions(filings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each accession's current type, date and XBRL flag, plus ``first_indexed_at``."""
    return get_latest_records(
        filings,
        ["accession_number"],
        first_indexed_at=F.min("indexed_at"),
        **extra_aggs,
    )


def build_accession_master(filings: DataFrame) -> DataFrame:
    """Return one row per filing, with its current values and all its filers."""
    return get_current_accessions(
        filings, ciks=F.sort_array(F.collect_set("cik"))
    ).select(
        "accession_number",
        format_dashed_accession(F.col("accession_number")).alias("accession_dashed"),
        *INDEX_VALUES,
        "ciks",
        F.array_size("ciks").alias("n_filers"),
        "first_indexed_at",
    )


def validate_filings(filings: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``filing_year`` and ``verdict`` (``published`` for valid rows)."""
    filing_date = F.col("filing_date")
    validation_status = (
        F.when(filing_date.isNull(), "no_date")
        .when(filing_date > utc_date(F.col("indexed_at")), "future_date")
        .when(F.trim("submission_type") != "", "published")
        .otherwise("no_type")
    )
    return filings.distinct().withColumns(
        {"filing_year": F.year(filing_date), "verdict": validation_status}
    )


def build_version_history(filings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with ``[valid_from, valid_to)`` intervals per filing and filer.

    Consecutive rows with identical values share a version; reverting to earlier values starts a
    new one.
    """
    values = F.struct(*INDEX_VALUES)
    has_changed = ~values.eqNullSafe(F.col("previous"))
    versions = scan_in_order(
        get_latest_records(filings, [*INDEX_KEY, "indexed_at"]),
        INDEX_KEY,
        ["indexed_at"],
        {"previous": last_before(values)},
        {"version_no": running_sum(has_changed.cast("int"))},
    ).filter(has_changed)
    version_no = F.col("version_no")
    indexed_at = F.col("indexed_at")
    end_times = versions.filter(version_no > 1).select(
        *INDEX_KEY, (version_no - 1).alias("version_no"), indexed_at.alias("valid_to")
    )
    return versions.join(
        hint_shuffle_join(end_times), [*INDEX_KEY, "version_no"], "left"
    ).select(
        *INDEX_KEY,
        version_no.cast("int"),
        *INDEX_VALUES,
        indexed_at.alias("valid_from"),
        "valid_to",
    )


def index_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the versions from :func:`build_version_history` that were valid at ``as_of``."""
    valid_to = F.col("valid_to")
    return history.filter(
        (F.col("valid_from") <= as_of) & (valid_to.isNull() | (valid_to > as_of))
    )


def lookup_as_of(filings: DataFrame, as_of: datetime, /, **filters: Any) -> DataFrame:
    """Apply keyword filters to a point-in-time snapshot of the index."""
    snapshot = get_latest_records(
        filings.filter(F.col("indexed_at") <= as_of), INDEX_KEY
    )
    return snapshot.filter(build_filter_condition(snapshot.schema, filters))


def rank_filers_by_bytes(
    filings: DataFrame, sizes: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each year's top filers by total document size. Joint filings count for every filer."""
    sizes_with_year = (
        get_current_accessions(filings)
        .select("accession_number", F.year("filing_date").alias("filing_year"))
        .dropna()
        .join(sizes.select("accession_number", "size_bytes"), "accession_number")
    )
    index_keys = filings.select(INDEX_KEY).distinct()
    totals = (
        salted_join(
            index_keys, sizes_with_year, ["accession_number"], spread_by=["cik"]
        )
        .groupBy("filing_year", "cik")
        .agg(F.count("*").alias("n_objects"), F.sum("size_bytes").alias("total_bytes"))
    )
    ranked = top_per_group(
        totals, ["filing_year"], [F.desc("total_bytes"), "cik"], limit, "place"
    )
    return ranked.select("filing_year", "place", "cik", "n_objects", "total_bytes")


def compare_with_index(links: DataFrame, filings: DataFrame) -> DataFrame:
    """Reconcile ``(accession_number, cik, submission_type, filing_date)`` rows with the index.

    Adds the latest ``indexed`` values for each filing and filer, and a ``finding`` of
    ``unindexed``, ``equal`` or ``different``.
    """
    compare_cols = ["submission_type", "filing_date"]
    latest = get_latest_records(filings, INDEX_KEY).select(
        *INDEX_KEY, F.struct(*compare_cols).alias("indexed")
    )
    indexed = F.col("indexed")
    match_status = (
        F.when(indexed.isNull(), "unindexed")
        .when(indexed == F.struct(*compare_cols), "equal")
        .otherwise("different")
    )
    joined = salted_join(links, latest, INDEX_KEY, "left", spread_by=links.columns)
    return joined.withColumn("finding", match_status)
