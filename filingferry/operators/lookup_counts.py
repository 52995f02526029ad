"""Count matches for a large set of lookups in one pass over the index.

Lookups are never joined to individual matching rows. The index is pre-aggregated by ID cell, date
cell, type and XBRL flag (see :mod:`filingferry.functions.cells`), and each lookup sums the few
totals that cover its conditions, so its cost doesn't depend on how many filings a filer has.
Dates are bucketed into cells only for frequently queried IDs. Other IDs are aggregated per day.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions import cells
from filingferry.functions.accessions import parse_accession
from filingferry.functions.dates import parse_date
from filingferry.functions.numbers import ceil_div, sum_or_zero, parse_unsigned_integer
from filingferry.operators.index import (
    INDEX_KEY,
    INDEX_VALUES,
    get_latest_records,
    build_version_history,
)
from filingferry.operators.ordered import running_sum, scan_in_order
from filingferry.operators.skew import (
    find_hot_keys,
    prefilter_by_keys,
    salted_join,
    hint_shuffle_join,
)
from filingferry.operators.stored_lookups import (
    non_empty_filters,
    is_range,
    is_well_formed,
)
from filingferry.sources.paging import DEFAULT_PAGE_SIZE
from filingferry.sources.scratch import materialize

# Value parser for each field. Dates become days since the Unix epoch so they can map to cells.
# Each parser takes one argument, as Spark would pass the array index to a second one.
_READERS = {
    "accessionNumber": lambda text: parse_accession(text),
    "cik": lambda text: parse_unsigned_integer(text),
    "submissionType": lambda text: text,
    "filingDate": lambda text: F.unix_date(parse_date(text)),
    "containsXBRL": lambda text: parse_unsigned_integer(text),
}

# Cell sizes for each field type, and the default bounds for open-ended ranges.
_IDS = (cells.ID_SHIFTS, -(2**63), 2**63 - 1)
_DAYS = (cells.DAY_SHIFTS, -(2**23), 2**23 - 1)

# A scope identifies the ID a lookup filters on, and whether it also has to check the filer.
_SCOPE = ["by_accession", "checks_cik", "id_cell"]
# Extra grouping columns for residual predicates, which cells alone can't resolve.
_UNSETTLED = ["filer", "day", "submission_type", "contains_xbrl"]
# Joining a daily total to this many lookups yields no more rows than exploding it into its cells.
_FEW_LOOKUPS = len(cells.DAY_SHIFTS) + 1


def count_matches(lookups: DataFrame, filings: DataFrame) -> DataFrame:
    """Return each lookup's ``valid`` flag and its result size as ``n_rows`` and ``n_pages``."""
    conditions = _parse_conditions(lookups, "page_size")
    probes = materialize(_build_probes(conditions.filter("valid")), "probes")
    totals = _index_totals(filings.withColumn("n_rows", F.lit(1)), probes, sift=True)
    counts = (
        _join_probes_to_totals(probes, totals)
        .groupBy("query_id")
        .agg(F.sum("n_rows").alias("n_rows"))
    )

    is_valid = F.col("valid")
    n_rows = F.zeroifnull("n_rows")
    page_size = F.when(F.col("page_size") > 0, F.col("page_size")).otherwise(
        DEFAULT_PAGE_SIZE
    )
    return conditions.join(hint_shuffle_join(counts), "query_id", "left").select(
        "query_id",
        is_valid,
        F.when(is_valid, n_rows).alias("n_rows"),
        F.when(is_valid, F.greatest(ceil_div(n_rows, page_size), F.lit(1))).alias(
            "n_pages"
        ),
    )


def count_changes(lookups: DataFrame, filings: DataFrame) -> DataFrame:
    """Count each lookup's matches at submission time, and those added or removed since.

    ``n_rows``, ``n_added`` and ``n_removed`` count (filing, filer) pairs, using the version valid
    at the time. Each version adds 1 to its totals when it starts and subtracts 1 when it ends, so
    a lookup reads the running sums as of its submission time.
    """
    conditions = _parse_conditions(lookups, "submitted_at")
    probes = materialize(
        _build_probes(conditions.filter("valid"), "submitted_at", "filingDate"),
        "probes",
    )
    cell_keys = [*_SCOPE, "day_cell"]
    # No lookup can distinguish times before the earliest submission, so their deltas can be netted.
    min_submitted_micros = conditions.agg(F.min(F.unix_micros("submitted_at"))).first()[
        0
    ]
    event_time = F.greatest(
        "at", F.timestamp_micros(F.lit(min_submitted_micros).cast("bigint"))
    )
    events = materialize(
        _build_version_events(filings).withColumn("at", event_time), "versions"
    )
    deltas = _index_totals(events, probes, "now", "at")
    probed_cells = hint_shuffle_join(
        materialize(probes.select(cell_keys).distinct(), "cells")
    )
    deltas = materialize(
        deltas.filter("n_rows != 0").join(probed_cells, cell_keys, "left_semi"), "steps"
    )

    group_cols = [*cell_keys, *_UNSETTLED, "now"]
    current_values = F.col("now")
    still_matches = current_values.isNull() | (
        _matches_condition("submissionType", current_values["submission_type"])
        & _matches_condition("filingDate", F.unix_date(current_values["filing_date"]))
        & _matches_condition(
            "containsXBRL", current_values["contains_xbrl"].cast("bigint")
        )
    )
    group_totals = deltas.groupBy(group_cols).agg(
        F.sum("n_rows").alias("n_now"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )
    # A group that nets to zero contributes only between its first and last delta.
    submitted_at = F.col("submitted_at")
    lookup_events = (
        _join_probes_to_totals(probes, group_totals)
        .filter(
            (F.col("n_now") != 0)
            | submitted_at.between(F.col("first_at"), F.col("last_at"))
        )
        .select(
            *group_cols,
            "query_id",
            "n_now",
            submitted_at.alias("at"),
            still_matches.alias("stays"),
        )
    )
    # Deltas have a null query_id, so they sort before lookup events with the same timestamp.
    timeline = deltas.unionByName(lookup_events, allowMissingColumns=True)
    running_totals = {"n_then": running_sum(F.col("n_rows"))}
    n_retained = sum_or_zero(F.when(F.col("stays"), F.col("n_then")))
    count_aggs = {
        "n_rows": F.sum("n_then"),
        "n_added": F.sum("n_now") - n_retained,
        "n_removed": F.sum("n_then") - n_retained,
    }
    totals = (
        scan_in_order(timeline, group_cols, ["at", "query_id"], running_totals)
        .dropna(subset="query_id")
        .groupBy("query_id")
        .agg(*(agg.alias(name) for name, agg in count_aggs.items()))
    )
    count_cols = (
        F.when(F.col("valid"), F.zeroifnull(name)).alias(name) for name in count_aggs
    )
    joined = conditions.join(hint_shuffle_join(totals), "query_id", "left")
    return joined.select("query_id", "valid", *count_cols)


def _build_version_events(filings: DataFrame) -> DataFrame:
    """Emit each version's start and end events, with current values in ``now`` if they differ."""
    history = build_version_history(filings)
    values = F.struct(*INDEX_VALUES)
    current = get_latest_records(filings, INDEX_KEY).select(
        *INDEX_KEY, values.alias("now")
    )
    boundaries = (("valid_from", 1), ("valid_to", -1))
    events = [
        F.struct(F.col(time_col).alias("at"), F.lit(delta).alias("n_rows"))
        for time_col, delta in boundaries
    ]
    # A key has no more versions than index rows, so the index is enough to detect hot keys.
    hot_keys = find_hot_keys(filings, INDEX_KEY)
    return (
        salted_join(
            history,
            current,
            INDEX_KEY,
            spread_by=["version_no"],
            hot=hot_keys,
            may_broadcast=False,
        )
        .withColumn("now", F.nullif(F.col("now"), values))
        .select(*INDEX_KEY, *INDEX_VALUES, "now", F.inline(F.array(*events)))
        .dropna(subset="at")
    )


def _parse_conditions(lookups: DataFrame, *columns: str) -> DataFrame:
    conditions = [_is_valid().alias("valid"), *map(_merge_field_filters, _READERS)]
    return materialize(lookups.select("query_id", *columns, *conditions), "lookups")


def _join_probes_to_totals(probes: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each probe to the totals for its cell, then apply its residual predicates."""
    cell_keys = [*_SCOPE, "day_cell"]
    return (
        salted_join(
            probes, totals, cell_keys, spread_by=["query_id"], may_broadcast=False
        )
        .filter(_matches_condition("cik", F.col("filer")))
        .filter(_matches_condition("days", F.col("day")))
        .filter(_matches_condition("submissionType", F.col("submission_type")))
        .filter(
            _matches_condition("containsXBRL", F.col("contains_xbrl").cast("bigint"))
        )
    )


def _is_valid() -> Column:
    """Check that all filters are well-formed, name a known field and have parseable values."""

    def is_parseable(field_filter: Column) -> Column:
        values = F.array_compact(field_filter["vals"])
        result = F.lit(False)
        for name, parser in _READERS.items():
            all_parsed = F.forall(
                F.transform(values, parser), lambda value: value.isNotNull()
            )
            result = F.when(field_filter["field_name"] == name, all_parsed).otherwise(
                result
            )
        return result

    return is_well_formed() & F.forall(non_empty_filters(), is_parseable)


def _merge_field_filters(name: str) -> Column:
    """Merge a field's filters into a ``(choices, low, high)`` struct, or null if it has none."""
    field_filters = F.filter(
        non_empty_filters(), lambda item: item["field_name"] == name
    )

    def parse_values(filters: Column) -> Column:
        return F.transform(
            filters, lambda item: F.transform(item["vals"], _READERS[name])
        )

    value_lists = parse_values(F.filter(field_filters, lambda item: ~is_range(item)))
    ranges = parse_values(F.filter(field_filters, is_range))
    condition = F.struct(
        F.aggregate(value_lists, F.get(value_lists, 0), F.array_intersect).alias(
            "choices"
        ),
        F.array_max(F.transform(ranges, lambda bounds: F.get(bounds, 0))).alias("low"),
        F.array_min(F.transform(ranges, lambda bounds: F.get(bounds, 1))).alias("high"),
    )
    return F.when(F.array_size(field_filters) > 0, condition).alias(name)


def _matches_condition(name: str, value: Column) -> Column:
    """Check whether a value satisfies the condition on a field."""
    condition = F.col(name)
    predicates = (
        F.array_contains(condition["choices"], value),
        value >= condition["low"],
        value <= condition["high"],
    )
    is_match = reduce(
        and_,
        (F.coalesce(predicate, F.lit(True)) for predicate in predicates),
        value.isNotNull(),
    )
    return condition.isNull() | is_match


def _covering_cells(
    name: str, shifts: tuple[int, ...], min_value: int, max_value: int
) -> Column:
    """Return the disjoint cells that exactly cover the values allowed by a field's condition."""
    condition = F.col(name)
    allowed_values = F.filter(
        condition["choices"], lambda value: _matches_condition(name, value)
    )
    low = F.coalesce(condition["low"], F.lit(min_value))
    high = F.coalesce(condition["high"], F.lit(max_value))
    return (
        F.when(condition.isNull(), F.array(cells.everything_cell()))
        .when(condition["choices"].isNotNull(), cells.cells_of_values(allowed_values))
        .otherwise(cells.cells_of_range(low, high, shifts))
    )


def _explode_scopes(conditions: DataFrame) -> DataFrame:
    """Explode to one row per lookup and scope, keeping ``cik`` only as a residual predicate."""
    by_accession = F.col("accessionNumber").isNotNull()
    with_cells = conditions.withColumn(
        "id", F.coalesce("accessionNumber", "cik")
    ).withColumns(
        {
            "cik": F.when(by_accession, F.col("cik")),
            "by_accession": by_accession,
            "checks_cik": by_accession & F.col("cik").isNotNull(),
            "id_cell": _covering_cells("id", *_IDS),
        }
    )
    # An inner explode would make Spark compute the cells twice, once just to check for emptiness.
    return with_cells.withColumn("id_cell", F.explode_outer("id_cell")).dropna(
        subset="id_cell"
    )


def _build_probes(conditions: DataFrame, *columns: str) -> DataFrame:
    """Build one row per lookup, scope and date cell, with its residual predicates.

    In scopes with few lookups, dates are filtered through ``days`` instead of bucketed into cells.
    This sends all of a scope's totals to one task, so it isn't used for the global scope or for
    scopes with per-filer totals.
    """
    scoped_lookups = _explode_scopes(conditions)
    by_day = F.col("by_day")
    is_selective = (F.col("id_cell.shift") != cells.EVERYTHING_SHIFT) & ~F.col(
        "checks_cik"
    )
    strategies = scoped_lookups.groupBy(_SCOPE).agg(
        (is_selective & (F.count("*") <= _FEW_LOOKUPS)).alias("by_day")
    )
    all_dates = F.array(cells.everything_cell())
    day_cells = F.when(by_day, all_dates).otherwise(
        _covering_cells("filingDate", *_DAYS)
    )
    return scoped_lookups.join(
        hint_shuffle_join(materialize(strategies, "ways")), _SCOPE
    ).select(
        "query_id",
        "cik",
        "submissionType",
        "containsXBRL",
        *columns,
        *_SCOPE,
        F.when(by_day, F.col("filingDate")).alias("days"),
        F.explode_outer(day_cells).alias("day_cell"),
    )


def _summarize_scopes(probes: DataFrame) -> DataFrame:
    """Return each probed scope with its date cell sizes and the overall bounds of its ``days``."""
    days, (_, min_day, max_day) = F.col("days"), _DAYS
    first_day = F.coalesce(F.array_min(days["choices"]), days["low"], F.lit(min_day))
    last_day = F.coalesce(F.array_max(days["choices"]), days["high"], F.lit(max_day))
    scopes = probes.groupBy(_SCOPE).agg(
        F.collect_set("day_cell.shift").alias("day_shifts"),
        F.min(F.when(days.isNotNull(), first_day)).alias("first_day"),
        F.max(F.when(days.isNotNull(), last_day)).alias("last_day"),
    )
    # Materialize, as Spark can't split skewed join partitions if the other side was just grouped.
    return materialize(scopes, "scopes")


def _index_totals(
    filings: DataFrame, probes: DataFrame, *columns: str, sift: bool = False
) -> DataFrame:
    """Sum ``n_rows`` by probed scope, date cell, residual predicate columns and ``columns``.

    With ``sift``, a bounded-size broadcast bitmap drops most unprobed rows before the shuffle.
    """
    scopes = _summarize_scopes(probes)
    is_global = F.col("id_cell.shift") == cells.EVERYTHING_SHIFT
    scoped_rows = _join_id_scopes(filings, scopes.filter(~is_global), sift)
    if global_scope := scopes.filter(is_global).first():
        global_rows = _with_global_scope(filings, global_scope.day_shifts)
        scoped_rows = scoped_rows.unionByName(global_rows, allowMissingColumns=True)
    day = F.unix_date("filing_date")
    # Days that no probe checks are set to null, so they aggregate into a single total.
    return (
        scoped_rows.withColumn(
            "day", F.when(day.between(F.col("first_day"), F.col("last_day")), day)
        )
        .withColumn("day_cell", F.explode(cells.cells_holding(day, cells.DAY_SHIFTS)))
        .filter(F.array_contains("day_shifts", F.col("day_cell.shift")))
        .groupBy(*_SCOPE, *_UNSETTLED, *columns, "day_cell")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _join_id_scopes(filings: DataFrame, scopes: DataFrame, sift: bool) -> DataFrame:
    """Join each row to every accession or filer scope that contains it."""
    # There are at most 48 scope types, and rows are replicated only for those in use.
    scope_types = (
        scopes.select("by_accession", "checks_cik", "id_cell.shift")
        .distinct()
        .collect()
    )
    scope_structs = [
        F.struct(
            F.lit(by_accession).alias("by_accession"),
            F.lit(checks_cik).alias("checks_cik"),
            _id_cell(by_accession, shift).alias("id_cell"),
        )
        for by_accession, checks_cik, shift in scope_types or [(False, False, 0)]
    ]
    scoped_rows = filings.select("*", F.inline(F.array(*scope_structs)))
    scoped_rows = scoped_rows.withColumn(
        "filer", F.when(F.col("checks_cik"), F.col("cik"))
    )
    if sift:
        scoped_rows = prefilter_by_keys(scoped_rows, scopes, "id_cell")
    scoped_rows = scoped_rows.join(hint_shuffle_join(scopes), _SCOPE)
    return scoped_rows if scope_types else scoped_rows.limit(0)


def _with_global_scope(filings: DataFrame, day_shifts: list[int]) -> DataFrame:
    """Add the global scope, used by lookups with no ID filter, to every row.

    Uses literals because a join would send all rows to one task.
    """
    return filings.withColumns(
        {
            "by_accession": F.lit(False),
            "checks_cik": F.lit(False),
            "id_cell": cells.everything_cell(),
            "day_shifts": F.lit(day_shifts),
        }
    )


def _id_cell(by_accession: bool, shift: int) -> Column:
    return cells.cell_of(F.col("accession_number" if by_accession else "cik"), shift)
