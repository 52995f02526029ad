"""Batch operations on a table of lookups with filters stored as ``(field_name, kind, vals)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.dates import MICROS_PER_DAY, micros_between
from filingferry.functions.numbers import TOTAL_AMOUNT_TYPE
from filingferry.operators.ordered import last_before, scan_in_order
from filingferry.operators.usage import query_usage
from filingferry.sources.paging import DEFAULT_PAGE_SIZE


def non_empty_filters() -> Column:
    """Return a lookup's filters, excluding those with no value (kind ``none``)."""
    return F.filter("filters", lambda item: ~item["kind"].eqNullSafe("none"))


def is_range(item: Column) -> Column:
    """Return whether a filter is a range rather than a scalar or a list."""
    return item["kind"] == "range"


def is_well_formed() -> Column:
    """Return whether all of a lookup's filters have a field name and valid values for their kind."""

    def is_valid_filter(item: Column) -> Column:
        kind = item["kind"]
        n_values = F.array_size(item["vals"])
        no_nulls = F.forall(item["vals"], lambda value: value.isNotNull())
        has_valid_values = (
            F.when(kind == "scalar", no_nulls & (n_values == 1))
            .when(kind == "list", no_nulls)
            .when(kind == "range", n_values == 2)
        )
        return F.coalesce(
            item["field_name"].isNotNull() & has_valid_values, F.lit(False)
        )

    return F.forall(non_empty_filters(), is_valid_filter)


def malformed_lookups(lookups: DataFrame) -> DataFrame:
    """Return the lookups that have invalid filters and can't be sent to the API."""
    return lookups.filter(~is_well_formed())


def _param(name: Column | str, value: Column) -> Column:
    return F.struct(
        F.lit(name).alias("param_name"), value.cast("string").alias("param_value")
    )


def _filter_params(item: Column) -> Column:
    name, values = item["field_name"], item["vals"]
    bounds = F.array(
        _param(F.concat(name, F.lit("_START")), F.get(values, 0)),
        _param(F.concat(name, F.lit("_END")), F.get(values, 1)),
    )
    range_params = F.filter(bounds, lambda bound: bound["param_value"].isNotNull())
    value_params = F.array(_param(name, F.array_join(values, ",")))
    return F.when(is_range(item), range_params).otherwise(value_params)


def request_params(lookups: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_first_page_requests` into one row per parameter."""
    params = F.explode("params").alias("param_name", "param_value")
    return build_first_page_requests(lookups).select("query_id", params)


def build_first_page_requests(lookups: DataFrame) -> DataFrame:
    """Return the ``query_id`` and first-page ``params`` map for each well-formed lookup.

    If a parameter name is duplicated, the last value is used.
    """
    paging_params = F.array(
        _param("page", F.lit(1)),
        _param("pageSize", F.coalesce("page_size", F.lit(DEFAULT_PAGE_SIZE))),
    )
    all_params = F.concat(
        F.flatten(F.transform(non_empty_filters(), _filter_params)), paging_params
    )
    reversed_params = F.col("params")
    deduplicated_params = F.filter(
        reversed_params,
        lambda param, i: F.array_position(
            reversed_params["param_name"], param["param_name"]
        )
        == i + 1,
    )
    return (
        lookups.filter(is_well_formed())
        .select("query_id", F.reverse(all_params).alias("params"))
        .select("query_id", F.map_from_entries(deduplicated_params).alias("params"))
    )


def _canonical_lookup_key() -> Column:
    """Build a key shared only by equivalent lookups, regardless of filter order or representation."""

    def normalize(item: Column) -> Column:
        distinct_values = F.sort_array(F.array_distinct(item["vals"]))
        values = F.when(is_range(item), item["vals"]).otherwise(distinct_values)
        return F.struct(
            item["field_name"].alias("f"), is_range(item).alias("r"), values.alias("v")
        )

    return F.to_json(
        F.sort_array(F.array_distinct(F.transform(non_empty_filters(), normalize)))
    )


def find_repeated_lookups(
    lookups: DataFrame, pages: DataFrame, max_gap_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """Find lookups an account repeated within ``max_gap_micros`` and the charge a cache would save."""
    valid_lookups = lookups.filter(is_well_formed()).select(
        "query_id",
        "account_id",
        "submitted_at",
        _canonical_lookup_key().alias("meaning"),
    )
    with_previous = scan_in_order(
        valid_lookups,
        ["account_id", "meaning"],
        ["submitted_at", "query_id"],
        {"previous": last_before(F.struct("query_id", "submitted_at"))},
    )
    gap_micros = micros_between(F.col("previous.submitted_at"), F.col("submitted_at"))
    return (
        with_previous.filter(gap_micros <= max_gap_micros)
        .join(query_usage(pages), "query_id", "left")
        .select(
            "query_id",
            "account_id",
            F.col("previous.query_id").alias("previous_query_id"),
            gap_micros.alias("gap_micros"),
            F.zeroifnull("total_charge")
            .cast(TOTAL_AMOUNT_TYPE)
            .alias("avoidable_charge"),
        )
    )
