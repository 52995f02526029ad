"""Build predicates from keyword filters, choosing the operator by each value's Python type.

A list or set becomes ``IN``, a tuple is an inclusive range (``None`` leaves that side unbounded),
and ``None`` disables the filter. Anything else tests equality, even ``0``, ``''`` and ``False``.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from filingferry.functions.accessions import parse_accession_value
from filingferry.functions.fields import FILING_FIELDS

LIST_TYPES = (list, set, frozenset)

# Keyword arguments that configure the call and are not filters.
CALL_OPTIONS = ("page_size", "quiet")

_COLUMN_OF_FIELD = {field.name: field.column for field in FILING_FIELDS}


def get_active_filters(filters: Mapping[str, Any]) -> dict[str, Any]:
    """The keywords that select rows. A range without exactly two ends is an error."""
    active = {
        k: v for k, v in filters.items() if v is not None and k not in CALL_OPTIONS
    }
    for name, value in active.items():
        if isinstance(value, tuple) and len(value) != 2:
            raise ValueError(
                f"The range for {name} needs exactly two ends, not {len(value)}"
            )
    return active


def normalize_accession_filter(accessions: Any) -> Any:
    """Convert the accession numbers in a scalar, list or range filter to integers."""
    if isinstance(accessions, LIST_TYPES):
        return [parse_accession_value(item) for item in accessions]
    if isinstance(accessions, tuple):
        return tuple(normalize_accession_filter(bound) for bound in accessions)
    return None if accessions is None else parse_accession_value(accessions)


def _typed_literal(value: Any, data_type: DataType) -> Column:
    """Build a literal compatible with the column's type to allow predicate pushdown."""
    is_number = isinstance(value, (int, float, Decimal)) and not isinstance(value, bool)
    if is_number and isinstance(data_type, NumericType):
        return F.lit(value)
    return F.lit(value).cast(data_type)


def matches(column: Column, data_type: DataType, value: Any) -> Column:
    """Build the predicate for a single filter. Null column values never match."""
    if isinstance(value, LIST_TYPES):
        return column.isin([_typed_literal(item, data_type) for item in value])
    if not isinstance(value, tuple):
        return column == _typed_literal(value, data_type)
    lower_bound, upper_bound = value
    condition = column.isNotNull()
    if lower_bound is not None:
        condition &= column >= _typed_literal(lower_bound, data_type)
    if upper_bound is not None:
        condition &= column <= _typed_literal(upper_bound, data_type)
    return condition


def _resolve_column(filter_name: str, schema: StructType) -> str:
    name = (
        filter_name
        if filter_name in schema.names
        else _COLUMN_OF_FIELD.get(filter_name)
    )
    if name not in schema.names:
        raise ValueError(f"Unknown column: {filter_name}; the table has {schema.names}")
    return name


def build_filter_condition(schema: StructType, filters: Mapping[str, Any]) -> Column:
    """Combine filters with AND. Keys are column names or the service's index field names."""
    conditions = []
    for filter_name, value in get_active_filters(filters).items():
        name = _resolve_column(filter_name, schema)
        if name == "accession_number" and isinstance(
            schema[name].dataType, NumericType
        ):
            value = normalize_accession_filter(value)
        conditions.append(matches(F.col(f"`{name}`"), schema[name].dataType, value))
    return reduce(and_, conditions, F.lit(True))
