"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.numbers import MIB
from filingferry.llm.arrays import iter_text_slices
from filingferry.operators.skew import broadcast_if_small
from filingferry.session import settings
from filingferry.sources.scratch import materialize

# Bytes of text processed at a time. Intermediate arrays use a few dozen times as much memory.
SLICE_BYTES = MIB

# Size of a row key in a broadcast table, including overhead.
KEY_BYTES = 96

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def row_key() -> Column:
    """Build a compact key that distinguishes documents sharing an id. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").alias("id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("content"),
    )


def materialize_stage(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to shared scratch storage and clean up its shuffle files."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame,
    value: Column,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Evaluate ``value`` once per row and add or replace the columns derived from it."""
    name = unique_column_name(df, "_value")
    return (
        df.withColumn(name, value)
        .withColumns(dict(build_columns(F.col(name))))
        .drop(name)
    )


def with_lookup_columns(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    value_bytes: Column | int,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup`` on ``key`` and add or replace columns derived from the matching row.

    ``build_columns`` receives that row as a struct, or null if there is no match. ``lookup`` must
    be materialized, with one row per ``key``; ``value_bytes`` is its row size excluding the key.
    It is broadcast if its measured size is small enough, to avoid shuffling the texts.
    """
    key_col = unique_column_name(df, "_key")
    match_col = unique_column_name(df, "_facts")
    packed = broadcast_if_small(lookup, KEY_BYTES + value_bytes).select(
        F.struct("*").alias(match_col)
    )
    joined = df.withColumn(key_col, key).join(
        packed, F.col(key_col) == F.col(match_col)["key"], "left"
    )
    return joined.withColumns(dict(build_columns(F.col(match_col)))).drop(
        key_col, match_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark re-evaluates expressions referenced inside a lambda for each array element, which would
    make processing time quadratic in the text length.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited slices of a text column."""

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]) for row_slice in iter_text_slices(texts, slice_bytes)
        ]
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Marked nondeterministic so the optimizer doesn't duplicate the call in a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()
