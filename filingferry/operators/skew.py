"""Join and ranking helpers that preserve parallelism on skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingferry.functions.numbers import MIB, ceil_div

# Session config for the maximum rows per key that a task handles before the key is salted.
ROWS_PER_SLICE_SETTING = "spark.filingferry.rowsPerSlice"
# Session config for the maximum measured table size to broadcast, in bytes.
BROADCAST_BYTES_SETTING = "spark.filingferry.broadcastBytes"

_ROWS_PER_SLICE = 50_000
_BROADCAST_BYTES = 32 * MIB
_MAX_HOT_KEYS = 10_000
_MAX_SLICES = 4096
_RANKING_SLICES = 256
_BITMAP_BITS = 1 << 24


def get_max_rows_per_slice(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(_ROWS_PER_SLICE)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum table size to broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES)))


def broadcast_if_small(table: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Measure a materialized table and, if small enough, add a broadcast hint to avoid a shuffle."""
    size_bytes = table.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return (
        F.broadcast(table)
        if size_bytes <= get_broadcast_threshold(table.sparkSession)
        else table
    )


def hint_shuffle_join(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast.

    Spark otherwise decides based on compressed sizes, and a few megabytes of repetitive keys can
    expand to hundreds of megabytes on the driver.
    """
    return table.hint("merge")


def prefilter_by_keys(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` by the keys in ``lookup`` without shuffling ``rows``, allowing false positives.

    Only a bitmap of the key hashes is broadcast, as in a Bloom filter. Its size is bounded, so the
    false positive rate rises as ``lookup`` grows to millions of keys.
    """
    bit_index = F.pmod(F.xxhash64(key), F.lit(_BITMAP_BITS)).cast("int")
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Find the keys that need salting, with their number of salt buckets in ``_slices``.

    The result is limited to the hottest keys so it can be broadcast. Any key beyond the limit has
    less than 0.01% of the rows and is left unsalted. For pre-aggregated input, ``weight`` is the
    number of rows that each row represents.
    """
    n_buckets = ceil_div(
        F.sum(F.lit(weight)), get_max_rows_per_slice(rows.sparkSession)
    )
    return (
        rows.groupBy(*keys)
        .agg(F.least(n_buckets, F.lit(_MAX_SLICES)).alias("_slices"))
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"), *keys)
        .limit(_MAX_HOT_KEYS)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` to reduce skew.

    Adaptive query execution can't split a skewed join if one side was just grouped by the join key,
    which happens whenever rows are joined to their own group's aggregates. Hot keys are salted with
    a hash of ``spread_by``, and only their ``lookup`` rows are replicated.
    Pass a precomputed :func:`find_hot_keys` result as ``hot`` to avoid an extra scan of ``rows``.
    If ``may_broadcast`` is false, :func:`hint_shuffle_join` is applied regardless of size estimates.
    """
    hot = F.broadcast(find_hot_keys(rows, keys) if hot is None else hot)
    n_buckets = F.coalesce("_slices", F.lit(1))
    salted = rows.join(hot, list(keys), "left").select(
        *rows.columns, F.pmod(F.xxhash64(*spread_by), n_buckets).alias("_slice")
    )
    replicated = lookup.join(hot, list(keys), "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("_slice")
    )
    if not may_broadcast:
        replicated = hint_shuffle_join(replicated)
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their 1-based rank in ``rank_col``.

    Each task emits only its local top rows, which are then ranked within salt buckets. This bounds
    the number of rows in a group's final ranking task regardless of the group's size.
    """

    def take_top_n(candidates: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    salted = rows.withColumn("_slice", F.spark_partition_id() % _RANKING_SLICES)
    return take_top_n(
        take_top_n(salted, *group, "_slice").drop(rank_col, "_slice"), *group
    )
