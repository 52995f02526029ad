"""Transfer sizing: approximate distinct counts, quantiles, Bloom filters and batch balancing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.numbers import floor_div, sum_or_zero
from filingferry.operators.index import get_current_accessions
from filingferry.operators.ordered import running_sum, scan_in_order

# A HyperLogLog sketch with 2^14 buckets uses at most 16 KiB and has about 0.8% relative error.
_SKETCH_BITS = 14

# Five keys per 64-bit word, at five bits per key, give a false positive rate of about 0.9%.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 5
_MIN_WORDS = 1024


def build_monthly_sketches(filings: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HLL sketches of filings and filers per filing month."""
    filing_date = F.col("filing_date")
    return (
        filings.filter(filing_date.isNotNull())
        .groupBy(
            F.year(filing_date).alias("filing_year"),
            F.month(filing_date).alias("filing_month"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("accession_number", _SKETCH_BITS).alias("accessions"),
            F.hll_sketch_agg("cik", _SKETCH_BITS).alias("filers"),
        )
    )


def estimate_counts(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Sum row counts and estimate distinct filings and filers without reading the index.

    Accepts any subset of the output of :func:`build_monthly_sketches`.
    """

    def estimate_distinct(name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")

    return sketches.groupBy(*group_cols).agg(
        sum_or_zero("n_rows").alias("n_rows"),
        estimate_distinct("accessions"),
        estimate_distinct("filers"),
    )


def estimate_size_quantiles(
    filings: DataFrame, sizes: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate size percentiles and the maximum size per current submission type.

    The relative rank error is at most ``1 / accuracy``.
    """
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "size_bytes", [p / 100 for p in percentiles], accuracy
    )
    return (
        get_current_accessions(filings)
        .join(sizes, "accession_number")
        .groupBy("submission_type")
        .agg(
            F.count("*").alias("n_objects"),
            *(
                quantiles[i].alias(f"p{percentile}_bytes")
                for i, percentile in enumerate(percentiles)
            ),
            F.max("size_bytes").alias("max_bytes"),
        )
    )


def _bloom_word_index(key: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key), n_words).alias("word_no")


def _bloom_bit_mask(key: Column) -> Column:
    """Build a key's bit mask, taking each bit position from six bits of a second hash."""
    second_hash = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("bigint")
    for i in range(_BITS_PER_KEY):
        bit_index = F.shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    return mask


def key_filter(listing: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of a listing's keys as a DataFrame of 64-bit words.

    Uses about 3 bytes per key. All bits for a key fall in one word, so the filter is built with
    an aggregation and probed with a join, and no task has to hold the entire filter.
    """
    key = F.col("object_key")
    n_words = max(listing.count() // _KEYS_PER_WORD, _MIN_WORDS)
    bloom_filter = listing.groupBy(_bloom_word_index(key, n_words)).agg(
        F.bit_or(_bloom_bit_mask(key)).alias("word")
    )
    return bloom_filter.withColumn("n_words", F.lit(n_words).cast("bigint"))


def probe_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_mirrored``, false only if ``object_key`` is absent from a :func:`key_filter`."""
    key = F.col("object_key")
    size_row = bloom_filter.select("n_words").first()
    mask = _bloom_bit_mask(key)
    return (
        df.withColumn(
            "word_no", _bloom_word_index(key, size_row.n_words if size_row else 1)
        )
        .join(bloom_filter, "word_no", "left")
        .select(
            *df.columns,
            (F.zeroifnull("word").bitwiseAND(mask) == mask).alias("maybe_mirrored"),
        )
    )


def balance_batches(objects: DataFrame, n_batches: int) -> DataFrame:
    """Add a 1-based ``batch_no`` so that batches have roughly equal total ``size_bytes``.

    Objects are ordered by accession number and their cumulative size is split into equal ranges.
    A batch exceeds its target size by less than the size of the object crossing its upper bound.
    """
    size = F.col("size_bytes")
    with_offsets = scan_in_order(
        objects, [], ["accession_number"], {"end": running_sum(size)}
    )
    total_bytes = with_offsets.agg(sum_or_zero(size)).first()[0]
    batch_index = floor_div((F.col("end") - size) * n_batches, max(total_bytes, 1))
    batch_no = F.least(batch_index + 1, F.lit(n_batches)).cast("int")
    return with_offsets.select(*objects.columns, batch_no.alias("batch_no"))
