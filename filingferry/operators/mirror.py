"""Audit a mirror (the customer's copy of the documents) using only its object listing.

``inventory`` is the source listing, built by :func:`build_source_inventory` from a table of binary
payloads. Payloads are hashed at scan time and are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingferry.functions.accessions import build_object_name
from filingferry.functions.dates import parse_timestamp
from filingferry.functions.keys import (
    extract_etag_md5,
    last_segment,
    prefixed_key,
    url_key,
)
from filingferry.operators.index import get_current_accessions
from filingferry.operators.skew import top_per_group

PROVIDERS = ("s3", "gcs")
MAIN_PROVIDER = "s3"
MAIN_PREFIX = "filings/"


def build_source_inventory(objects: DataFrame) -> DataFrame:
    """Return ``(accession_number, size_bytes, digest, modified_at)`` for each source document."""
    return objects.select(
        "accession_number",
        F.octet_length("payload").cast("bigint").alias("size_bytes"),
        F.md5("payload").alias("digest"),
        "modified_at",
    )


def with_mirror_key(df: DataFrame, prefix: str = MAIN_PREFIX) -> DataFrame:
    """Add an ``object_key`` column with each document's expected key in the mirror."""
    object_name = build_object_name(F.col("accession_number"))
    return df.withColumn("object_key", prefixed_key(prefix, object_name))


def _listed_content() -> Column:
    return F.struct("size_bytes", extract_etag_md5(F.col("etag")).alias("digest"))


def _source_content(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        "accession_number", F.struct("size_bytes", "digest").alias("source")
    )


def _with_object_name(source: DataFrame) -> DataFrame:
    return source.withColumn("name", build_object_name(F.col("accession_number")))


def _content_differs(left: Column, right: Column) -> Column:
    """Return whether the sizes or digests differ, or null if the comparison is inconclusive."""
    return (left["size_bytes"] != right["size_bytes"]) | (
        left["digest"] != right["digest"]
    )


def reconcile(
    filings: DataFrame,
    inventory: DataFrame,
    listing: DataFrame,
    provider: str = MAIN_PROVIDER,
    prefix: str = MAIN_PREFIX,
) -> DataFrame:
    """Reconcile the index with the mirror, returning a ``status`` for each key under ``prefix``.

    ``source`` and ``listed`` hold the size and digest on each side, and are null where absent.
    """
    indexed = filings.select("accession_number").distinct()
    expected = indexed.join(_source_content(inventory), "accession_number", "left")
    mirrored = (
        listing.filter(F.col("provider") == provider)
        .filter(F.col("object_key").startswith(prefixed_key(prefix, F.lit(""))))
        .select("object_key", _listed_content().alias("listed"))
    )
    source, listed = F.col("source"), F.col("listed")
    status = (
        F.when(F.col("accession_number").isNull(), "orphan")
        .when(source.isNull(), "unavailable")
        .when(listed.isNull(), "missing")
        .when(_content_differs(listed, source), "stale")
        .when(listed["digest"].isNull(), "unverified")
        .otherwise("ok")
    )
    expected_with_key = with_mirror_key(expected, prefix)
    return expected_with_key.join(mirrored, "object_key", "full").withColumn(
        "status", status
    )


def _get_provider_presence(
    filings: DataFrame, listing: DataFrame, prefix: str
) -> DataFrame:
    """Return each accession's current record with a document presence flag per provider."""
    presence_flags = (
        listing.filter(F.col("object_key").startswith(prefixed_key(prefix, F.lit(""))))
        .groupBy("object_key")
        .agg(*(F.bool_or(F.col("provider") == name).alias(name) for name in PROVIDERS))
    )
    accessions = with_mirror_key(get_current_accessions(filings), prefix)
    return accessions.join(presence_flags, "object_key", "left").fillna(
        False, list(PROVIDERS)
    )


def compute_coverage(
    filings: DataFrame, listing: DataFrame, prefix: str = MAIN_PREFIX
) -> DataFrame:
    """Compute the fraction of filings each provider stores, by filing year and submission type."""
    return (
        _get_provider_presence(filings, listing, prefix)
        .groupBy(F.year("filing_date").alias("filing_year"), "submission_type")
        .agg(
            F.count("*").alias("n_accessions"),
            *(F.count_if(name).alias(f"n_{name}") for name in PROVIDERS),
            F.count_if(~F.greatest(*PROVIDERS)).alias("n_nowhere"),
            *(
                (F.count_if(name) / F.count("*")).alias(f"{name}_share")
                for name in PROVIDERS
            ),
        )
    )


def find_gap_ranges(
    filings: DataFrame,
    listing: DataFrame,
    provider: str = MAIN_PROVIDER,
    prefix: str = MAIN_PREFIX,
) -> DataFrame:
    """Find date ranges with daily mirror coverage below 50%, ignoring days without filings."""
    is_mirrored = F.col(provider)
    is_gap = F.col("is_gap")
    daily_coverage = (
        _get_provider_presence(filings, listing, prefix)
        .dropna(subset="filing_date")
        .groupBy("filing_date")
        .agg(
            F.count_if(~is_mirrored).alias("n_missing"),
            (F.count_if(is_mirrored) * 2 < F.count("*")).alias("is_gap"),
        )
    )
    # An unpartitioned window is safe here because there is at most one row per calendar day.
    gap_group_id = F.count_if(~is_gap).over(Window.orderBy("filing_date"))
    return (
        daily_coverage.withColumn("run", gap_group_id)
        .filter(is_gap)
        .groupBy("run")
        .agg(
            F.min("filing_date").alias("start_date"),
            F.max("filing_date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.sum("n_missing").alias("n_missing"),
        )
        .drop("run")
    )


def audit_provenance(listing: DataFrame, inventory: DataFrame) -> DataFrame:
    """Validate each mirrored object's source URL and transfer date, returning one row per problem."""
    url, transfer_date = (
        F.coalesce(name, F.lit("")) for name in ("source_url", "transfer_date")
    )
    copied_at = parse_timestamp(transfer_date)
    problems = F.array(
        F.when(url == "", "no_url").when(url_key(url) != F.col("name"), "wrong_url"),
        F.when(url.contains("?"), "url_has_query"),
        F.when(transfer_date == "", "no_date")
        .when(copied_at.isNull(), "bad_date")
        .when(F.col("modified_at") > copied_at, "source_changed"),
    )
    return (
        listing.withColumn("name", last_segment(F.col("object_key")))
        .join(
            _with_object_name(inventory).select("name", "modified_at"), "name", "left"
        )
        .select("provider", "object_key", F.explode(problems).alias("problem"))
        .dropna(subset="problem")
    )


def compare_providers(listing: DataFrame) -> DataFrame:
    """Return the keys that differ between the S3 and GCS mirrors, with the type of mismatch."""
    s3_listing, gcs_listing = (
        listing.filter(F.col("provider") == name).select(
            "object_key", _listed_content().alias(name)
        )
        for name in PROVIDERS
    )
    s3, gcs = map(F.col, PROVIDERS)
    difference = (
        F.when(gcs.isNull(), "only_s3")
        .when(s3.isNull(), "only_gcs")
        .when(s3["size_bytes"] != gcs["size_bytes"], "size")
        .when(s3["digest"] != gcs["digest"], "digest")
    )
    return (
        s3_listing.join(gcs_listing, "object_key", "full")
        .select(
            "object_key",
            difference.alias("difference"),
            s3["size_bytes"].alias("s3_bytes"),
            gcs["size_bytes"].alias("gcs_bytes"),
        )
        .dropna(subset="difference")
    )


def find_duplicates(listing: DataFrame, prefix: str = MAIN_PREFIX) -> DataFrame:
    """Find duplicate content within each provider, with the key to keep and the wasted bytes."""
    key = F.col("object_key")
    size = F.col("size_bytes")
    n_copies = F.col("n_copies")
    return (
        listing.withColumn("digest", extract_etag_md5(F.col("etag")))
        .filter(F.col("digest").isNotNull() & (size > 0))
        .groupBy("provider", "digest", size)
        .agg(
            F.count("*").alias("n_copies"),
            F.coalesce(F.min(F.when(key.startswith(prefix), key)), F.min(key)).alias(
                "keep_key"
            ),
        )
        .filter(n_copies > 1)
        .withColumn("wasted_bytes", size * (n_copies - 1))
    )


def audit_sample(
    listing: DataFrame,
    inventory: DataFrame,
    per_provider: int = 200,
    seed: str = "audit:",
) -> DataFrame:
    """Check a reproducible random sample of each provider's objects against the source."""
    key = F.col("object_key")
    sample_hash = F.sha2(F.concat(F.lit(seed), key), 256)
    candidates = listing.select("provider", key, "size_bytes", "etag")
    sample = top_per_group(
        candidates, ["provider"], [sample_hash, key], per_provider, "draw_no"
    )
    sample = sample.withColumn("name", last_segment(key))
    # Broadcast the fixed-size sample so that only the sampled documents are hashed.
    matched = _with_object_name(inventory).join(
        F.broadcast(sample.select("name")), "name", "left_semi"
    )
    source = F.col("source")
    status = (
        F.when(source.isNull(), "no_source")
        .when(_content_differs(_listed_content(), source), "stale")
        .otherwise("ok")
    )
    joined = sample.join(_with_object_name(_source_content(matched)), "name", "left")
    return joined.select("provider", key, "draw_no", status.alias("verdict"))
