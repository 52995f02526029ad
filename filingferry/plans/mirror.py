"""Mirror audits and document integrity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingferry.operators import estimates, mirror, submissions
from filingferry.operators.lookups import with_accession_number, with_urls
from filingferry.sources.scratch import materialize, quarantine_rows
from filingferry.sources.tables import load_table, load_tables
from filingferry.tasks import repartition_small_scan


def _load_inventory(spark: SparkSession, lake: str) -> DataFrame:
    return mirror.build_source_inventory(load_table(spark, lake, "filing_objects"))


def mirror_reconcile(spark: SparkSession, lake: str) -> DataFrame:
    """Reconcile the S3 mirror with the source, flagging missing, stale and orphaned objects."""
    filings, listing = load_tables(spark, lake, "filings", "mirror_listing")
    return mirror.reconcile(filings, _load_inventory(spark, lake), listing).select(
        "object_key",
        "accession_number",
        "status",
        F.col("source.size_bytes").alias("source_bytes"),
        F.col("listed.size_bytes").alias("listed_bytes"),
    )


def mirror_coverage(spark: SparkSession, lake: str) -> DataFrame:
    """Compute each mirror's coverage by filing year and submission type."""
    return mirror.compute_coverage(
        *load_tables(spark, lake, "filings", "mirror_listing")
    )


def mirror_gap_ranges(spark: SparkSession, lake: str) -> DataFrame:
    """Find the date ranges where the S3 mirror has coverage gaps."""
    return mirror.find_gap_ranges(
        *load_tables(spark, lake, "filings", "mirror_listing")
    )


def mirror_provenance_audit(spark: SparkSession, lake: str) -> DataFrame:
    """Report problems in the source URL and transfer date metadata of mirrored objects."""
    listing = load_table(spark, lake, "mirror_listing")
    return mirror.audit_provenance(listing, _load_inventory(spark, lake))


def cross_cloud_diff(spark: SparkSession, lake: str) -> DataFrame:
    """Find objects that differ between the S3 and GCS mirrors."""
    return mirror.compare_providers(load_table(spark, lake, "mirror_listing"))


def mirror_duplicates(spark: SparkSession, lake: str) -> DataFrame:
    """Find duplicate content stored under multiple keys in the same mirror."""
    return mirror.find_duplicates(load_table(spark, lake, "mirror_listing"))


def mirror_audit_sample(spark: SparkSession, lake: str) -> DataFrame:
    """Check a deterministic sample of 200 objects per mirror against the source."""
    return mirror.audit_sample(
        load_table(spark, lake, "mirror_listing"), _load_inventory(spark, lake)
    )


def approx_mirror_membership(spark: SparkSession, lake: str) -> DataFrame:
    """Use only a saved Bloom filter to flag requested filings definitely not in the S3 mirror."""
    listing, requested = load_tables(spark, lake, "mirror_listing", "wanted_accessions")
    mirrored_objects = listing.filter(F.col("provider") == mirror.MAIN_PROVIDER)
    bloom_filter = materialize(estimates.key_filter(mirrored_objects), "key-filter")
    accessions = (
        with_accession_number(requested).select("accession_number").dropna().distinct()
    )
    return estimates.probe_bloom_filter(
        mirror.with_mirror_key(accessions), bloom_filter
    ).drop("object_key")


def object_integrity(spark: SparkSession, lake: str) -> DataFrame:
    """Validate each document's integrity and name, quarantining failures as a refetch manifest."""
    objects = load_table(spark, lake, "filing_objects")
    results = materialize(submissions.check_integrity(objects), "integrity")
    quarantine_rows(
        with_urls(results.filter(F.col("verdict") != "ok")), "documents-to-fetch-again"
    )
    return results


def submission_documents(spark: SparkSession, lake: str) -> DataFrame:
    """Split submissions into documents and materialize them. The text is saved but not returned."""
    objects = repartition_small_scan(
        load_table(spark, lake, "filing_objects"), "accession_number"
    )
    return materialize(submissions.split_documents(objects), "documents").drop("text")
