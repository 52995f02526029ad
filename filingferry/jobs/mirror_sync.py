"""Incrementally sync a mirror by copying only missing or stale objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingferry.functions.accessions import parse_object_name, accession_year
from filingferry.functions.keys import last_segment
from filingferry.jobs.reports import report_transfer
from filingferry.jobs.transfers import Transfer
from filingferry.operators.mirror import MAIN_PROVIDER, reconcile
from filingferry.sources.scratch import materialize
from filingferry.sources.stored_table import StoredTable
from filingferry.sources.tables import check_schema


def sync_mirror(
    transfer: Transfer,
    filings: DataFrame,
    inventory: DataFrame,
    listing: DataFrame,
    provider: str = MAIN_PROVIDER,
) -> DataFrame:
    """Copy the indexed documents that are missing or stale at the destination.

    ``listing`` is the destination's contents before the first run. The job then maintains its own
    listing in ``<workspace>/listing``, so a rerun copies only failed or changed objects. A failed
    copy leaves the existing object in place, and objects deleted at the source are retained.

    Returns each accession's ``action`` and the size and digest of its object after the sync.
    """
    listing_table = StoredTable(
        filings.sparkSession, f"{transfer.workspace}/listing", "accession_year"
    )
    if not listing_table.exists():
        listing_table.append(_by_year(listing))

    status = F.col("status")
    listed = F.col("listed")
    success = F.col("success")
    reconciled = reconcile(
        filings, inventory, listing_table.read(), provider, transfer.prefix
    )
    reconciled = materialize(
        reconciled.filter(status != "orphan").drop("source"), "comparison"
    )
    needs_copy = listed.isNull() | (status == "stale")
    results = transfer.copy(reconciled.filter(needs_copy))
    report_transfer(results, transfer.errors_path)

    listing_updates = results.filter(success).withColumns(
        {"provider": F.lit(provider), "etag": F.col("md5")}
    )
    listing_table.upsert(_by_year(listing_updates), ["provider", "object_key"])

    action = (
        F.when(success.isNull(), "kept")
        .when(~success, "failed")
        .when(listed.isNull(), "added")
        .otherwise("replaced")
    )
    new_metadata = F.when(success, F.struct("size_bytes", F.col("md5").alias("digest")))
    return (
        results.unionByName(reconciled.filter(~needs_copy), allowMissingColumns=True)
        .withColumns({"action": action, "afterwards": F.coalesce(new_metadata, listed)})
        .select("accession_number", "object_key", "action", "afterwards.*")
    )


def _by_year(listing: DataFrame) -> DataFrame:
    """Add the ``accession_year`` partition column so a run rewrites only the years it copied."""
    year = accession_year(parse_object_name(last_segment(F.col("object_key"))))
    return check_schema(listing, "mirror_listing").withColumn("accession_year", year)
