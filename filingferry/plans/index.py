"""Tables and summaries derived from the filings index."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingferry.jobs.index_tables import CurrentIndex, publish_index
from filingferry.operators import co_filers, estimates, index
from filingferry.operators.lookups import with_urls
from filingferry.operators.mirror import build_source_inventory
from filingferry.plans.lookups import LARGEST_FILER
from filingferry.sources.scratch import materialize, new_scratch_folder
from filingferry.sources.tables import load_table, load_tables, save_table, table_path


def load_filings_and_sizes(
    spark: SparkSession, lake: str
) -> tuple[DataFrame, DataFrame]:
    """Load the filings index and the size of each source document."""
    filings, objects = load_tables(spark, lake, "filings", "filing_objects")
    return filings, build_source_inventory(objects).select(
        "accession_number", "size_bytes"
    )


def index_publish(spark: SparkSession, lake: str) -> DataFrame:
    """Publish the index by filing year and count the published and quarantined rows."""
    filings = spark.read.parquet(table_path(lake, "filings"))
    published, quarantine = publish_index(filings, new_scratch_folder(spark, "index"))
    return (
        published.read()
        .withColumn("verdict", F.lit("published"))
        .unionByName(quarantine.read())
        .groupBy("filing_year", "verdict")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("accession_number").alias("n_accessions"),
        )
    )


def index_upsert(spark: SparkSession, lake: str) -> DataFrame:
    """Run the initial index load up to October 2024, then upsert each subsequent month."""
    current_index = CurrentIndex(spark, new_scratch_folder(spark, "current-index"))
    current_index.catch_up(
        load_table(spark, lake, "filings"), first_load_before=date(2024, 10, 1)
    )
    return current_index.read()


def index_history(spark: SparkSession, lake: str) -> DataFrame:
    """Materialize the versions of each index row with their validity periods (SCD Type 2)."""
    return materialize(
        index.build_version_history(load_table(spark, lake, "filings")), "history"
    )


def accession_master(spark: SparkSession, lake: str) -> DataFrame:
    """Materialize a master table with one row per filing, listing all of its filers."""
    return materialize(
        index.build_accession_master(load_table(spark, lake, "filings")), "master"
    )


def top_filers_by_bytes(spark: SparkSession, lake: str) -> DataFrame:
    """Return the top ten filers per year by total document size."""
    return index.rank_filers_by_bytes(*load_filings_and_sizes(spark, lake))


def co_filer_groups(spark: SparkSession, lake: str) -> DataFrame:
    """Find connected components of co-filers; transfers split by component share no documents."""
    return co_filers.filer_groups(load_table(spark, lake, "filings"))


def related_filer_manifest(spark: SparkSession, lake: str) -> DataFrame:
    """Materialize a manifest of filings for one filer and its co-filers within three hops."""
    related = co_filers.find_related_filings(
        load_table(spark, lake, "filings"), LARGEST_FILER
    )
    return materialize(with_urls(related), "manifest")


def approx_index_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Estimate monthly, yearly and overall filing and filer counts from saved monthly sketches."""
    sketches = materialize(
        estimates.build_monthly_sketches(load_table(spark, lake, "filings")), "sketches"
    )
    grouping_sets = (["filing_year", "filing_month"], ["filing_year"], [])
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            estimates.estimate_counts(sketches, *group_cols)
            for group_cols in grouping_sets
        ),
    )


def approx_size_quantiles(spark: SparkSession, lake: str) -> DataFrame:
    """Estimate document size quantiles per submission type."""
    return estimates.estimate_size_quantiles(*load_filings_and_sizes(spark, lake))


def balanced_batches(spark: SparkSession, lake: str) -> DataFrame:
    """Split a full backfill into 16 batches balanced by bytes and write a manifest for each."""
    filings, sizes = load_filings_and_sizes(spark, lake)
    indexed_sizes = sizes.join(
        filings.select("accession_number").distinct(), "accession_number"
    )
    manifests = with_urls(estimates.balance_batches(indexed_sizes, n_batches=16))
    saved = save_table(
        manifests, new_scratch_folder(spark, "manifests"), partition_by="batch_no"
    )
    return saved.drop("url")
