"""Operations on the co-filer graph, in which filers are connected by shared filings.

Pairwise links between a filing's filers are never generated, as one filing may have very many.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingferry.operators.components import find_connected_components
from filingferry.operators.index import INDEX_KEY
from filingferry.operators.skew import find_hot_keys, salted_join
from filingferry.sources.scratch import materialize


def filer_groups(filings: DataFrame) -> DataFrame:
    """Return each filer's connected component, keyed by minimum CIK, with filer and filing counts."""
    pairs = materialize(filings.select(INDEX_KEY).distinct(), "filer-pairs")
    min_ciks = pairs.groupBy("accession_number").agg(
        F.min("cik").alias("parent"), F.count("*").alias("n")
    )
    links = (
        salted_join(
            pairs, min_ciks.filter("n > 1"), ["accession_number"], spread_by=["cik"]
        )
        .filter(F.col("cik") != F.col("parent"))
        .select(F.col("cik").alias("child"), "parent")
    )
    roots = find_connected_components(links).select(
        F.col("child").alias("cik"), "parent"
    )

    # Count each filing once, under its minimum CIK, since all its filers are in the same component.
    filing_counts = min_ciks.select(
        F.col("parent").alias("cik"), F.lit(1).alias("n_led")
    )
    members = materialize(
        filing_counts.union(pairs.select("cik", F.lit(0)))
        .groupBy("cik")
        .agg(F.sum("n_led").alias("n_led"))
        .join(roots, "cik", "left")
        .select("cik", F.coalesce("parent", "cik").alias("group_id"), "n_led"),
        "filer-groups",
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("n_filers"), F.sum("n_led").alias("n_accessions")
    )
    joined = salted_join(members, group_sizes, ["group_id"], spread_by=["cik"])
    return joined.select("cik", "group_id", "n_filers", "n_accessions")


def find_related_filings(
    filings: DataFrame, cik: int, max_distance: int = 3
) -> DataFrame:
    """Find filings of all filers within ``max_distance`` hops of ``cik`` by breadth-first search.

    Each filing gets its nearest filer's ``distance`` and CIK (``via_cik``), with ties broken by
    lowest CIK.
    """
    pairs = filings.select(INDEX_KEY)
    visited = (
        pairs.filter(F.col("cik") == cik)
        .select("cik", F.lit(0).alias("distance"))
        .distinct()
    )
    frontier = visited = materialize(visited, "filers")
    hot_ciks = materialize(find_hot_keys(pairs, ["cik"]), "busy-filers")

    def join_on_cik(filers: DataFrame, how: str) -> DataFrame:
        return salted_join(
            pairs, filers, ["cik"], how, spread_by=INDEX_KEY, hot=hot_ciks
        )

    for distance in range(1, max_distance + 1):
        # Materialize both key sets first, so Spark broadcasts one only if its actual size is small.
        accessions = (
            join_on_cik(frontier, "left_semi").select("accession_number").distinct()
        )
        co_filers = pairs.join(
            materialize(accessions, "filings"), "accession_number", "left_semi"
        )
        unvisited = co_filers.select("cik").distinct().join(visited, "cik", "left_anti")
        frontier = materialize(
            unvisited.withColumn("distance", F.lit(distance)), "filers"
        )
        visited = visited.union(frontier)
    nearest = F.min(F.struct("distance", F.col("cik").alias("via_cik"))).alias(
        "nearest"
    )
    return (
        join_on_cik(visited, "inner")
        .groupBy("accession_number")
        .agg(nearest)
        .select("accession_number", "nearest.*")
    )
