"""Dataset requests and their download tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingferry.functions.numbers import bytes_to_gib, gib_to_mib
from filingferry.operators.chunks import plan_chunks
from filingferry.operators.tickets import (
    resolve_datasets,
    ticket_facts,
    ticket_filenames,
)
from filingferry.sources.tables import load_table, load_tables


def catalog_resolve(spark: SparkSession, lake: str) -> DataFrame:
    """Resolve each requested dataset to its title and API path, or an error message if unknown."""
    resolved = resolve_datasets(
        *load_tables(spark, lake, "dataset_requests", "dataset_catalog")
    )
    return resolved.select("request_id", "title", "locator", "error_text")


def dataset_locator(spark: SparkSession, lake: str) -> DataFrame:
    """Count requests per dataset API path."""
    resolved = catalog_resolve(spark, lake).dropna(subset="locator")
    return resolved.groupBy("title", "locator").agg(F.count("*").alias("n_requests"))


def dataset_ticket(spark: SparkSession, lake: str) -> DataFrame:
    """Return each ticket's download URL, declared size in several units, and billing fields."""
    tickets = ticket_facts(
        load_table(spark, lake, "dataset_tickets"),
        "error_text",
        "download_url",
        "size_gb",
        "declared_bytes",
        "total_charge",
        "remaining_balance",
    )
    return tickets.select(
        "ticket_id",
        "error_text",
        "download_url",
        "size_gb",
        gib_to_mib(F.col("size_gb")).alias("size_mib"),
        "declared_bytes",
        bytes_to_gib(F.col("declared_bytes")).alias("shown_gib"),
        "total_charge",
        "remaining_balance",
    )


def size_units(spark: SparkSession, lake: str) -> DataFrame:
    """Sum the declared download sizes per account, in bytes and in GiB for display."""
    tickets = ticket_facts(
        load_table(spark, lake, "dataset_tickets"), "account_id", "declared_bytes"
    )
    total_bytes = F.sum("declared_bytes")
    return (
        tickets.dropna()
        .groupBy("account_id")
        .agg(
            total_bytes.alias("declared_bytes"),
            bytes_to_gib(total_bytes).alias("shown_gib"),
        )
    )


def dataset_filename(spark: SparkSession, lake: str) -> DataFrame:
    """Derive the file name for each download URL and check it for path traversal."""
    return ticket_filenames(
        *load_tables(spark, lake, "dataset_tickets", "dataset_requests")
    )


def chunk_plan(spark: SparkSession, lake: str) -> DataFrame:
    """Plan the byte ranges for a chunked transfer of each ticket's dataset."""
    sizes = ticket_facts(
        load_table(spark, lake, "dataset_tickets"), "declared_bytes"
    ).dropna()
    chunks = plan_chunks(sizes, F.col("declared_bytes"))
    return chunks.select(
        "ticket_id", "chunk_no", "byte_offset", "byte_length", "n_chunks"
    )
