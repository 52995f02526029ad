"""Accession number formats and destination object keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingferry.functions import keys
from filingferry.functions.accessions import accession_form, format_accession
from filingferry.operators.attempts import get_destination_keys
from filingferry.sources.tables import load_table, load_tables


def accession_formats(spark: SparkSession, lake: str) -> DataFrame:
    """Detect the format of each requested accession and convert it to all three formats."""
    accession_text = F.col("accession_text")
    return load_table(spark, lake, "wanted_accessions").select(
        "line_id",
        accession_form(accession_text).alias("detected_form"),
        format_accession(accession_text, "int").alias("as_int"),
        format_accession(accession_text, "no-dash").alias("as_no_dash"),
        format_accession(accession_text, "dash").alias("as_dash"),
    )


def accession_int(spark: SparkSession, lake: str) -> DataFrame:
    """Parse each queued job's accessions as integers, returning null for invalid values."""
    exploded = load_table(spark, lake, "transfer_jobs").select(
        "job_id", F.explode("accessions").alias("accession_text")
    )
    return exploded.withColumn(
        "accession_number", format_accession(F.col("accession_text"), "int")
    )


def _format_indexed_accessions(spark: SparkSession, lake: str, form: str) -> DataFrame:
    accessions = (
        load_table(spark, lake, "filings").select("accession_number").distinct()
    )
    return accessions.withColumn(
        "accession_text", format_accession(F.col("accession_number"), form)
    )


def accession_dash(spark: SparkSession, lake: str) -> DataFrame:
    """Format each indexed accession in the dashed 10-2-6 digit format used in citations."""
    return _format_indexed_accessions(spark, lake, "dash")


def accession_no_dash(spark: SparkSession, lake: str) -> DataFrame:
    """Zero-pad each indexed accession to the 18-digit format used in file names."""
    return _format_indexed_accessions(spark, lake, "no-dash")


def accession_type(spark: SparkSession, lake: str) -> DataFrame:
    """Count the rows of ``wanted_accessions`` by detected format."""
    detected_format = accession_form(F.col("accession_text")).alias("detected_form")
    requested = load_table(spark, lake, "wanted_accessions")
    return requested.groupBy(detected_format).agg(F.count("*").alias("n_lines"))


def object_key(spark: SparkSession, lake: str) -> DataFrame:
    """Extract the key (the last path segment) from each distinct URL in the attempt log."""
    urls = load_table(spark, lake, "transfer_attempts").select("url").distinct()
    return urls.withColumn("url_key", keys.url_key(F.col("url")))


def prefixed_key(spark: SparkSession, lake: str) -> DataFrame:
    """Build the prefixed object key for each dataset request that specifies a file name."""
    key = keys.prefixed_key(F.col("key_prefix"), F.col("file_name")).alias("object_key")
    return (
        load_table(spark, lake, "dataset_requests").select("request_id", key).dropna()
    )


def object_keys(spark: SparkSession, lake: str) -> DataFrame:
    """Build each logged URL's destination key under its job's prefix and flag unsafe keys."""
    return get_destination_keys(
        *load_tables(spark, lake, "transfer_attempts", "transfer_jobs")
    )
