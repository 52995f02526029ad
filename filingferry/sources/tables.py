"""Schemas, readers and writers for the tables in a filings data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "filings": """
        accession_number bigint, cik bigint, submission_type string, filing_date date,
        contains_xbrl int, indexed_at timestamp""",
    "filing_objects": """
        accession_number bigint, payload binary, content_type string, modified_at timestamp,
        fail_first int""",
    "wanted_accessions": "line_id bigint, accession_text string",
    "mirror_listing": """
        object_key string, provider string, size_bytes bigint, etag string, content_type string,
        source_url string, transfer_date string""",
    "transfer_jobs": """
        job_id bigint, submitted_at timestamp, source_bucket string, provider string,
        key_prefix string, force_daily boolean, retry_errors int, max_workers int, cik bigint,
        submission_types array<string>, date_kind string, filing_dates array<string>,
        accessions array<string>""",
    "transfer_attempts": """
        attempt_id bigint, job_id bigint, batch_date date, url string, attempt_no int,
        started_at timestamp, finished_at timestamp, success boolean, http_status int,
        size_bytes bigint, error_text string""",
    "lookup_requests": """
        query_id bigint, account_id bigint, submitted_at timestamp, page_size int,
        filters array<struct<field_name: string, kind: string, vals: array<string>>>""",
    "api_pages": """
        reply_id bigint, query_id bigint, account_id bigint, page_no int, requested_at timestamp,
        received_at timestamp, body string""",
    "dataset_catalog": "dataset string, title string",
    "dataset_files": """
        file_id bigint, dataset string, published_at timestamp, content_type string,
        payload binary""",
    "dataset_requests": """
        request_id bigint, submitted_at timestamp, dataset string, file_name string,
        key_prefix string, retry_errors int""",
    "dataset_tickets": """
        ticket_id bigint, request_id bigint, account_id bigint, received_at timestamp, body string,
        file_id bigint, link_status int, breaks_at bigint""",
}


def table_path(lake_path: str, name: str) -> str:
    """Return a table's path in the lake, which holds one Parquet file or folder per table."""
    return f"{str(lake_path).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, lake_path: str, name: str) -> DataFrame:
    """Read a table from the lake using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(lake_path, name))


def load_tables(spark: SparkSession, lake_path: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the lake."""
    return [load_table(spark, lake_path, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``folder`` using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the named table's columns from ``df``; raise on missing columns or type mismatches."""
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'absent')}"
        for field in expected_schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if errors:
        raise ValueError(f"Not a {name} table: {'; '.join(errors)}")
    return df.select(*expected_schema.names)


def save_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path, partitionBy=partition_by)
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.select(*df.columns) if partition_by else saved_df
