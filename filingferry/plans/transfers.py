"""Export the lake's documents to a new folder and report the metadata read back from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingferry.functions.accessions import build_object_url
from filingferry.operators.copying import CopySettings, write_objects
from filingferry.operators.mirror import with_mirror_key
from filingferry.sources.scratch import new_scratch_folder
from filingferry.sources.tables import load_table
from filingferry.tasks import parallelize_split_reads

# Table reads have no request latency for threads to hide and need no backoff between retries.
FROM_TABLE = CopySettings(threads_per_task=1, first_wait_seconds=0, read_back=True)


def object_sink(spark: SparkSession, lake: str) -> DataFrame:
    """Write each row of the documents table as a separate object with provenance metadata."""
    documents = parallelize_split_reads(
        load_table(spark, lake, "filing_objects"), "accession_number"
    )
    objects = with_mirror_key(documents, "raw///").select(
        "object_key",
        "payload",
        "content_type",
        build_object_url(F.col("accession_number")).alias("source_url"),
    )
    written = write_objects(objects, new_scratch_folder(spark, "bucket"), FROM_TABLE)
    return written.select(
        "object_key", "size_bytes", "sha256", "content_type", "source_url"
    )
