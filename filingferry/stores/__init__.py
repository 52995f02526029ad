"""Object stores that write to exact keys in a shared folder, S3, GCS or HDFS.

Spark's built-in writers generate their own file names and can't attach metadata, so tasks write
through these lightweight clients. Stores are picklable and connect lazily, once per task.
"""

from typing import Any

from filingferry.stores.arrow import ArrowStore
from filingferry.stores.base import Download, ObjectStore, Provenance, split_location
from filingferry.stores.gcs import GcsStore
from filingferry.stores.s3 import S3Store

__all__ = [
    "ArrowStore",
    "Download",
    "GcsStore",
    "ObjectStore",
    "Provenance",
    "S3Store",
]
