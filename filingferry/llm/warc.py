"""Write web pages to dictionary-compressed WARC files and read them back."""

import hashlib
import string
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingferry.functions.numbers import MIB
from filingferry.llm import warc_format
from filingferry.llm.arrays import iter_text_slices
from filingferry.llm.frames import SLICE_BYTES, materialize_stage, with_lookup_columns
from filingferry.operators.skew import salted_join
from filingferry.stores import ObjectStore, Provenance, open_store
from filingferry.stores.shared import open_shared_store
from filingferry.tasks import Record, get_task_count

_RECORD_SCHEMA = """
    file string, offset long, length long, record_type string, record_id string, refers_to string,
    page_id long, url string, payload_digest string, payload binary"""

# Only the start of a record benefits from a dictionary, so training samples are truncated.
_SAMPLE_PREFIX_BYTES = 128 * 1024


@dataclass(frozen=True)
class ArchiveSettings:
    """File size, compression and deduplication settings for WARC archives.

    The writer rolls over to a new file at ``file_bytes``. Each file's dictionary is limited to
    ``dictionary_bytes`` and trained on its first ``sample_bytes`` of records. Payloads of at least
    ``revisit_bytes`` are deduplicated.
    """

    file_bytes: int = 64 * MIB
    dictionary_bytes: int = 110 * 1024
    sample_bytes: int = 4 * MIB
    revisit_bytes: int = 1000
    level: int = 3


def write_archives(
    pages: DataFrame,
    destination: str | ObjectStore,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row and return a manifest of the files.

    Among pages with identical payloads, the one with the largest id becomes a ``response`` and the
    rest become ``revisit`` records. Null ids sort lowest and ties go to the largest URL; duplicate
    rows produce identical records. A null ``html`` is written as an empty payload and a null URL
    as ``about:blank``. Empty input produces no files.

    Files are written atomically and named by content hash. A retried task overwrites its files or,
    if its row order changes, leaves orphan files that are not in the manifest.
    """
    store = open_shared_store(pages.sparkSession, destination)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b[row_slice]
            for b in batches
            for row_slice in iter_text_slices(b["payload"], SLICE_BYTES)
        )
        records = (
            _serialize_page(page, date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        partition_id = TaskContext.get().partitionId()
        for file_index, frames in enumerate(_files(records, settings)):
            digest = hashlib.blake2b(digest_size=8)
            for frame in frames:
                digest.update(frame)
            name = f"pages-{partition_id:05d}-{file_index:03d}-{digest.hexdigest()}.warc.zst"
            store.put(name, frames, Provenance.now("application/zstd", None))
            stats = {
                "n_records": [len(frames) - 1],
                "size_bytes": [sum(map(len, frames))],
            }
            yield pa.record_batch({"file": [name], **stats})

    prepared_pages = _with_originals(pages, settings.revisit_bytes)
    files = prepared_pages.mapInArrow(
        write_partition, "file string, n_records long, size_bytes long"
    )
    return materialize_stage(files, "archive-files")


def read_archives(files: DataFrame, source: str | ObjectStore) -> DataFrame:
    """Read the archives named in the ``file`` column, including each record's offset and length.

    Response records carry a ``payload``. Revisit records have none, and ``refers_to`` holds the
    ``record_id`` of the original response. A truncated or corrupt record fails the job.
    """
    store = open_store(source)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            rows, n_bytes = [], 0
            with store.get(name) as download:
                for offset, length, record in warc_format.read_records(download.blocks):
                    if n_bytes >= 4 * MIB:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
                    rows.append(
                        {
                            "file": name,
                            "offset": offset,
                            "length": length,
                            **_record_to_row(record),
                        }
                    )
                    n_bytes += len(record)
            yield pa.RecordBatch.from_pylist(rows, schema)

    file_names = files.select("file").repartition(get_task_count(files.sparkSession))
    return file_names.mapInArrow(read_partition, _RECORD_SCHEMA)


def _with_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add each page's ``payload`` and, for revisits, the ``original`` page that it duplicates."""
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    page = F.struct("page_id", "url")
    join_key = F.struct(
        "page_id", F.xxhash64(F.isnull("url"), "url", "payload").alias("content")
    )
    digests = materialize_stage(
        pages.where(F.length("payload") >= revisit_bytes).select(
            join_key.alias("key"),
            page.alias("page"),
            F.unhex(F.sha2("payload", 256)).alias("digest"),
        ),
        "payload-digests",
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    revisits = (
        salted_join(digests, originals, ["digest"], spread_by=["key"])
        .where(F.col("page") != F.col("original"))
        .select("key", "original")
        .distinct()
    )
    row_bytes = 48 + F.coalesce(F.length("original.url"), F.lit(0))
    return with_lookup_columns(
        pages,
        join_key,
        materialize_stage(revisits, "revisits"),
        row_bytes,
        lambda lookup: {"original": lookup["original"]},
    )


def _files(
    records: Iterable[bytes], settings: ArchiveSettings
) -> Iterator[list[bytes]]:
    """Compress records and yield one list of frames per output file."""
    records = iter(records)
    for first_record in records:
        buffered, n_bytes = [first_record], len(first_record)
        while n_bytes < settings.sample_bytes and (record := next(records, None)):
            buffered.append(record)
            n_bytes += len(record)
        samples = [record[:_SAMPLE_PREFIX_BYTES] for record in buffered]
        dictionary, compressor = warc_format.train_compressor(
            samples, settings.dictionary_bytes, settings.level
        )
        frames, size = [dictionary], len(dictionary)
        for record in chain(buffered, records):
            frames.append(compressor.compress(record))
            size += len(frames[-1])
            if size >= settings.file_bytes and len(frames) > len(buffered):
                break
        yield frames


def _target_uri(page: Record) -> str:
    return quote(page["url"] or b"about:blank", safe=string.punctuation)


def _record_id(page: Record, digest: str, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr((page['page_id'], page['url'], digest, date))).urn}>"


def _serialize_page(page: Record, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.serialize_message(
        "HTTP/1.1 200 OK", http_headers, b"" if original else payload
    )
    return warc_format.serialize_record(fields, block)


def _record_to_row(record: bytes) -> Record:
    fields, block = warc_format.parse_record(record)
    record_type = fields.get("warc-type")
    page_id = fields.get("warc-page-id")
    return {
        "record_type": record_type,
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "page_id": None if page_id is None else int(page_id),
        "url": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": (
            warc_format.split_headers(block)[1] if record_type == "response" else None
        ),
    }
