"""Multipart copy of files too large for one task: plan byte ranges, copy in parallel, commit."""

from contextlib import suppress
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.numbers import ceil_div
from filingferry.operators.copying import (
    STORED_COLUMNS,
    CopySettings,
    describe_object,
    validate_byte_count,
    store_object,
)
from filingferry.sources.scratch import materialize, materialize_parts
from filingferry.sources.transports import RequestRefusedError, Transport
from filingferry.sources.turns import iter_request_batches
from filingferry.stores import ObjectStore, Provenance
from filingferry.stores.shared import open_shared_store
from filingferry.tasks import Record, error_text, with_computed_columns

_FILE_COLUMNS = {"success": "boolean", "error": "string", **STORED_COLUMNS}
_PROVENANCE_COLUMNS = ("content_type", "source_url", "transfer_date")


def chunk_count(
    size: Column, threshold_bytes: int, chunk_bytes: Column | int
) -> Column:
    """Return the number of chunks for a file: one, unless its size exceeds the threshold."""
    return (
        F.when(size > threshold_bytes, ceil_div(size, chunk_bytes))
        .otherwise(1)
        .cast("int")
    )


def plan_chunks(
    files: DataFrame,
    size: Column,
    threshold_bytes: int = CopySettings.chunk_threshold_bytes,
    chunk_bytes: Column | int = CopySettings.chunk_bytes,
) -> DataFrame:
    """Explode files into chunks with ``chunk_no``, ``byte_offset``, ``byte_length``, ``n_chunks``.

    A file's chunks cover each byte exactly once; only the last chunk may be shorter.
    """
    chunk_no = F.col("chunk_no")
    n_chunks = F.col("n_chunks")
    offset = (chunk_no - 1).cast("bigint") * chunk_bytes
    length = F.when(chunk_no < n_chunks, chunk_bytes).otherwise(size - offset)
    return (
        files.withColumn("n_chunks", chunk_count(size, threshold_bytes, chunk_bytes))
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(1), n_chunks)))
        .withColumns({"byte_offset": offset, "byte_length": length})
    )


def copy_files(
    files: DataFrame,
    transport: Transport,
    destination: str | ObjectStore,
    settings: CopySettings,
) -> DataFrame:
    """Eagerly copy each row's ``link`` to ``object_key`` once, with ``source_url`` as provenance.

    Small files, and files whose source doesn't support range requests, are each streamed by one
    task. Other files are split into chunks that are distributed across the cluster. An upload is
    committed only if all its chunks succeed and is aborted otherwise. The committed object is read
    back once for its size and hashes, since chunk hashes can't be combined. Transient chunk
    failures are retried up to ``retry_errors`` times, taken from the row or else from the settings.

    Returns the input rows with their outcome and ``source_bytes``, the actual size. Rows with a
    null ``link`` are returned as failures.
    """
    store = open_shared_store(files.sparkSession, destination)
    copy_or_start = partial(
        with_computed_columns,
        action=partial(
            settings.map, partial(_copy_or_start_upload, transport, store, settings)
        ),
        inputs=["link", "object_key", "source_url"],
        outputs={"source_bytes": "bigint", "upload_id": "string", **_FILE_COLUMNS},
    )
    batches = iter_request_batches(files, settings, "object_key", "link")
    results = materialize_parts(map(copy_or_start, batches), "files")
    is_chunked = F.col("upload_id").isNotNull()
    uploads = results.filter(is_chunked)
    if uploads.isEmpty():
        return results.drop("upload_id")

    upload_statuses = _copy_chunks(uploads, transport, store, settings)
    finalized = with_computed_columns(
        settings.spread(uploads.join(upload_statuses, "upload_id"), "upload_id"),
        partial(settings.map, partial(_commit_or_abort, store)),
        inputs=["object_key", *upload_statuses.columns, *_PROVENANCE_COLUMNS],
        outputs=_FILE_COLUMNS,
        drop=["n_chunks", "chunk_error"],
    )
    return (
        results.filter(~is_chunked)
        .unionByName(materialize(finalized, "commits"))
        .drop("upload_id")
    )


def _copy_chunks(
    uploads: DataFrame, transport: Transport, store: ObjectStore, settings: CopySettings
) -> DataFrame:
    """Stage all chunks; return each upload's chunk count and its first failed chunk's error."""
    size = F.col("source_bytes")
    chunk_bytes = F.lit(settings.chunk_bytes)
    if store.max_chunks:
        chunk_bytes = F.greatest(chunk_bytes, ceil_div(size, store.max_chunks))
    if "retry_errors" not in uploads.columns:
        uploads = uploads.withColumn("retry_errors", F.lit(settings.retry_errors))
    uploads = uploads.select("upload_id", "object_key", "link", "retry_errors", size)
    chunks = plan_chunks(uploads, size, 0, chunk_bytes)
    stage_chunks = partial(
        with_computed_columns,
        action=partial(settings.map, partial(_copy_chunk, transport, store, settings)),
        inputs=chunks.columns,
        outputs={"error": "string"},
    )
    batches = iter_request_batches(chunks, settings, "upload_id", "chunk_no")
    # Materialize before committing, so executor loss can't restage chunks of a completed upload.
    staged = materialize_parts(map(stage_chunks, batches), "chunks")
    first_error = F.min_by(
        "error", F.when(F.col("error").isNotNull(), F.col("chunk_no"))
    )
    return staged.groupBy("upload_id", "n_chunks").agg(first_error.alias("chunk_error"))


def _copy_or_start_upload(
    transport: Transport, store: ObjectStore, settings: CopySettings, row: Record
) -> Record:
    if row["link"] is None:
        return {"success": False}
    key, size = row["object_key"], None
    try:
        with transport.get(row["link"]) as download:
            size = download.size_bytes
            provenance = Provenance.now(download.content_type, row["source_url"])
            if download.has_ranges and (size or 0) > settings.chunk_threshold_bytes:
                upload_id = store.start_upload(key, provenance)
                return {
                    "source_bytes": size,
                    "upload_id": upload_id,
                    **vars(provenance),
                }
            blocks = validate_byte_count(download.blocks, size)
            metadata = store_object(store, key, blocks, provenance, settings.read_back)
    except Exception as error:
        return {"source_bytes": size, "success": False, "error": error_text(error)}
    return {"source_bytes": size, "success": True, **metadata}


def _copy_chunk(
    transport: Transport, store: ObjectStore, settings: CopySettings, row: Record
) -> Record:
    byte_range = range(row["byte_offset"], row["byte_offset"] + row["byte_length"])
    for attempt_no in count(1):
        settings.wait_before(attempt_no)
        try:
            with transport.get(row["link"], byte_range) as download:
                if download.size_bytes not in (None, row["source_bytes"]):
                    return {"error": "The file changed while it was being copied"}
                data = b"".join(validate_byte_count(download.blocks, len(byte_range)))
            store.put_chunk(
                row["object_key"],
                row["upload_id"],
                row["chunk_no"],
                byte_range.start,
                data,
            )
            return {}
        except Exception as error:
            if (
                attempt_no > row["retry_errors"]
                or isinstance(error, RequestRefusedError)
                and error.is_final
            ):
                return {"error": error_text(error)}


def _is_committed(store: ObjectStore, key: str, provenance: Provenance) -> bool:
    """Check whether an earlier task attempt committed the upload before its executor was lost."""
    with suppress(Exception):
        return store.provenance(key).transfer_date == provenance.transfer_date
    return False


def _commit_or_abort(store: ObjectStore, row: Record) -> Record:
    key = row["object_key"]
    upload_id = row["upload_id"]
    provenance = Provenance(*(row[name] for name in _PROVENANCE_COLUMNS))
    try:
        if row["chunk_error"] is not None:
            raise OSError(row["chunk_error"])
        if not _is_committed(store, key, provenance):
            store.commit_upload(key, upload_id, row["n_chunks"], provenance)
        return {"success": True, **describe_object(store, key)}
    except Exception as error:
        store.abort_upload(key, upload_id)
        return {"success": False, "error": error_text(error)}
