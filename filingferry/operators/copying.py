"""Fetch, write and copy whole objects, one per DataFrame row."""

import hashlib
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from http import HTTPStatus
from tempfile import SpooledTemporaryFile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingferry.functions.keys import strip_url_credentials
from filingferry.functions.numbers import MIB
from filingferry.sources.documents import DocumentSource, Fetch
from filingferry.sources.scratch import materialize, materialize_parts
from filingferry.sources.transports import RequestRefusedError
from filingferry.stores import Download, ObjectStore, Provenance
from filingferry.stores.base import DEFAULT_CONTENT_TYPE, read_blocks
from filingferry.stores.shared import open_shared_store
from filingferry.tasks import Concurrency, Record, error_text, with_computed_columns

STORED_COLUMNS = {
    "size_bytes": "bigint",
    "sha256": "string",
    "md5": "string",
    "content_type": "string",
    "source_url": "string",
    "transfer_date": "string",
}
_RESPONSE_COLUMNS = {"http_status": "int", "error": "string"}
_FETCH_COLUMNS = {**_RESPONSE_COLUMNS, "payload": "binary", "content_type": "string"}
COPY_COLUMNS = {
    "success": "boolean",
    "attempts": "int",
    **_RESPONSE_COLUMNS,
    **STORED_COLUMNS,
}

# Fetched documents are held in memory until their batch is returned to Spark.
_FETCHES_PER_BATCH = 64
# Documents with multiple destinations are buffered in memory up to this size, then spill to disk.
_SPOOL_BYTES = 16 * MIB

# Executor-side callback that processes a row's download once the source has responded.
DownloadHandler = Callable[[Record, Download], Record]


@dataclass(frozen=True)
class CopySettings(Concurrency):
    """Retry, chunking and read-back settings for copy operations.

    Failures are retried up to ``retry_errors`` times, with exponential backoff starting at
    ``first_wait_seconds``. Dataset files over ``chunk_threshold_bytes`` are transferred in chunks
    of ``chunk_bytes``. With ``read_back``, result metadata comes from re-reading each object at
    the destination rather than from the bytes sent.
    """

    retry_errors: int = 3
    first_wait_seconds: float = 1.0
    chunk_threshold_bytes: int = 100 * MIB
    chunk_bytes: int = 8 * MIB
    read_back: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if (
            min(self.retry_errors, self.first_wait_seconds, self.chunk_threshold_bytes)
            < 0
        ):
            raise ValueError("Retries, waits and the chunk threshold can't be negative")
        if self.chunk_bytes < 1:
            raise ValueError("chunk_bytes must be at least 1")

    def wait_before(self, attempt_no: int) -> None:
        """Sleep for the given attempt's backoff delay. The first attempt has no delay."""
        if attempt_no > 1 and self.first_wait_seconds:
            time.sleep(self.first_wait_seconds * 2 ** (attempt_no - 2))


class _ChecksumAccumulator:
    """Incrementally compute the size and checksums of a byte stream."""

    def __init__(self) -> None:
        self._size = 0
        self._sha256 = hashlib.sha256()
        self._md5 = hashlib.md5(usedforsecurity=False)

    def add(self, block: bytes) -> bytes:
        self._size += len(block)
        self._sha256.update(block)
        self._md5.update(block)
        return block

    def record(self) -> Record:
        return {
            "size_bytes": self._size,
            "sha256": self._sha256.hexdigest(),
            "md5": self._md5.hexdigest(),
        }


def _compute_checksums(blocks: Iterable[bytes]) -> Record:
    checksums = _ChecksumAccumulator()
    for block in blocks:
        checksums.add(block)
    return checksums.record()


def describe_object(store: ObjectStore, key: str) -> Record:
    """Read an object and return its ``STORED_COLUMNS``. Runs on an executor."""
    with store.get(key) as download:
        return _compute_checksums(download.blocks) | vars(
            download.provenance or store.provenance(key)
        )


def store_object(
    store: ObjectStore,
    key: str,
    blocks: Iterable[bytes],
    provenance: Provenance,
    read_back: bool,
) -> Record:
    """Write an object and return its ``STORED_COLUMNS``. Runs on an executor."""
    if read_back:
        store.put(key, blocks, provenance)
        return describe_object(store, key)
    checksums = _ChecksumAccumulator()
    store.put(key, map(checksums.add, blocks), provenance)
    return checksums.record() | vars(provenance)


def validate_byte_count(
    blocks: Iterable[bytes], expected: int | None
) -> Iterator[bytes]:
    """Yield all blocks, then raise if their total size differs from ``expected``, when given."""
    received = 0
    for block in blocks:
        received += len(block)
        yield block
    if expected not in (None, received):
        raise OSError(f"Received {received} of {expected} bytes")


def _attempt_download(
    fetch: Fetch, use: DownloadHandler, attempt_no: int, row: Record
) -> Record:
    attempts = row.get("attempts", 0) + attempt_no
    status = None
    try:
        with fetch(row, attempts) as download:
            status = HTTPStatus.OK.value
            blocks = validate_byte_count(download.blocks, download.size_bytes)
            result = {"success": True, **use(row, replace(download, blocks=blocks))}
    except Exception as error:
        status = error.status if isinstance(error, RequestRefusedError) else status
        result = {"success": False, "error": error_text(error)}
    return {"attempts": attempts, "http_status": status, **result}


def _download_batch_with_retries(
    fetch: Fetch, use: DownloadHandler, settings: CopySettings, rows: list[Record]
) -> list[Record]:
    """Download a batch, retrying failed rows together so they share each backoff delay."""
    results: dict[int, Record] = {}
    pending = range(len(rows))
    for attempt_no in range(1, settings.retry_errors + 2):
        settings.wait_before(attempt_no)
        attempt_results = settings.map(
            partial(_attempt_download, fetch, use, attempt_no),
            [rows[i] for i in pending],
        )
        results.update(zip(pending, attempt_results, strict=True))
        pending = [i for i in pending if not results[i]["success"]]
        if not pending:
            break
    return list(results.values())


def _process_manifest(
    manifest: DataFrame,
    source: DocumentSource,
    settings: CopySettings,
    use: DownloadHandler,
    inputs: Sequence[str],
    outputs: Mapping[str, str],
    **options: int,
) -> DataFrame:
    """Eagerly fetch each row's ``url`` with retries and materialize the rows with ``outputs``."""
    manifest = manifest.withColumn("_origin", strip_url_credentials(F.col("url")))
    requests = source.request(manifest, settings)
    private_cols = ["_origin", *requests.private_columns]
    inputs = ["url", *inputs, *private_cols, *({"attempts"} & set(manifest.columns))]
    download_batch = partial(
        _download_batch_with_retries, requests.fetch, use, settings
    )
    return materialize_parts(
        (
            with_computed_columns(
                part, download_batch, inputs, outputs, private_cols, **options
            )
            for part in requests.parts
        ),
        "documents",
    )


def copy_objects(
    manifest: DataFrame,
    source: DocumentSource,
    destination: str | ObjectStore,
    settings: CopySettings,
) -> DataFrame:
    """Eagerly copy each row's ``url`` to its ``object_key`` and return the rows with results.

    A failed row records its last error without affecting other rows. If the manifest has an
    ``attempts`` column from an earlier pass, the count continues from it. Keys are deterministic
    and writes are atomic, so retrying a task after executor loss is idempotent.
    """
    store = open_shared_store(manifest.sparkSession, destination)

    def store_download(row: Record, download: Download) -> Record:
        provenance = Provenance.now(download.content_type, row["_origin"])
        return store_object(
            store, row["object_key"], download.blocks, provenance, settings.read_back
        )

    return _process_manifest(
        manifest, source, settings, store_download, ["object_key"], COPY_COLUMNS
    )


def compute_object_checksums(
    manifest: DataFrame, source: DocumentSource, settings: CopySettings
) -> DataFrame:
    """Like :func:`copy_objects`, but only compute each document's size and checksums."""

    def checksum_download(row: Record, download: Download) -> Record:
        return _compute_checksums(download.blocks)

    return _process_manifest(
        manifest, source, settings, checksum_download, [], COPY_COLUMNS
    )


def copy_to_destinations(
    manifest: DataFrame,
    source: DocumentSource,
    destinations: Mapping[str, str | ObjectStore],
    settings: CopySettings,
) -> DataFrame:
    """Fetch each row's ``url`` once and write it to all its ``targets`` (provider, object key).

    Returns one row per target, with its fields and result. Only the fetch is retried, and a
    failed write doesn't affect other targets. Targets must be unique across rows. Targets in
    directories on the same file system are hard links to a single file.
    """
    stores = {
        name: open_shared_store(manifest.sparkSession, location)
        for name, location in destinations.items()
    }

    def copy_to_targets(row: Record, download: Download) -> Record:
        provenance = Provenance.now(download.content_type, row["_origin"])
        results = []
        with SpooledTemporaryFile(_SPOOL_BYTES) as spool:
            for block in download.blocks:
                spool.write(block)
            link_source = None
            for target in row["targets"]:
                spool.seek(0)
                try:
                    store, key = stores[target["provider"]], target["object_key"]
                    blocks, read_back = read_blocks(spool), settings.read_back
                    if link_source and store.link(key, *link_source):
                        result = (
                            describe_object(store, key)
                            if read_back
                            else _compute_checksums(blocks)
                        )
                    else:
                        result = store_object(store, key, blocks, provenance, read_back)
                        link_source = store, key
                except Exception as error:
                    result = {"fault": error_text(error)}
                results.append(result)
        return {"copies": results}

    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in STORED_COLUMNS.items()
    )
    copies_schema = f"array<struct<fault: string, {fields}>>"
    outputs = {"attempts": "int", **_RESPONSE_COLUMNS, "copies": copies_schema}
    error = F.coalesce("error", "fault")
    return (
        _process_manifest(
            manifest, source, settings, copy_to_targets, ["targets"], outputs
        )
        .select("*", F.posexplode("targets").alias("_place", "_target"))
        .withColumn("_copy", F.get("copies", "_place"))
        .select("*", "_target.*", "_copy.*")
        .withColumns({"error": error, "success": error.isNull()})
        .drop("targets", "copies", "fault", "_place", "_target", "_copy")
    )


def fetch_objects(
    manifest: DataFrame, source: DocumentSource, concurrency: Concurrency
) -> DataFrame:
    """Eagerly fetch each ``url`` into a binary column, without retries.

    Adds ``http_status``, ``error``, ``payload`` and ``content_type``.
    """

    def read_payload(row: Record, download: Download) -> Record:
        content_type = (
            DEFAULT_CONTENT_TYPE
            if download.content_type is None
            else download.content_type
        )
        return {"payload": b"".join(download.blocks), "content_type": content_type}

    no_retry_settings = CopySettings(
        concurrency.max_workers, concurrency.threads_per_task, retry_errors=0
    )
    return _process_manifest(
        manifest,
        source,
        no_retry_settings,
        read_payload,
        [],
        _FETCH_COLUMNS,
        rows_per_call=_FETCHES_PER_BATCH,
    )


def _write_object(store: ObjectStore, read_back: bool, row: Record) -> Record:
    provenance = Provenance.now(row["content_type"], row["source_url"])
    return store_object(
        store, row["object_key"], [row["payload"]], provenance, read_back
    )


def write_objects(
    objects: DataFrame, destination: str | ObjectStore, settings: CopySettings
) -> DataFrame:
    """Eagerly write each ``(object_key, payload, content_type, source_url)`` row as an object.

    Existing objects are overwritten, and any failure fails the job. Returns the rows with the
    stored objects' metadata and without payloads. Rows are written directly from their
    partitions, with no shuffle.
    """
    store = open_shared_store(objects.sparkSession, destination)
    if settings.max_workers is not None:
        objects = objects.coalesce(settings.max_workers)
    written = with_computed_columns(
        objects,
        partial(settings.map, partial(_write_object, store, settings.read_back)),
        inputs=["object_key", "payload", "content_type", "source_url"],
        outputs=STORED_COLUMNS,
        drop=["payload"],
    )
    # These rows are mostly hex digests, which Snappy doesn't compress but zstd shrinks by half.
    return materialize(written, "objects", compression="zstd")
