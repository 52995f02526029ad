"""Google Cloud Storage object store, backed by ``google-cloud-storage``."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from filingferry.stores.base import (
    Download,
    Provenance,
    import_optional_module,
    read_blocks,
)
from filingferry.stores.bucket import BucketStore

_MAX_COMPOSE_SOURCES = 32


class GcsStore(BucketStore):
    """A store for a GCS bucket or prefix. Chunks are staged as objects and composed server-side.

    The only credential option is ``service_file``, a service account JSON file that must be
    readable by every executor. If omitted, Application Default Credentials are used.
    """

    def _new_client(self, service_file: str | None = None) -> Any:
        client_class = import_optional_module("google.cloud.storage", "gcs").Client
        if service_file is None:
            return client_class()
        return client_class.from_service_account_json(service_file)

    def _blob(self, key: str, provenance: Provenance | None = None) -> Any:
        blob = self._client.bucket(self.bucket).blob(self._full_key(key))
        if provenance:
            blob.content_type = provenance.content_type
            blob.metadata = provenance.metadata()
        return blob

    def _existing_blob(self, key: str) -> Any:
        blob = self._client.bucket(self.bucket).get_blob(self._full_key(key))
        if blob is None:
            raise FileNotFoundError(key)
        return blob

    @staticmethod
    def _staging(upload_id: str) -> str:
        return f"_uploads/{upload_id}"

    @contextmanager
    def get(self, key: str, byte_range: range | None = None) -> Iterator[Download]:
        blob = self._existing_blob(key)
        read_ahead = (
            self.buffer_bytes
            if byte_range is None
            else min(len(byte_range), self.buffer_bytes)
        )
        with blob.open("rb", chunk_size=read_ahead, raw_download=True) as stream:
            yield Download(
                read_blocks(stream, byte_range),
                blob.size,
                blob.content_type,
                has_ranges=True,
            )

    def provenance(self, key: str) -> Provenance:
        blob = self._existing_blob(key)
        return Provenance.from_metadata(blob.content_type, blob.metadata or {})

    def _put_whole(self, key: str, data: bytes, provenance: Provenance) -> None:
        self._blob(key, provenance).upload_from_string(
            data, content_type=provenance.content_type
        )

    def put_chunk(
        self, key: str, upload_id: str, chunk_no: int, offset: int, data: bytes
    ) -> None:
        self._blob(f"{self._staging(upload_id)}/{chunk_no}").upload_from_string(data)

    def commit_upload(
        self, key: str, upload_id: str, n_chunks: int, provenance: Provenance
    ) -> None:
        staging_prefix = self._staging(upload_id)
        blobs = [
            self._blob(f"{staging_prefix}/{chunk_no}")
            for chunk_no in range(1, n_chunks + 1)
        ]
        while len(blobs) > _MAX_COMPOSE_SOURCES:
            groups = [
                blobs[i : i + _MAX_COMPOSE_SOURCES]
                for i in range(0, len(blobs), _MAX_COMPOSE_SOURCES)
            ]
            blobs = [self._blob(f"{staging_prefix}/{uuid4().hex}") for _ in groups]
            for blob, group in zip(blobs, groups, strict=True):
                blob.compose(group)
        self._blob(key, provenance).compose(blobs)
        self.abort_upload(key, upload_id)

    def abort_upload(self, key: str, upload_id: str) -> None:
        prefix = self._full_key(self._staging(upload_id)) + "/"
        for blob in self._client.list_blobs(self.bucket, prefix=prefix):
            blob.delete()
