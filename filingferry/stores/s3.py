"""S3 object store, backed by ``boto3``."""

from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from string import punctuation
from typing import Any
from urllib.parse import quote

from filingferry.stores.base import (
    Download,
    Provenance,
    import_optional_module,
    read_blocks,
)
from filingferry.stores.bucket import BucketStore


class S3Store(BucketStore):
    """A store for an S3 bucket or prefix. Chunks are the parts of a multipart upload.

    Credentials are passed to the ``boto3`` client: ``aws_access_key_id``,
    ``aws_secret_access_key``, ``region_name``, ``endpoint_url`` and so on.
    """

    max_chunks = 10_000

    def _new_client(self, **credentials: Any) -> Any:
        return (
            import_optional_module("boto3", "s3").Session().client("s3", **credentials)
        )

    def _address(self, key: str) -> dict[str, str]:
        return {"Bucket": self.bucket, "Key": self._full_key(key)}

    @staticmethod
    def _headers(provenance: Provenance) -> dict[str, Any]:
        """Build the upload headers, percent-encoding metadata values because S3 requires ASCII."""
        metadata = {
            k: quote(v, safe=punctuation) for k, v in provenance.metadata().items()
        }
        return {"ContentType": provenance.content_type, "Metadata": metadata}

    @contextmanager
    def get(self, key: str, byte_range: range | None = None) -> Iterator[Download]:
        range_header = (
            {}
            if byte_range is None
            else {"Range": f"bytes={byte_range.start}-{byte_range.stop - 1}"}
        )
        try:
            response = self._client.get_object(**self._address(key), **range_header)
        except self._client.exceptions.NoSuchKey as error:
            raise FileNotFoundError(key) from error
        size = (
            int(response["ContentRange"].rpartition("/")[2])
            if range_header
            else response["ContentLength"]
        )
        with closing(response["Body"]) as body:
            yield Download(
                read_blocks(body), size, response.get("ContentType"), has_ranges=True
            )

    def provenance(self, key: str) -> Provenance:
        head = self._client.head_object(**self._address(key))
        return Provenance.from_metadata(
            head.get("ContentType"), head.get("Metadata", {})
        )

    def _put_whole(self, key: str, data: bytes, provenance: Provenance) -> None:
        self._client.put_object(
            **self._address(key), Body=data, **self._headers(provenance)
        )

    def start_upload(self, key: str, provenance: Provenance) -> str:
        upload_args = self._address(key) | self._headers(provenance)
        return self._client.create_multipart_upload(**upload_args)["UploadId"]

    def put_chunk(
        self, key: str, upload_id: str, chunk_no: int, offset: int, data: bytes
    ) -> None:
        upload_args = self._address(key) | {"UploadId": upload_id}
        self._client.upload_part(**upload_args, PartNumber=chunk_no, Body=data)

    def commit_upload(
        self, key: str, upload_id: str, n_chunks: int, provenance: Provenance
    ) -> None:
        upload_args = self._address(key) | {"UploadId": upload_id}
        pages = self._client.get_paginator("list_parts").paginate(**upload_args)
        parts = [
            {"PartNumber": part["PartNumber"], "ETag": part["ETag"]}
            for page in pages
            for part in page.get("Parts", ())
        ]
        if len(parts) != n_chunks:
            raise OSError(
                f"Only {len(parts)} of {n_chunks} chunks of {key} have arrived"
            )
        self._client.complete_multipart_upload(
            **upload_args, MultipartUpload={"Parts": parts}
        )

    def abort_upload(self, key: str, upload_id: str) -> None:
        with suppress(self._client.exceptions.NoSuchUpload):
            self._client.abort_multipart_upload(
                **self._address(key), UploadId=upload_id
            )
