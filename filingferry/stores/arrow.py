"""Object store for HDFS or any other ``pyarrow.fs`` file system with atomic renames."""

import json
import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from uuid import uuid4

from pyarrow.fs import FileSystem

from filingferry.stores.base import (
    Download,
    ObjectStore,
    Provenance,
    validate_key,
    read_blocks,
)
from filingferry.stores.folder import PROVENANCE_FOLDER


class ArrowStore(ObjectStore):
    """A store rooted at a folder URI, with provenance in JSON sidecars under ``_provenance/``.

    These file systems allow only one writer per file, so committing an upload rereads the staged
    chunks to concatenate them.
    """

    def __init__(self, uri: str):
        self._files, self._root = FileSystem.from_uri(uri)

    @contextmanager
    def get(self, key: str, byte_range: range | None = None) -> Iterator[Download]:
        with self._files.open_input_file(self._path(key)) as file:
            content_type = self.provenance(key).content_type
            yield Download(
                read_blocks(file, byte_range),
                file.size(),
                content_type,
                has_ranges=True,
            )

    def provenance(self, key: str) -> Provenance:
        with suppress(FileNotFoundError):
            return Provenance(
                **json.loads(b"".join(self._read(f"{PROVENANCE_FOLDER}/{key}")))
            )
        return Provenance()

    def put(self, key: str, blocks: Iterable[bytes], provenance: Provenance) -> None:
        self._publish(key, blocks)
        self._publish(
            f"{PROVENANCE_FOLDER}/{key}", [json.dumps(vars(provenance)).encode()]
        )

    def put_chunk(
        self, key: str, upload_id: str, chunk_no: int, offset: int, data: bytes
    ) -> None:
        self._publish(f".{upload_id}.chunks/{chunk_no}", [data])

    def commit_upload(
        self, key: str, upload_id: str, n_chunks: int, provenance: Provenance
    ) -> None:
        chunk_keys = (
            f".{upload_id}.chunks/{chunk_no}" for chunk_no in range(1, n_chunks + 1)
        )
        self.put(
            key,
            (block for chunk_key in chunk_keys for block in self._read(chunk_key)),
            provenance,
        )
        self.abort_upload(key, upload_id)

    def abort_upload(self, key: str, upload_id: str) -> None:
        with suppress(FileNotFoundError):
            self._files.delete_dir(self._path(f".{upload_id}.chunks"))

    def _path(self, key: str) -> str:
        return posixpath.join(self._root, validate_key(key))

    def _read(self, key: str) -> Iterator[bytes]:
        with self._files.open_input_file(self._path(key)) as file:
            yield from read_blocks(file)

    def _publish(self, key: str, blocks: Iterable[bytes]) -> None:
        path = self._path(key)
        temp_path = self._path(f".{uuid4().hex}.part")
        self._files.create_dir(posixpath.dirname(path))
        try:
            with self._files.open_output_stream(temp_path, compression=None) as file:
                file.writelines(blocks)
            self._files.move(temp_path, path)
        except BaseException:
            with suppress(FileNotFoundError):
                self._files.delete_file(temp_path)
            raise
