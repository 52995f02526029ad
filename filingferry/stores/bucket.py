"""Base class for cloud object stores."""

from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain
from typing import Any

from filingferry.functions.numbers import MIB
from filingferry.stores.base import ObjectStore, Provenance, validate_key

_CHUNKS_PER_SIZE = 250


class BucketStore(ObjectStore):
    """A store under a bucket prefix. ``connect`` is a client factory overriding ``credentials``."""

    buffer_bytes = 32 * MIB

    def __init__(
        self,
        bucket: str,
        root: str = "",
        connect: Callable[[], Any] | None = None,
        **credentials: Any,
    ):
        self.bucket = bucket
        self.root = root.strip("/")
        self._connect = connect
        self._credentials = credentials

    def __getstate__(self) -> dict[str, Any]:
        return {name: value for name, value in vars(self).items() if name != "_client"}

    @cached_property
    def _client(self) -> Any:
        return (
            self._connect() if self._connect else self._new_client(**self._credentials)
        )

    @abstractmethod
    def _new_client(self, **credentials: Any) -> Any:
        """Create a client using the provider's SDK."""

    @abstractmethod
    def _put_whole(self, key: str, data: bytes, provenance: Provenance) -> None:
        """Store an object with a single request."""

    def _full_key(self, key: str) -> str:
        return f"{self.root}/{validate_key(key)}".removeprefix("/")

    def _buffers(self, blocks: Iterable[bytes]) -> Iterator[bytes]:
        """Yield chunks of gradually increasing size, so a maximum-size object fits in 10,000."""
        buffer, n_chunks = bytearray(), 0
        for block in blocks:
            buffer += block
            if len(buffer) >= self.buffer_bytes * (1 + n_chunks // _CHUNKS_PER_SIZE):
                yield bytes(buffer)
                buffer, n_chunks = bytearray(), n_chunks + 1
        if buffer:
            yield bytes(buffer)

    def put(self, key: str, blocks: Iterable[bytes], provenance: Provenance) -> None:
        """Store an object in one request, or as a chunked upload if it fills the buffer."""
        chunks = self._buffers(blocks)
        first_chunk = next(chunks, b"")
        if len(first_chunk) < self.buffer_bytes:
            self._put_whole(key, first_chunk, provenance)
            return
        upload_id = self.start_upload(key, provenance)
        try:
            n_chunks = offset = 0
            for n_chunks, data in enumerate(chain([first_chunk], chunks), start=1):
                self.put_chunk(key, upload_id, n_chunks, offset, data)
                offset += len(data)
            self.commit_upload(key, upload_id, n_chunks, provenance)
        except BaseException:
            self.abort_upload(key, upload_id)
            raise
