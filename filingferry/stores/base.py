"""The object store interface and shared helpers."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import UTC, datetime
from importlib import import_module
from types import ModuleType
from typing import BinaryIO
from uuid import uuid4

from filingferry.functions.keys import MAX_SEGMENT_BYTES
from filingferry.functions.numbers import MIB

DEFAULT_CONTENT_TYPE = "application/octet-stream"
BLOCK_BYTES = MIB


@dataclass(frozen=True)
class Provenance:
    """Metadata stored with each object: content type, source URL and transfer date."""

    content_type: str | None = None
    source_url: str | None = None
    transfer_date: str | None = None

    @classmethod
    def now(cls, content_type: str | None, source_url: str | None) -> "Provenance":
        """Create provenance with the current UTC time as the transfer date."""
        return cls(
            DEFAULT_CONTENT_TYPE if content_type is None else content_type,
            source_url,
            datetime.now(UTC).isoformat(timespec="microseconds"),
        )

    @classmethod
    def from_metadata(
        cls, content_type: str | None, metadata: Mapping[str, str]
    ) -> "Provenance":
        """Create provenance from cloud object metadata. The inverse of :meth:`metadata`."""
        return cls(
            content_type, metadata.get("source-url"), metadata.get("transfer-date")
        )

    def metadata(self) -> dict[str, str]:
        """Return the custom metadata to set on a cloud object."""
        entries = {"source-url": self.source_url, "transfer-date": self.transfer_date}
        return {name: value for name, value in entries.items() if value is not None}


@dataclass(frozen=True)
class Download:
    """An open download. ``size_bytes`` and ``provenance`` describe the whole object, if known."""

    blocks: Iterable[bytes]
    size_bytes: int | None = None
    content_type: str | None = None
    has_ranges: bool = False
    provenance: Provenance | None = None


class ObjectStore(ABC):
    """Stores objects under exact keys. Writes are atomic and overwrite any existing object."""

    max_chunks: int | None = None

    @abstractmethod
    def get(
        self, key: str, byte_range: range | None = None
    ) -> AbstractContextManager[Download]:
        """Open an object or a byte range of it. A missing key raises ``FileNotFoundError``."""

    @abstractmethod
    def provenance(self, key: str) -> Provenance:
        """Return the provenance stored with an object."""

    @abstractmethod
    def put(self, key: str, blocks: Iterable[bytes], provenance: Provenance) -> None:
        """Store an object. If ``blocks`` raises, the key is left unchanged."""

    def link(self, key: str, source_store: "ObjectStore", source_key: str) -> bool:
        """Link ``key`` to an object in ``source_store``. Return whether the link was created."""
        return False

    def start_upload(self, key: str, provenance: Provenance) -> str:
        """Start a chunked upload and return its ID. Multiple tasks may send chunks in any order."""
        validate_key(key)
        return uuid4().hex

    @abstractmethod
    def put_chunk(
        self, key: str, upload_id: str, chunk_no: int, offset: int, data: bytes
    ) -> None:
        """Stage one chunk, numbered from 1. This operation is idempotent."""

    @abstractmethod
    def commit_upload(
        self, key: str, upload_id: str, n_chunks: int, provenance: Provenance
    ) -> None:
        """Publish the staged chunks as one object."""

    @abstractmethod
    def abort_upload(self, key: str, upload_id: str) -> None:
        """Discard the chunks that were staged for this upload."""


def validate_key(key: str) -> str:
    """Return ``key``, or raise if it is invalid or could allow path traversal."""
    segments = key.encode().split(b"/")
    if "\0" in key or any(
        s in (b"", b".", b"..") or len(s) > MAX_SEGMENT_BYTES for s in segments
    ):
        raise ValueError(f"Unsafe key: {key!r}")
    return key


def split_location(location: str) -> tuple[str, str, str]:
    """Split a storage location into scheme, host and path. Unlike a web URL, its path is literal."""
    match = re.fullmatch(
        r"(?:([a-z][a-z0-9]+):(?://([^/]*))?)?(.*)", location, re.DOTALL
    )
    return match.groups("")


def read_blocks(stream: BinaryIO, byte_range: range | None = None) -> Iterator[bytes]:
    """Yield blocks of up to ``BLOCK_BYTES``. Reading a byte range requires a seekable stream."""
    if byte_range is None:
        yield from iter(lambda: stream.read(BLOCK_BYTES), b"")
        return
    stream.seek(byte_range.start)
    remaining_bytes = len(byte_range)
    while remaining_bytes and (block := stream.read(min(remaining_bytes, BLOCK_BYTES))):
        remaining_bytes -= len(block)
        yield block


def import_optional_module(name: str, extra: str) -> ModuleType:
    """Import an optional dependency, or raise an error naming the extra to install."""
    try:
        return import_module(name)
    except ImportError as error:
        raise ImportError(
            f"{name} is missing; install filingferry[{extra}] on all nodes"
        ) from error
