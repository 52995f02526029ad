"""How a task reads the bytes behind a URL."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import cached_property
from http import HTTPStatus
from typing import Any, Protocol

from filingferry.stores import Download, ObjectStore, open_store
from filingferry.stores.base import BLOCK_BYTES, import_optional_module, split_location

TIMEOUT_SECONDS = 7200


class RequestRefusedError(OSError):
    """The source answered, but not with the object."""

    def __init__(self, status: int, body: str | None = None):
        super().__init__(f"HTTP {status}")
        self.status = int(status)
        self.body = body

    @property
    def is_final(self) -> bool:
        """Whether the same request would only be refused again."""
        passing = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
        return (
            self.status < HTTPStatus.INTERNAL_SERVER_ERROR
            and self.status not in passing
        )


class Transport(Protocol):
    """A picklable reader of URLs. Pass your own to reach a source in another way."""

    def get(
        self, url: str, span: range | None = None
    ) -> AbstractContextManager[Download]:
        """Open a URL or a span of its bytes; raise :class:`Refused` for any other answer."""


class WebTransport:
    """HTTP and HTTPS through ``requests``, with one pool of connections per task."""

    def __init__(
        self,
        headers: Mapping[str, str] | None = None,
        timeout_seconds: float = TIMEOUT_SECONDS,
        connect: Callable[[], Any] | None = None,
    ):
        self._headers = {"Accept-Encoding": "identity", **(headers or {})}
        self._timeout_seconds = timeout_seconds
        self._connect = connect

    @cached_property
    def _session(self) -> Any:
        return (
            self._connect()
            if self._connect
            else import_optional_module("requests", "web").Session()
        )

    @contextmanager
    def get(self, url: str, span: range | None = None) -> Iterator[Download]:
        """Open a URL or a span of its bytes."""
        part = {} if span is None else {"Range": f"bytes={span.start}-{span.stop - 1}"}
        try:
            reply = self._session.get(
                url,
                headers=self._headers | part,
                stream=True,
                timeout=self._timeout_seconds,
            )
        except OSError as error:
            # The message repeats the URL, whose query may hold a key or a token.
            raise OSError(re.sub(r"\?\S+", "", str(error))) from None
        with reply:
            if reply.status_code != (
                HTTPStatus.PARTIAL_CONTENT if part else HTTPStatus.OK
            ):
                raise RequestRefusedError(reply.status_code, reply.text)
            yield Download(
                reply.iter_content(BLOCK_BYTES),
                _object_size(reply.headers),
                reply.headers.get("Content-Type"),
                has_ranges=reply.headers.get("Accept-Ranges") == "bytes",
            )


def _object_size(headers: Mapping[str, str]) -> int | None:
    if headers.get("Content-Encoding", "identity") != "identity":
        return None
    size = headers.get("Content-Range", headers.get("Content-Length", "")).rpartition(
        "/"
    )[2]
    return int(size) if size.isdigit() else None


class StorageTransport:
    """Paths and ``file:``, ``s3:``, ``gs:`` or ``hdfs:`` URLs. An absent object is a 404."""

    def __init__(self, **credentials: Any):
        self._credentials = credentials
        self._stores: dict[str, ObjectStore] = {}

    @contextmanager
    def get(self, url: str, span: range | None = None) -> Iterator[Download]:
        """Open an object or a span of its bytes."""
        scheme, host, path = split_location(url)
        root = f"{scheme or 'file'}://{host}/"
        if root not in self._stores:
            self._stores[root] = open_store(root, **self._credentials)
        with ExitStack() as stack:
            try:
                download = stack.enter_context(
                    self._stores[root].get(path.lstrip("/"), span)
                )
            except (FileNotFoundError, IsADirectoryError, NotADirectoryError) as error:
                raise RequestRefusedError(HTTPStatus.NOT_FOUND) from error
            yield download


def get_transport(url: str) -> Transport:
    """The usual transport for URLs like this one."""
    return (
        WebTransport()
        if url.startswith(("http://", "https://"))
        else StorageTransport()
    )
