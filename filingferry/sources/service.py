"""The hosted service that answers lookups and hands out download links for datasets."""

from collections.abc import Mapping
from functools import partial
from typing import Protocol
from urllib.parse import quote, urlencode

from pyspark.sql import DataFrame

from filingferry.sources.scratch import materialize
from filingferry.sources.transports import RequestRefusedError, Transport, WebTransport
from filingferry.tasks import Concurrency, Record, with_computed_columns


class PagedService(Protocol):
    """A picklable source of JSON pages."""

    def page(self, table: str, params: Mapping[str, str]) -> str:
        """Inside a task: the body of the reply to one page request."""


class DatasetService(Protocol):
    """A source of download tickets, and the transport that follows their links."""

    transport: Transport

    def ask(
        self, requests: DataFrame, ask_no: int, concurrency: Concurrency
    ) -> DataFrame:
        """Add the ``body`` of the reply to each row's ``locator``, which is asked for the nth time.

        The rows must give the same replies whenever they are read. They may also have a ``link``
        column, which the transport then follows in place of a ticket's ``download_url``.
        """


class WebService:
    """A service with tables at ``<base_url>/<table>`` and tickets under ``<base_url>/dataset``."""

    def __init__(
        self,
        base_url: str,
        api_key: str | None = None,
        transport: Transport | None = None,
    ):
        self.transport = transport or WebTransport()
        self._base_url = base_url.rstrip("/")
        self._key_params = {"api_key": api_key} if api_key else {}

    def page(self, table: str, params: Mapping[str, str]) -> str:
        """Request one page of a table."""
        return self._call(quote(table), params)

    def ask(
        self, requests: DataFrame, ask_no: int, concurrency: Concurrency
    ) -> DataFrame:
        """Request a ticket for each row. The replies are saved at once, as each is charged."""
        replies = with_computed_columns(
            concurrency.spread(requests, "request_id"),
            partial(concurrency.map, self._ticket),
            inputs=["locator"],
            outputs={"body": "string"},
        )
        return materialize(replies, "tickets")

    def _ticket(self, request: Record) -> Record:
        try:
            return {"body": self._call(request["locator"], {})}
        except OSError:
            return {"body": None}

    def _call(self, path: str, params: Mapping[str, str]) -> str:
        query = urlencode({**params, **self._key_params})
        try:
            with self.transport.get(
                f"{self._base_url}/{path}?{query}".rstrip("?")
            ) as download:
                return b"".join(download.blocks).decode(errors="replace")
        except RequestRefusedError as refusal:
            # The service explains a refusal in the usual envelope.
            if refusal.body is None:
                raise
            return refusal.body
