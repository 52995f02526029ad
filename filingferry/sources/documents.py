"""Sources of filing documents: a server or bucket read by URL, or a table of binary payloads."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, nullcontext
from copy import copy
from dataclasses import dataclass
from http import HTTPStatus
from itertools import pairwise
from math import ceil
from typing import Any, Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.accessions import ARCHIVE_URL, parse_object_name
from filingferry.functions.keys import url_key
from filingferry.functions.numbers import MIB, sum_or_zero
from filingferry.operators.skew import prefilter_by_keys, salted_join
from filingferry.sources.scratch import materialize, materialize_parts
from filingferry.sources.transports import RequestRefusedError, Transport, get_transport
from filingferry.sources.turns import iter_request_batches
from filingferry.stores import Download
from filingferry.stores.base import split_location
from filingferry.tasks import Concurrency, parallelize_split_reads

# The two accepted names for the filing documents bucket.
SOURCE_NAMES = ("filings_sgml_r2", "sec_filings_sgml_r2")

# Maximum number of accessions pushed down as an IN filter. Above this, a range filter is used.
_MAX_PUSHED_KEYS = 1000
# Manifests up to this multiple of the broadcast limit are split into parts. Each part costs a scan.
_MAX_BROADCASTS = 2

Fetch = Callable[[Mapping[str, Any], int], AbstractContextManager[Download]]


@dataclass(frozen=True)
class FetchPlan:
    """A manifest prepared for fetching, split into one or more ``parts`` to process sequentially.

    Tasks call ``fetch(row, request_no)`` with the row's ``url`` and its ``private_columns``,
    which are internal columns added by the source and must be excluded from results.
    """

    parts: Iterable[DataFrame]
    fetch: Fetch
    private_columns: tuple[str, ...] = ()


class DocumentSource(Protocol):
    """Interface for sources of filing documents."""

    base_url: str

    def request(self, manifest: DataFrame, concurrency: Concurrency) -> FetchPlan:
        """Partition a manifest with a ``url`` column across tasks and return its fetch plan."""


def check_source_name(name: str) -> None:
    """Raise ``ValueError`` unless ``name`` is an accepted name for the documents bucket."""
    if name not in SOURCE_NAMES:
        raise ValueError(
            f"Unknown source bucket: {name}; use one of {list(SOURCE_NAMES)}"
        )


class UrlSource:
    """Documents on a web server, in a bucket or in a folder.

    Only URLs are shuffled. The bytes stream from source to destination inside the tasks.
    """

    def __init__(
        self,
        base_url: str,
        transport: Transport | None = None,
        name: str = SOURCE_NAMES[0],
    ):
        check_source_name(name)
        scheme, _, _ = split_location(base_url)
        self.base_url = base_url if scheme else os.path.abspath(base_url)
        self._transport = transport or get_transport(base_url)

    def request(self, manifest: DataFrame, concurrency: Concurrency) -> FetchPlan:
        """Distribute the URLs evenly across tasks."""
        transport = self._transport
        parts = iter_request_batches(manifest, concurrency, "url")
        return FetchPlan(parts, lambda row, request_no: transport.get(row["url"]))


class ArchiveSource:
    """Documents stored in a table ``(accession_number, payload, content_type)``.

    Each URL resolves to the object whose name matches the URL's key.
    """

    max_broadcast_bytes = 16 * MIB
    served_columns = ("payload", "content_type")

    def __init__(
        self,
        objects: DataFrame,
        base_url: str = ARCHIVE_URL,
        name: str = SOURCE_NAMES[0],
    ):
        check_source_name(name)
        self.base_url = base_url
        self._objects = objects

    def request(self, manifest: DataFrame, concurrency: Concurrency) -> FetchPlan:
        """Join the manifest to the payloads in a bounded number of scans, regardless of its size.

        A small manifest is broadcast, whole or in a few accession ranges, and the payloads are
        copied in the tasks that read them. A large manifest is joined in a single shuffle and is
        never collected to the driver.
        """
        parts = self._parts(materialize(_with_object_number(manifest), "manifest"))
        if concurrency.max_workers is not None:
            parts = (part.coalesce(concurrency.max_workers) for part in parts)
        return FetchPlan(parts, self.serve, ("_object",))

    def narrowed(self, manifest: DataFrame) -> Self:
        """Return a copy of this source restricted to the objects referenced by ``manifest``.

        The objects are materialized eagerly, which costs as much as one :meth:`request`.
        """
        deduplicated = _with_object_number(manifest.select("url")).dropDuplicates(
            ["_number"]
        )
        parts = self._parts(materialize(deduplicated, "manifest"))
        columns = F.col("_number").alias("accession_number"), "_object.*"
        matched_parts = (
            _with_object_number(part.filter("_object IS NOT NULL")).select(*columns)
            for part in parts
        )
        source = copy(self)
        source._objects = materialize_parts(matched_parts, "documents")
        return source

    @staticmethod
    def serve(
        row: Mapping[str, Any], request_no: int
    ) -> AbstractContextManager[Download]:
        """Return the object joined to ``row`` as a download. Runs on executors."""
        obj = row["_object"]
        if obj is None or (payload := obj["payload"]) is None:
            raise RequestRefusedError(HTTPStatus.NOT_FOUND)
        return nullcontext(Download([payload], len(payload), obj["content_type"]))

    def _parts(self, manifest: DataFrame) -> Iterator[DataFrame]:
        """Yield manifest parts joined to their objects, choosing the join strategy by size."""
        join_key = F.col("_number")
        accession = F.col("accession_number")
        row_bytes = F.octet_length(F.to_json(F.struct("*")))
        aggregates = (
            sum_or_zero(row_bytes),
            F.count("*"),
            F.min(join_key),
            F.max(join_key),
        )
        size_bytes, n_rows, low, high = manifest.agg(*aggregates).first()
        if size_bytes <= self.max_broadcast_bytes or n_rows == 1:
            if n_rows <= _MAX_PUSHED_KEYS:
                keys = ", ".join(
                    f"{row[0]}L" for row in manifest.select(join_key).collect()
                )
                yield self._with_objects(
                    manifest, F.expr(f"accession_number IN ({keys or 'NULL'})")
                )
            else:
                yield self._with_objects(manifest, accession.between(low, high))
            return
        if size_bytes > _MAX_BROADCASTS * self.max_broadcast_bytes:
            yield self._with_shuffled_objects(manifest, accession.between(low, high))
            return

        n_parts = ceil(1.5 * size_bytes / self.max_broadcast_bytes)
        if low == high:
            for part_no in range(n_parts):
                part = manifest.filter(F.pmod(F.hash("url"), F.lit(n_parts)) == part_no)
                yield self._with_objects(part, accession == low)
            return
        percentiles = [i / n_parts for i in range(1, n_parts)]
        split_points = manifest.agg(F.percentile_approx(join_key, percentiles)).first()[
            0
        ]
        sorted_manifest = materialize(manifest.orderBy(join_key), "manifest")
        for start, stop in pairwise(
            sorted({low - 1, *(min(p, high - 1) for p in split_points), high})
        ):
            yield from self._parts(
                sorted_manifest.filter((join_key > start) & (join_key <= stop))
            )

    def _numbered_objects(self, scan_filter: Column) -> DataFrame:
        return self._objects.filter(scan_filter).select(
            F.col("accession_number").alias("_number"),
            F.struct(*self.served_columns).alias("_object"),
        )

    def _with_shuffled_objects(
        self, manifest: DataFrame, scan_filter: Column
    ) -> DataFrame:
        objects = prefilter_by_keys(
            self._numbered_objects(scan_filter), manifest, "_number"
        )
        return salted_join(
            manifest,
            objects,
            ["_number"],
            "left",
            spread_by=["url"],
            may_broadcast=False,
        ).drop("_number")

    def _with_objects(self, manifest: DataFrame, scan_filter: Column) -> DataFrame:
        objects = self._numbered_objects(scan_filter)
        matched = parallelize_split_reads(objects, "_number").join(
            F.broadcast(manifest), "_number"
        )
        # Safe to broadcast: there is at most one key per manifest row, and no payloads are read.
        matched_keys = objects.join(F.broadcast(manifest), "_number").select("_number")
        unmatched = manifest.join(F.broadcast(matched_keys), "_number", "left_anti")
        return matched.unionByName(unmatched, allowMissingColumns=True).drop("_number")


def _with_object_number(manifest: DataFrame) -> DataFrame:
    """Add ``_number``, the accession number parsed from ``url``, or -1 if it can't be parsed."""
    accession_number = F.ifnull(parse_object_name(url_key(F.col("url"))), F.lit(-1))
    return manifest.withColumn("_number", accession_number)
