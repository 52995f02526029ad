"""Pagination: encode filters as request parameters and fetch pages while ``hasMore`` is true.

The service returns no total count and charges per page, so pages are never fetched speculatively.
A query with more than one page is split into *slices*: disjoint partitions of one filter that are
paginated independently.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import batched, count, pairwise
from math import ceil
from typing import Any
from urllib.parse import urlencode

from filingferry.functions.accessions import parse_accession_value
from filingferry.functions.fields import INTEGER_KINDS, Field
from filingferry.functions.filters import LIST_TYPES, get_active_filters
from filingferry.sources.service import PagedService

DEFAULT_PAGE_SIZE = 25_000

# Valid value range for each field kind. Dates are represented as ordinals.
_DOMAINS = {
    "accession": range(2**63),
    "bigint": range(-(2**63), 2**63),
    "int": range(-(2**31), 2**31),
    "date": range(1, date.max.toordinal() + 1),
}

Filters = Mapping[str, Any]
Params = Mapping[str, str]


@dataclass(frozen=True)
class Paging:
    """Pagination settings for a query.

    A single-page query costs one request. A larger one is reissued as up to ``n_slices`` slices,
    which refetches the first page's records and adds a partial page per slice; with ``n_slices=1``
    a single task continues from the second page. ``key`` names a field present in every record,
    so even an unfiltered query can be sliced. Lists of IDs or dates that would exceed
    ``max_request_bytes`` are always sliced. ``max_workers`` limits concurrent requests.
    """

    page_size: int = DEFAULT_PAGE_SIZE
    n_slices: int = 16
    key: str | None = "accessionNumber"
    max_request_bytes: int = 8000
    max_workers: int | None = None

    def __post_init__(self) -> None:
        if min(self.page_size, self.n_slices) < 1:
            raise ValueError("page_size and n_slices must be at least 1")


@dataclass(frozen=True)
class Page:
    """A single response. ``is_last`` marks the final page to request for its lookup."""

    page_no: int
    requested_at: datetime
    received_at: datetime
    body: str | None
    is_last: bool


@dataclass(frozen=True)
class QueryStart:
    """A query's ``first`` page, whether to include it in the result, and the remaining lookups."""

    first: Page | None
    keeps_first: bool
    lookups: list[Params]


def encode_filters(filters: Filters) -> dict[str, str]:
    """Encode keyword filters as request parameters: ``k=v``, ``k=a,b`` or ``k_START``/``k_END``."""
    params = {}
    for name, value in get_active_filters(filters).items():
        if isinstance(value, tuple):
            bounds = zip(("START", "END"), value, strict=True)
            params |= {
                f"{name}_{suffix}": str(bound)
                for suffix, bound in bounds
                if bound is not None
            }
        else:
            params[name] = ",".join(map(str, _as_list(value)))
    return params


def _as_list(value: Any) -> list[Any]:
    return (
        [v for v in value if v is not None]
        if isinstance(value, LIST_TYPES)
        else [value]
    )


def get_residual_filters(filters: Filters) -> dict[str, Any]:
    """Return the filters that can't be pushed down: values with commas, ranges with no bounds."""
    return {
        name: value
        for name, value in get_active_filters(filters).items()
        if (value == (None, None) if isinstance(value, tuple) else _has_comma(value))
    }


def _has_comma(value: Any) -> bool:
    return any("," in str(item) for item in _as_list(value))


def start_query(
    service: PagedService,
    table: str,
    filters: Filters,
    fields: Sequence[Field],
    paging: Paging,
) -> QueryStart:
    """Fetch at most the first page of a query and plan the remaining lookups."""
    residual_filters = get_residual_filters(filters)
    filters = {
        k: v
        for k, v in get_active_filters(filters).items()
        if k not in residual_filters
    }
    kinds = {field.name: field.kind for field in fields if field.kind in _DOMAINS}

    def build_params(part: Filters, page_no: int = 1) -> Params:
        return encode_filters(part) | {
            "page": str(page_no),
            "pageSize": str(paging.page_size),
        }

    def split_to_fit(part: Filters) -> list[Filters]:
        if len(urlencode(build_params(part, 10**9))) <= paging.max_request_bytes:
            return [part]
        list_fields = [name for name in kinds if isinstance(part.get(name), LIST_TYPES)]
        name = max(list_fields, key=lambda name: len(part[name]), default=None)
        halves = [
            part | {name: half} for half in _split_list(_as_list(part.get(name)), 2)
        ]
        return (
            [chunk for half in halves for chunk in split_to_fit(half)]
            if halves[1:]
            else [part]
        )

    if not all(map(_as_list, filters.values())):
        return QueryStart(None, False, [])
    if len(parts := split_to_fit(filters)) > 1:
        return QueryStart(None, False, [build_params(part) for part in parts])
    first_page = next(iter_pages(service, table, build_params(filters)))
    if first_page.is_last:
        return QueryStart(first_page, True, [])
    if (
        len(
            parts := slice_filters(
                filters, kinds, _extract_records(json.loads(first_page.body)), paging
            )
        )
        > 1
    ):
        return QueryStart(first_page, False, [build_params(part) for part in parts])
    return QueryStart(first_page, True, [build_params(filters, 2)])


def slice_filters(
    filters: Filters,
    kinds: Mapping[str, str],
    sample_records: Sequence[Any],
    paging: Paging,
) -> list[Filters]:
    """Split ``filters`` into disjoint slices that together cover the full result.

    Only the date and integer fields in ``kinds`` are split, so no value can fall between two
    slices. Among their filters and the paging key, the one yielding the most slices is used.
    Split points for open-ended ranges are estimated from ``sample_records``.
    """
    candidates = [[filters]]
    for name in sorted(kinds, key=lambda name: name not in filters):
        value, parts = (
            filters.get(name, (None, None) if name == paging.key else None),
            [],
        )
        if isinstance(value, LIST_TYPES):
            parts = _split_list(_as_list(value), paging.n_slices)
        elif isinstance(value, tuple):
            samples = (record[name] for record in sample_records)
            parts = _split_range(value, kinds[name], samples, paging.n_slices)
        candidates.append([{**filters, name: part} for part in parts])
    return max(candidates, key=len)


def _split_list(values: list[Any], n_parts: int) -> list[list[Any]]:
    """Split a list, keeping possibly equal values like 7 and '007' together to avoid duplicates."""
    variants_by_key: dict[str, list[Any]] = {}
    for value in dict.fromkeys(values):
        variants_by_key.setdefault(
            str(value).replace("-", "").strip().lstrip("0"), []
        ).append(value)
    groups = batched(
        variants_by_key.values(), max(ceil(len(variants_by_key) / n_parts), 1)
    )
    return [[value for variants in group for value in variants] for group in groups]


def _split_range(
    bounds: tuple, kind: str, samples: Iterator[Any], n_parts: int
) -> list[tuple]:
    def to_int(value: Any) -> int:
        if kind in INTEGER_KINDS:
            return (
                parse_accession_value(value) if kind == "accession" else int(str(value))
            )
        return datetime.strptime(str(value), "%Y-%m-%d").toordinal()

    try:
        low, high = (None if bound is None else to_int(bound) for bound in bounds)
        if None in (low, high):
            split_points = _estimate_split_points(
                [to_int(value) for value in samples], n_parts
            )
        else:
            split_points = [
                low + (high + 1 - low) * i // n_parts for i in range(1, n_parts)
            ]
    except (LookupError, TypeError, ValueError):
        return [bounds]
    low = _DOMAINS[kind][0] if low is None else low
    high = _DOMAINS[kind][-1] if high is None else high
    split_points = sorted({p for p in split_points if low < p <= high})
    from_int = date.fromordinal if kind == "date" else int
    starts = [bounds[0], *map(from_int, split_points)]
    stops = [*(from_int(p - 1) for p in split_points), bounds[1]]
    return list(zip(starts, stops, strict=True))


def _estimate_split_points(values: list[int], n_parts: int) -> list[int]:
    """Return quantiles of a page's values or, if they are sorted, extrapolate in growing steps."""
    if len({prev < curr for prev, curr in pairwise(values) if prev != curr}) > 1:
        return [sorted(values)[len(values) * i // n_parts] for i in range(1, n_parts)]
    return [values[-1] + (values[-1] - values[0]) * i**3 for i in range(1, n_parts)]


def iter_pages(service: PagedService, table: str, params: Params) -> Iterator[Page]:
    """Fetch pages in order, starting at ``params["page"]``, until the service reports no more."""
    for page_no in count(int(params["page"])):
        requested_at = datetime.now(UTC)
        body = service.page(table, {**params, "page": str(page_no)})
        page = Page(
            page_no, requested_at, datetime.now(UTC), body, not _has_more_pages(body)
        )
        yield page
        if page.is_last:
            return


def _extract_records(response: Mapping[str, Any]) -> Any:
    data = response.get("data")
    data = data.get("data", data) if isinstance(data, dict) else data
    return [] if data is None else data


def _has_more_pages(body: str | None) -> bool:
    try:
        response = json.loads(body)
        is_successful = response["success"] and isinstance(
            _extract_records(response), list
        )
        return bool(is_successful and response["metadata"]["pagination"]["hasMore"])
    except (KeyError, TypeError, ValueError):
        return False
