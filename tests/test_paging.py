"""Tests for querying the paginated API and parsing its responses."""

from datetime import date
from decimal import Decimal
from urllib.parse import urlencode

import pytest
import requests
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException

from filingferry import StoredTable, WebService, query_service
from filingferry.jobs import paged_query
from filingferry.jobs.paged_query import ingest_pages, scan_service
from filingferry.jobs.service_lookups import export_lookups, resolve_accessions
from filingferry.operators.replies import profile_fields, parse_replies
from filingferry.session import ALLOW_DUPLICATE_KEYS_SETTING, settings
from filingferry.sources.paging import Paging, encode_filters, slice_filters
from filingferry.sources.transports import WebTransport
from filingferry.tasks import get_task_count
from tests.fakes import FakeHttpService
from tests.support import (
    create_arrow_table,
    at,
    to_multiset,
    capture_broadcast_join_keys,
    create_df,
    make_response_body,
)

RECORDS = [
    {
        "accessionNumber": 2**62 + i,
        "cik": i % 3,
        "filingDate": f"2024-01-{i % 9 + 1:02d}",
    }
    for i in range(40)
]


@pytest.fixture
def web(tmp_path):
    mixed_records = [
        {"a b": 1, "tags": ["x"], "none": None},
        {"a b": 2.5, "inner": {"ok": True}},
    ]
    form_records = [
        {"submissionType": form, "cik": -1} for form in ("a", "b", "a,b", None)
    ]
    bulk_records = [{"accessionNumber": 7 * i % 230} for i in range(230)]
    return FakeHttpService(
        tmp_path,
        {
            "index": RECORDS,
            "other": mixed_records,
            "forms": form_records,
            "many": bulk_records,
        },
    )


@pytest.fixture
def service(web):
    # Dummy API key, not a real credential.
    return WebService(web.base_url, "made-up-key", WebTransport(connect=web.connect))


def create_api_pages_df(spark, *pages):
    rows = [
        (i, query_id, 1, page_no, at(), at(), body)
        for i, (query_id, page_no, body) in enumerate(pages)
    ]
    return create_df(spark, "api_pages", rows)


def test_filters_are_encoded_as_request_parameters():
    filters = {
        "a": 0,
        "b": None,
        "c": [1, "x"],
        "d": [],
        "e": (date(2024, 1, 5), None),
        "quiet": True,
    }
    assert encode_filters(filters) == {
        "a": "0",
        "c": "1,x",
        "d": "",
        "e_START": "2024-01-05",
    }


@pytest.mark.parametrize(
    ("value", "parts"),
    [
        ((1, 10), [(1, 3), (4, 6), (7, 10)]),
        ((1, None), [(1, 19), (20, 29), (30, None)]),
        ((None, 25), [(None, 19), (20, 25)]),
        ([7, 8, "007"], [[7, "007"], [8]]),
        ("x", ["x"]),
        ((0.5, 9), [(0.5, 9)]),
        ((2, 1), [(2, 1)]),
    ],
)
def test_slices_are_disjoint_and_exhaustive(value, parts):
    sample = [{"a": 20}, {"a": 10}, {"a": 30}]
    slices = slice_filters(
        {"a": value, "b": (1, 10)}, {"a": "int"}, sample, Paging(n_slices=3)
    )
    assert slices == [{"a": part, "b": (1, 10)} for part in parts]


def test_unfiltered_query_is_sliced_only_on_non_null_key():
    sample = [{"a": 1}, {"a": 2}]
    field_types = {"a": "int"}
    assert len(slice_filters({}, field_types, sample, Paging(n_slices=3, key="a"))) == 3
    assert slice_filters({}, field_types, [*sample, {"a": None}], Paging(key="a")) == [
        {}
    ]
    assert slice_filters({}, field_types, sample, Paging()) == [{}]


@pytest.mark.parametrize("page_size", [1, 7, 25_000])
def test_results_are_independent_of_page_size(spark, service, web, page_size):
    filters = {"cik": [0, 2], "filingDate": ("2024-01-02", "2024-01-08")}
    result = query_service(
        spark, service, "index", filters, page_size=page_size, n_slices=3
    )
    expected = [
        (r["accessionNumber"],)
        for r in RECORDS
        if r["cik"] != 1 and r["filingDate"][-1] not in "19"
    ]
    for _ in range(2):
        assert to_multiset(result.rows, "accession_number") == to_multiset(expected)
    calls = web.calls()
    assert (result.n_records, result.n_pages) == (len(expected), len(calls))
    assert result.total_charge == Decimal("0.25") * len(calls)
    sent_params = {(call["params"]["cik"], call["params"]["api_key"]) for call in calls}
    assert sent_params == {("0,2", "made-up-key")}


@pytest.mark.parametrize("n_records", [33, 230])
def test_pagination_stops_at_last_page(spark, service, web, n_records):
    filters = {"accessionNumber": (0, n_records - 1)}
    result = query_service(spark, service, "many", filters, page_size=1)
    assert to_multiset(result.rows, "accession_number") == to_multiset(
        (n,) for n in range(n_records)
    )
    # One page per record, plus the first page of the unsliced query.
    assert result.n_pages == len(web.calls()) == n_records + 1


@pytest.mark.parametrize("filters", [{}, {"accessionNumber": (0, None)}])
def test_large_unbounded_scan_is_distributed_across_tasks(spark, service, filters):
    df = scan_service(spark, service, "many", filters, page_size=50, n_slices=4)
    rows = df.selectExpr("accession_number", "spark_partition_id()").collect()
    assert sorted(accession for accession, _ in rows) == list(range(230))
    assert len({partition_id for _, partition_id in rows}) == 4


def test_single_slice_fetches_no_extra_pages_and_reports_latest_balance(spark, service):
    result = query_service(spark, service, "index", {}, page_size=15, n_slices=1)
    assert (result.n_records, result.n_pages, result.remaining_balance) == (40, 3, 97)


@pytest.mark.parametrize(
    ("value", "forms"),
    [(["a,b", "b"], ["a,b", "b"]), ("a,b", ["a,b"]), ((None, None), ["a", "b", "a,b"])],
)
def test_filters_without_pushdown_are_applied_client_side(spark, service, value, forms):
    df = query_service(spark, service, "forms", {"submissionType": value}).rows
    assert to_multiset(df, "submission_type", "cik") == to_multiset(
        (form, -1) for form in forms
    )


def test_long_filter_lists_are_split_to_fit_request_size_limit(
    spark, service, web, tmp_path
):
    accessions = [2**62 + i for i in range(0, 80, 2)]
    filters = {"accessionNumber": accessions}
    assert (
        query_service(spark, service, "index", filters, max_request_bytes=300).n_records
        == 20
    )

    web.add_table("sec-filings-lookup", RECORDS * 2)
    requested = [*accessions, f"0-{accessions[0]}", "n/a"]
    workspace = f"{tmp_path}/job"
    result = resolve_accessions(
        spark, service, requested, workspace, max_request_bytes=300
    )
    assert to_multiset(result.rows, "accession_number", "n_records") == to_multiset(
        (accession, 2 * (accession < 2**62 + 40)) for accession in accessions
    )
    assert (
        result.n_pages,
        StoredTable(spark, f"{workspace}/manifest").read().count(),
    ) == (4, 20)
    assert max(len(urlencode(call["params"])) for call in web.calls()) <= 300


@pytest.mark.parametrize("max_workers", [None, 3])
def test_accession_lookups_are_distributed_across_all_tasks(
    spark, tmp_path, max_workers
):
    class TaskRecordingService:
        def page(self, table, params):
            (tmp_path / f"task-{TaskContext.get().partitionId()}").touch()
            return make_response_body(
                [{"accessionNumber": n} for n in params["accessionNumber"].split(",")]
            )

    n_tasks = max_workers or get_task_count(spark)
    accessions = range(100 * n_tasks)
    options = {"max_request_bytes": 150, "max_workers": max_workers}
    # Match the shuffle partition count to the task count, as on a cluster.
    with settings(spark, {"spark.sql.shuffle.partitions": str(n_tasks)}):
        result = resolve_accessions(
            spark, TaskRecordingService(), accessions, f"{tmp_path}/job", **options
        )
    assert to_multiset(result.rows, "accession_number", "n_records") == to_multiset(
        (n, 1) for n in accessions
    )
    assert len(list(tmp_path.glob("task-*"))) == n_tasks


def test_accession_counts_are_not_broadcast(spark, service, web, tmp_path):
    web.add_table("sec-filings-lookup", RECORDS)
    accessions = [record["accessionNumber"] for record in RECORDS]
    workspace = f"{tmp_path}/job"
    join_keys = capture_broadcast_join_keys(
        spark, lambda: resolve_accessions(spark, service, accessions, workspace)
    )
    assert {"accession_number"} not in join_keys
    manifest_df = StoredTable(spark, f"{workspace}/manifest").read()
    assert to_multiset(manifest_df, "accession_number", "n_records") == to_multiset(
        (n, 1) for n in accessions
    )


def test_failed_lookup_does_not_abort_other_lookups(spark, tmp_path):
    class PartiallyFailingService:
        def page(self, table, params):
            if (params["id"], params["page"]) == ("2", "2"):
                raise ConnectionResetError("dropped")
            if params["page"] == "1":
                return make_response_body([], has_more=True)
            return make_response_body([{"b": None, "a": 2**62 + 1}, 7])

    rows = [
        (n, 1, at(), None, [("cik", "scalar", ["1"] * (n != 3))]) for n in (1, 2, 3)
    ]
    lookups_df = create_df(spark, "lookup_requests", rows)
    assert to_multiset(
        export_lookups(
            lookups_df, PartiallyFailingService(), str(tmp_path), id_param="id"
        )
    ) == to_multiset(
        [
            (1, 2, 1, '{"a":4611686018427387905,"b":null}', ["a", "b"], 2),
            (1, 2, 2, "7", None, 2),
        ]
    )
    assert to_multiset(
        StoredTable(spark, f"{tmp_path}/usage").read(), "query_id", "failure"
    ) == to_multiset([(1, None), (2, "API request failed: dropped"), (3, "Malformed")])


def test_parsing_respects_session_that_disallows_duplicate_keys(spark):
    with settings(spark, {ALLOW_DUPLICATE_KEYS_SETTING: "false"}):
        assert (
            parse_replies(create_api_pages_df(spark, (1, 1, '{"a":1,"a":2}')))
            .first()
            .status
            == "unreadable"
        )
        assert spark.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) == "false"


def test_empty_filter_list_sends_no_requests(spark, service, web):
    assert query_service(spark, service, "index", {"cik": []}).rows.isEmpty()
    assert scan_service(spark, service, "index", {"cik": []}).isEmpty()
    assert not web.calls()


def test_columns_are_inferred_without_a_schema(spark, service):
    df = query_service(spark, service, "other", {}, fields=None).rows
    assert df.columns == ["a b", "inner", "none", "tags"]
    assert to_multiset(df) == to_multiset(
        [(1, None, None, ["x"]), (Decimal("2.5"), (True,), None, None)]
    )


def test_api_error_fails_the_query(spark, service):
    with pytest.raises(ValueError, match="API request failed: No such thing"):
        query_service(spark, service, "absent", {})
    with pytest.raises(
        SparkRuntimeException, match="API request failed: No such thing"
    ):
        scan_service(spark, service, "absent", {}).count()


def test_filters_do_not_leak_between_scans(spark, service):
    assert (
        scan_service(spark, service, "index", {"cik": [0, 1]}, page_size=5).count()
        == 27
    )
    assert scan_service(spark, service, "index", {}).count() == 40


def test_connection_errors_do_not_leak_api_key():
    class UnreachableSession:
        def get(self, url, **options):
            raise requests.ConnectionError(f"No route for {url} today")

    # Dummy API key, not a real credential.
    service = WebService(
        "https://h", "made-up-key", WebTransport(connect=UnreachableSession)
    )
    with pytest.raises(OSError, match=r"^No route for https://h/index today$"):
        service.page("index", {})


def test_duplicate_json_keys_keep_last_value(spark):
    pages_df = create_api_pages_df(
        spark, (1, 1, '{"success":0,"success":1,"data":[{"a":1,"a":"x","A":null}]}')
    )
    assert to_multiset(
        profile_fields(pages_df), "field_name", "json_type"
    ) == to_multiset([("a", "string"), ("A", "null")])


def test_amounts_preserve_decimal_precision(spark):
    body = make_response_body(charge="X", balance="Y")
    body = body.replace('"X"', "620e-6").replace('"Y"', "1234567890.12345678")
    parsed = parse_replies(create_api_pages_df(spark, (1, 1, body))).first()
    assert (parsed.total_charge, parsed.remaining_balance) == (
        Decimal("0.00062"),
        Decimal("1234567890.12345678"),
    )


def test_reingestion_appends_only_newly_completed_queries(spark, tmp_path):
    pages = [
        (1, 1, make_response_body([{"cik": 1}])),
        (2, 1, make_response_body([{"cik": 2}], has_more=True)),
        (2, 2, "<html>"),
    ]
    assert to_multiset(
        ingest_pages(create_api_pages_df(spark, *pages), str(tmp_path)), "cik"
    ) == to_multiset([(1,)])
    assert to_multiset(
        StoredTable(spark, f"{tmp_path}/incomplete").read()
    ) == to_multiset([(2, "failed_page", 2)])
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert to_multiset(quarantine_df, "status") == to_multiset([("unreadable",)])

    pages.append((2, 2, make_response_body([{"cik": 3}])))
    assert to_multiset(
        ingest_pages(create_api_pages_df(spark, *pages), str(tmp_path)), "cik"
    ) == to_multiset([(1,), (2,), (3,)])


@pytest.mark.parametrize(("length", "sizes"), [(10, [5]), (600_000, [2, 2, 1])])
def test_fetched_page_batches_are_bounded_in_size(spark, length, sizes):
    class SinglePageService:
        def page(self, table, params):
            return make_response_body(["x" * length])

    rows = [(n, {"page": "1"}) for n in range(5)]
    lookup_batches = create_arrow_table(
        "lookup_no bigint, params map<string, string>", rows
    ).to_batches()
    assert [
        len(batch)
        for batch in paged_query._fetch_page_batches(
            SinglePageService(), "index", lookup_batches
        )
    ] == sizes
