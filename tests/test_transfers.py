"""Tests for copying documents, covering destination contents and transfer metadata."""

import json
import os
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from hashlib import sha256
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from filingferry import ArchiveSource, CopySettings, UrlSource
from filingferry.operators import copying
from filingferry.operators.mirror import build_source_inventory
from filingferry.operators.skew import prefilter_by_keys
from filingferry.plans.transfers import object_sink
from filingferry.session import settings
from filingferry.sources.scratch import materialize
from filingferry.sources.transports import (
    RequestRefusedError,
    StorageTransport,
    WebTransport,
)
from filingferry.stores import shared
from tests.fakes import FakeHttpService
from tests.support import (
    NO_BACKOFF_SETTINGS,
    at,
    attributes_fit_inodes,
    to_multiset,
    get_document_name,
    read_files,
    make_filing,
    create_df,
    list_shuffle_files,
    write_table,
)

PAYLOADS = {1: b"one\r\n\xff", 2: b"", 3: b"three", 4: b"four"}
FAILURE_COUNTS = {3: 3, 4: 4}
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def filings(spark):
    rows = [make_filing(n, day=MONDAY) for n in (1, 1, 2, 4)] + [
        make_filing(n, day=WEDNESDAY) for n in (1, 3, 5)
    ]
    return create_df(spark, "filings", rows)


@pytest.fixture
def objects(spark):
    rows = [(n, PAYLOADS[n], "text/plain", at(), 0) for n in PAYLOADS]
    return materialize(create_df(spark, "filing_objects", rows))


@pytest.fixture
def web(tmp_path):
    files, failure_counts = (
        {get_document_name(n): v for n, v in mapping.items()}
        for mapping in (PAYLOADS, FAILURE_COUNTS)
    )
    return FakeHttpService(tmp_path / "calls", files=files, refusals=failure_counts)


def get_expected_files(*accessions, prefix=""):
    return {
        prefix + get_document_name(accession): PAYLOADS[accession]
        for accession in accessions
    }


def test_writing_fetched_objects_preserves_bytes_and_is_idempotent(
    spark, web, tmp_path
):
    source = UrlSource(web.base_url, WebTransport(connect=web.connect))
    rows = [
        (f"{web.base_url}/{get_document_name(n)}", get_document_name(n))
        for n in range(1, 6)
    ]
    manifest_df = create_df(spark, "url string, object_key string", rows)
    fetched_df = materialize(
        copying.fetch_objects(manifest_df, source, NO_BACKOFF_SETTINGS)
    )
    assert to_multiset(fetched_df, "http_status") == {(200,): 2, (503,): 2, (404,): 1}

    objects_df = fetched_df.dropna(subset="payload").withColumnRenamed(
        "url", "source_url"
    )
    single_worker_df, default_workers_df = (
        copying.write_objects(objects_df, f"{tmp_path}/bucket", copy_settings).drop(
            "transfer_date"
        )
        for copy_settings in (CopySettings(max_workers=1), NO_BACKOFF_SETTINGS)
    )
    assert to_multiset(single_worker_df) == to_multiset(default_workers_df)
    assert read_files(tmp_path / "bucket") == get_expected_files(1, 2)


def test_provenance_attributes_fit_in_inodes(spark, tmp_path):
    rows = [
        (k, data, None, f"https://archive.example/{k}")
        for k, data in get_expected_files(1, 2).items()
    ]
    schema = "object_key string, payload binary, content_type string, source_url string"
    written_df = copying.write_objects(
        create_df(spark, schema, rows), str(tmp_path), NO_BACKOFF_SETTINGS
    )
    assert to_multiset(written_df, "source_url") == to_multiset(row[3:] for row in rows)
    assert read_files(tmp_path) == get_expected_files(1, 2)
    assert attributes_fit_inodes(tmp_path)


def test_object_sink_avoids_shuffle_and_limits_disk_overhead(spark, tmp_path):
    rows = [(accession, b"%d" % accession, None, at(), 0) for accession in range(8000)]
    write_table(tmp_path / "filing_objects.parquet", "filing_objects", rows)
    initial_shuffle_files = list_shuffle_files(spark)
    written_df = object_sink(spark, str(tmp_path))

    assert list_shuffle_files(spark) <= initial_shuffle_files
    metadata_bytes = sum(
        os.path.getsize(urlsplit(file).path) for file in written_df.inputFiles()
    )
    assert metadata_bytes < (64 + 32) * len(rows)
    expected = (
        (f"raw/{get_document_name(n)}", sha256(data).hexdigest())
        for n, data, *_ in rows
    )
    assert to_multiset(written_df, "object_key", "sha256") == to_multiset(expected)


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(copying.time, "sleep", delays.append)
    for attempt_no in range(1, 5):
        CopySettings().wait_before(attempt_no)
    assert delays == [1, 2, 4]


def test_max_workers_limits_partition_count(spark, objects, web):
    manifest_df = spark.range(50).selectExpr("cast(id AS string) AS url")
    for source in (ArchiveSource(objects), UrlSource(web.base_url)):
        [requests_df] = source.request(manifest_df, CopySettings(max_workers=3)).parts
        assert requests_df.rdd.getNumPartitions() == 3


def test_single_split_table_is_distributed_across_idle_task_slots(spark, tmp_path):
    columns = (
        "id AS accession_number",
        "binary('x') AS payload",
        "'text/plain' AS content_type",
    )
    spark.range(200, numPartitions=1).selectExpr(*columns).write.parquet(
        f"{tmp_path}/objects"
    )
    source = ArchiveSource(spark.read.parquet(f"{tmp_path}/objects"))
    manifest_df = create_df(
        spark,
        "url string",
        [(f"https://h/{get_document_name(n)}",) for n in range(210)],
    )
    [requests_df] = source.request(manifest_df, NO_BACKOFF_SETTINGS).parts
    assert to_multiset(requests_df, "url") == to_multiset(manifest_df)
    rows_per_partition = to_multiset(
        requests_df.filter("_object IS NOT NULL").select(F.spark_partition_id())
    )
    assert len(rows_per_partition) == min(spark.sparkContext.defaultParallelism, 8)


def find_payload_operators(plan):
    """Return the names of physical operators whose input includes binary document payloads."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    node_names = [plan.nodeName()] * any(
        "binary" in child.schema().catalogString() for child in children
    )
    return node_names + [
        name for child in children for name in find_payload_operators(child)
    ]


@pytest.mark.parametrize("max_workers", [None, 2])
@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 300])
def test_payloads_are_copied_without_shuffle_or_sort(
    spark, objects, tmp_path, as_if_large, max_workers, max_broadcast_bytes
):
    source = ArchiveSource(objects)
    copy_settings = replace(NO_BACKOFF_SETTINGS, max_workers=max_workers)
    source.max_broadcast_bytes = max_broadcast_bytes
    rows = [
        (f"https://h/{get_document_name(n)}", get_document_name(n))
        for n in (1, 2, 4, 5)
    ]
    manifest_df = create_df(spark, "url string, object_key string", rows)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        parts = list(source.request(manifest_df, copy_settings).parts)
        plans = [part._jdf.queryExecution().executedPlan() for part in parts]
    operator_names = {name for plan in plans for name in find_payload_operators(plan)}
    assert (len(parts) > 1) == (max_broadcast_bytes == 300)
    assert "BroadcastHashJoin" in operator_names
    assert not [name for name in operator_names if "Exchange" in name or "Sort" in name]

    results_df = copying.copy_objects(
        manifest_df, source, f"{tmp_path}/bucket", copy_settings
    )
    assert to_multiset(results_df, "http_status") == {(200,): 3, (404,): 1}
    assert read_files(tmp_path / "bucket") == get_expected_files(1, 2, 4)


def test_large_manifest_uses_single_sort_merge_join(spark, objects):
    source = ArchiveSource(objects)
    source.max_broadcast_bytes = 300
    names = ["other", *map(get_document_name, range(30))]
    rows = [(f"https://{host}/{name}", name) for name in names for host in "ab"]
    [requests_df] = source.request(
        create_df(spark, "url string, object_key string", rows), NO_BACKOFF_SETTINGS
    ).parts
    actual = [
        (url, obj and bytes(obj.payload)) for url, _, obj in requests_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (url, get_expected_files(*PAYLOADS).get(name)) for url, name in rows
    )
    assert (
        "SortMergeJoin" in requests_df._jdf.queryExecution().executedPlan().toString()
    )


def test_cluster_rejects_directory_not_shared_with_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shared, "is_local", lambda spark: False)
    assert (
        shared.open_shared_store(spark, f"{tmp_path}/bucket").root
        == f"{tmp_path}/bucket"
    )
    # /proc/self/cwd resolves to each process's own working directory.
    monkeypatch.chdir(tmp_path)
    with pytest.raises(ValueError, match="isn't shared"):
        shared.open_shared_store(spark, "/proc/self/cwd/bucket")
    assert read_files(tmp_path) == {}


class ScanCountingSource(ArchiveSource):
    """Archive source that counts scans, with a broadcast threshold that a few rows exceed."""

    max_broadcast_bytes = 300
    n_scans = 0

    def request(self, manifest_df, concurrency):
        requests = super().request(manifest_df, concurrency)
        parts = list(requests.parts)
        self.n_scans += len(parts)
        return replace(requests, parts=parts)


class SlowRecoverySource(ArchiveSource):
    """Archive source that fails document N (1 to 3) with HTTP 503 for N passes of four attempts."""

    @staticmethod
    def serve(row, request_no):
        accession = int(row["url"][-23:-5])
        if accession <= 3 and request_no <= 4 * accession:
            raise RequestRefusedError(503)
        return ArchiveSource.serve(row, request_no)


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = prefilter_by_keys(
        spark.range(-5000, 5000), spark.range(-5000, 5000, 10), "id"
    )
    assert filtered_df.filter("id % 10 = 0").count() == 1000
    assert filtered_df.count() < 1010


class CrashOnceSource(StorageTransport):
    """Transport that simulates executor loss by killing its process during the first download."""

    def __init__(self, marker_path):
        super().__init__()
        self._marker = Path(marker_path)

    @contextmanager
    def get(self, url, byte_range=None):
        with super().get(url, byte_range) as download:
            yield replace(download, blocks=self._blocks(download.blocks))

    def _blocks(self, blocks):
        yield from blocks
        if not self._marker.exists():
            self._marker.touch()
            os._exit(1)
