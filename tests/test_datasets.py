"""Tests for whole-file and chunked dataset downloads using download tickets."""

import json
import os
from contextlib import contextmanager
from hashlib import md5, sha256

import pytest

from filingferry import CopySettings, DatasetTransfer, WebService
from filingferry.operators.chunks import copy_files
from filingferry.sources.catalog import dataset_catalog
from filingferry.sources.transports import RequestRefusedError, WebTransport
from tests.fakes import FakeHttpService
from tests.support import to_multiset, read_files, create_df, make_response_body

DATA = bytes(range(250))
CHUNKED_COPY_SETTINGS = CopySettings(
    first_wait_seconds=0, chunk_threshold_bytes=100, chunk_bytes=40
)


def make_ticket_body(endpoint, filename):
    # The token is a dummy value.
    url = f"{FakeHttpService.base_url}/{endpoint}?token=made-up&path={filename}"
    return make_response_body(
        {"download_url": url, "size_gb": 0.1}, charge=1.5, balance=7
    )


def make_dataset_transfer(spark, tmp_path, tickets):
    tickets = {f"dataset/All {key}": bodies for key, bodies in tickets.items()}
    server = FakeHttpService(
        tmp_path / "calls",
        tickets=tickets,
        files={"good": DATA, "cut": DATA},
        cut=["cut"],
    )
    service = WebService(
        server.base_url, transport=WebTransport(connect=server.connect)
    )
    catalog = dataset_catalog(spark, {key: f"All {key}" for key in "abcd"})
    return DatasetTransfer(
        service,
        catalog,
        f"{tmp_path}/bucket",
        CHUNKED_COPY_SETTINGS,
        f"{tmp_path}/errors",
    )


def test_single_download_reports_cost_or_raises(spark, tmp_path):
    transfer = make_dataset_transfer(
        spark,
        tmp_path,
        {
            "a": [make_ticket_body("good", "")] * 2,
            "b": [make_ticket_body("cut", "b.bin")],
        },
    )
    result = transfer.download("a")
    assert result.object_key == "a.download"
    assert (result.total_charge, result.remaining_balance) == (1.5, 7)
    assert transfer.download("a", "my/copy.bin").declared_bytes == 107374182
    with pytest.raises(OSError, match="Received"):
        transfer.download("b")
    with pytest.raises(ValueError, match="Unknown dataset: z"):
        transfer.download("z")
    assert read_files(tmp_path / "bucket") == {"a.download": DATA, "my/copy.bin": DATA}


class FlakyChunkSource(WebTransport):
    def __init__(self, server):
        super().__init__(connect=server.connect)
        self._has_refused = False

    @contextmanager
    def get(self, url, span=None):
        if span and span.start == 80 and not self._has_refused:
            self._has_refused = True
            raise RequestRefusedError(503)
        with super().get(url, span) as download:
            yield download


@pytest.mark.parametrize("retry_errors", [0, 1])
def test_transient_error_retries_only_failed_chunk_if_retries_enabled(
    spark, tmp_path, retry_errors
):
    server = FakeHttpService(tmp_path / "calls", files={"file": DATA})
    schema = "link string, object_key string, source_url string, retry_errors int"
    files_df = create_df(
        spark, schema, [(f"{server.base_url}/file", "file", None, retry_errors)]
    )
    copy_files(
        files_df, FlakyChunkSource(server), f"{tmp_path}/bucket", CHUNKED_COPY_SETTINGS
    )
    assert read_files(tmp_path / "bucket") == ({"file": DATA} if retry_errors else {})
    assert max(to_multiset(call["range"] for call in server.calls()).values()) == 1
