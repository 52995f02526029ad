"""Fake cloud storage clients and a fake HTTP service. None of them opens a network connection."""

import io
import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import parse_qsl, unquote, urlsplit
from uuid import uuid4

import requests

from tests.support import make_response_body


class FakeS3Client:
    """In-memory fake of the ``boto3`` S3 client methods used by the object store."""

    exceptions = SimpleNamespace(NoSuchKey=KeyError, NoSuchUpload=KeyError)

    def __init__(self):
        self.objects, self.uploads = {}, {}

    def put_object(self, **kwargs):
        assert all(value.isascii() for value in kwargs["Metadata"].values())
        self.objects[kwargs["Key"]] = kwargs

    def head_object(self, **kwargs):
        return self.objects[kwargs["Key"]]

    def get_object(self, **kwargs):
        obj = self.objects[kwargs["Key"]]
        body = _slice_byte_range(obj["Body"], kwargs.get("Range"))
        sizes = {
            "ContentLength": len(body),
            "ContentRange": f"bytes */{len(obj['Body'])}",
        }
        return obj | sizes | {"Body": io.BytesIO(body)}

    def create_multipart_upload(self, **kwargs):
        upload_id = uuid4().hex
        self.uploads[upload_id] = kwargs, {}
        return {"UploadId": upload_id}

    def upload_part(self, **kwargs):
        self.uploads[kwargs["UploadId"]][1][kwargs["PartNumber"]] = kwargs["Body"]

    def get_paginator(self, name):
        def paginate_parts(**kwargs):
            part_numbers = sorted(self.uploads[kwargs["UploadId"]][1])
            return [
                {"Parts": [{"PartNumber": number, "ETag": "tag"}]}
                for number in part_numbers
            ]

        return SimpleNamespace(paginate=paginate_parts)

    def complete_multipart_upload(self, **kwargs):
        create_kwargs, parts = self.uploads.pop(kwargs["UploadId"])
        body = b"".join(
            parts[part["PartNumber"]] for part in kwargs["MultipartUpload"]["Parts"]
        )
        self.put_object(**create_kwargs, Body=body)

    def abort_multipart_upload(self, **kwargs):
        del self.uploads[kwargs["UploadId"]]

    def contents(self):
        return {key: obj["Body"] for key, obj in self.objects.items()} | self.uploads


class FakeGcsClient:
    """In-memory fake of the GCS client and bucket methods used by the object store."""

    def __init__(self):
        self.blobs = {}

    def bucket(self, name):
        return SimpleNamespace(
            blob=lambda key: _FakeBlob(self.blobs, key), get_blob=self.blobs.get
        )

    def list_blobs(self, bucket, prefix):
        return [blob for key, blob in self.blobs.items() if key.startswith(prefix)]

    def contents(self):
        return {key: blob.data for key, blob in self.blobs.items()}


class _FakeBlob:
    content_type = metadata = None

    def __init__(self, blobs, key):
        self._blobs, self.key = blobs, key

    def upload_from_string(self, data, content_type=None):
        self.data, self.size = data, len(data)
        self._blobs[self.key] = self

    def compose(self, sources):
        assert len(sources) <= 32
        self.upload_from_string(
            b"".join(self._blobs[source.key].data for source in sources)
        )

    def open(self, mode, **kwargs):
        return io.BytesIO(self.data)

    def delete(self):
        del self._blobs[self.key]


def _slice_byte_range(data, range_header):
    if range_header is None:
        return data
    first, last = map(int, range_header.removeprefix("bytes=").split("-"))
    return data[first : last + 1]


class FakeHttpService(requests.adapters.BaseAdapter):
    """A ``requests`` transport adapter that serves tables, dataset tickets and files.

    Requests are logged as files in ``log_dir`` because they are made in other processes.
    ``refusals`` maps a path to the number of initial requests that return a 503. Files listed in
    ``cut`` are truncated by one byte in the response.
    """

    base_url = "https://service.example"

    def __init__(self, log_dir, tables=(), tickets=(), files=(), refusals=(), cut=()):
        self._log = Path(log_dir)
        self._log.mkdir(exist_ok=True)
        self._tables = dict(tables)
        self._tickets = dict(tickets)
        self._files = dict(files)
        self._refusals, self._cut = dict(refusals), cut

    def add_table(self, name, records):
        self._tables[name] = records

    def connect(self):
        session = requests.Session()
        session.mount("https://", self)
        return session

    def calls(self, path=None):
        logged_calls = [
            json.loads(file.read_text()) for file in self._log.glob("*.json")
        ]
        return [call for call in logged_calls if path in (None, call["path"])]

    def send(self, request, **kwargs):
        url = urlsplit(request.url)
        path = unquote(url.path[1:])
        params = dict(parse_qsl(url.query))
        byte_range = request.headers.get("Range")
        n_prior_calls = 0 if path in self._tables else len(self.calls(path))
        log_file = self._log / uuid4().hex
        log_file.write_text(
            json.dumps({"path": path, "params": params, "range": byte_range})
        )
        log_file.rename(log_file.with_suffix(".json"))

        if n_prior_calls < self._refusals.get(path, 0):
            return _make_response(503, b"busy")
        if path in self._tables:
            return _make_response(
                200, _make_page_body(self._tables[path], params).encode()
            )
        if path in self._tickets:
            return _make_response(200, self._tickets[path][n_prior_calls].encode())
        if path not in self._files:
            return _make_response(404, b'{"success": false, "error": "No such thing"}')
        data = self._files[path]
        headers = {"Accept-Ranges": "bytes", "Content-Type": "text/plain"}
        size = len(data)
        headers |= (
            {"Content-Range": f"bytes */{size}"}
            if byte_range
            else {"Content-Length": size}
        )
        body = _slice_byte_range(data[:-1] if path in self._cut else data, byte_range)
        return _make_response(206 if byte_range else 200, body, headers)


def _make_response(status, body, headers=()):
    response = requests.Response()
    response.status_code, response.raw = status, io.BytesIO(body)
    response.headers.update({name: str(value) for name, value in dict(headers).items()})
    return response


def _make_page_body(records, params):
    def matches(record, param, text):
        name, _, bound = param.partition("_")
        value = record[name]
        operands = [type(value)(part) for part in text.split(",")]
        return {
            "START": value >= operands[0],
            "END": value <= operands[0],
            "": value in operands,
        }[bound]

    filters = {
        k: v for k, v in params.items() if k not in ("page", "pageSize", "api_key")
    }
    filtered = [
        r
        for r in records
        if all(matches(r, *condition) for condition in filters.items())
    ]
    page = int(params["page"])
    size = int(params["pageSize"])
    data = filtered[(page - 1) * size : page * size]
    return make_response_body(
        data if page % 2 else {"data": data},
        page * size < len(filtered),
        0.25,
        100 - page,
    )
