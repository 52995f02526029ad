"""Contract tests for object store implementations."""

import json
import os
import pickle

import pytest

from filingferry.stores import Provenance, S3Store
from tests.fakes import FakeS3Client

PROVENANCE = Provenance.now(None, "https://archive.example/a.sgml")


def read(store, key, byte_range=None):
    with store.get(key, byte_range) as download:
        return b"".join(download.blocks), download.size_bytes, download.content_type


def test_pickled_store_excludes_its_connection():
    store = S3Store("bucket", "root", connect=FakeS3Client)
    store.put("k", [b"x"], PROVENANCE)
    with pytest.raises(FileNotFoundError):
        read(pickle.loads(pickle.dumps(store)), "k")
