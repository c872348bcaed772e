"""Addresses that Python tasks open themselves."""

import pickle

import pytest
from pyarrow import fs

from qalake.sources.files import FileAccess


@pytest.mark.parametrize("scheme", ["s3a", "s3n", "s3"])
def test_object_store_addresses(monkeypatch, scheme):
    # made-up keys
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "made-up-id")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "made-up-key")
    monkeypatch.setenv("AWS_ENDPOINT_URL", "http://localhost:1")
    files = FileAccess()
    monkeypatch.delenv("AWS_ACCESS_KEY_ID")
    carried = pickle.loads(pickle.dumps(files))
    store, path = carried(f"{scheme}://bucket/folder/file.bin")
    assert isinstance(store, fs.S3FileSystem) and path == "bucket/folder/file.bin"
    assert carried == files and ("access_key", "made-up-id") in carried.settings and "made-up" not in repr(carried)


@pytest.mark.parametrize("address", ["/tmp/a b", "file:///tmp/a%20b"])
def test_local_addresses(address):
    store, path = FileAccess()(address)
    assert isinstance(store, fs.LocalFileSystem) and path == "/tmp/a b"
