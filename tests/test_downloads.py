from __future__ import annotations

import uuid
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from framevec.errors import ConfigError
from framevec.features import PATCHES, POOLED
from framevec.plans.downloads import download_feature, preview_feature
from framevec.sinks.clients import VectorStore, register_client
from framevec.sinks.export import export_collection
from framevec.sinks.folder_store import FolderClient
from tests.support.compare import assert_rows_equal

COLLECTION = POOLED.collection(1)


def row(key: int, vector=(0.5,)) -> tuple:
    return key, "a.mp4", key % 100, list(vector)


def put(folder: Path, *rows: tuple) -> FolderClient:
    client = FolderClient({"path": str(folder)})
    client.ensure_collection(COLLECTION)
    client.upsert(
        COLLECTION, "batch", pa.table(dict(zip(COLLECTION.fields, zip(*rows))))
    )
    return client


def download(database, folder: Path, sink_type: str = "folder"):
    store = VectorStore(sink_type, {"path": str(folder)}, batch_size=3)
    return download_feature(database, store, [COLLECTION], POOLED.name)


def test_current_rows_are_downloaded_and_reexported_without_duplicates(
    database, tmp_path
):
    folder = tmp_path / "store"
    target = VectorStore("folder", {"path": str(tmp_path / "onward")})
    put(folder, *map(row, range(10, 20)))
    put(folder, row(10, [2.0])).delete(COLLECTION, "batch", pa.table({"id": [11]}))
    expected = [row(10, [2.0]), *map(row, range(12, 20))]
    files = sorted(folder.rglob("*"))
    assert_rows_equal(download(database, folder), expected)
    assert database.snapshot().collection(COLLECTION.name).fields == COLLECTION.fields
    assert sorted(folder.rglob("*")) == files
    export_collection(database, COLLECTION, target)

    put(folder, row(1))
    assert_rows_equal(download(database, folder), [*expected, row(1)])
    assert database.snapshot().next_key(COLLECTION) == 20
    export_collection(database, COLLECTION, target)
    assert_rows_equal(
        [tuple(r.values()) for r in target.preview(COLLECTION, 99)], [*expected, row(1)]
    )
    with pytest.raises(ConfigError, match="not from this store"):
        download(database, tmp_path / "onward")


@pytest.mark.parametrize("breaks", [False, True])
def test_download_deduplicates_pages_and_commits_nothing_on_failure(
    database, tmp_path, breaks
):
    class FlakyReadClient(FolderClient):
        def __init__(self, options):
            super().__init__(options)
            self.name = uuid.uuid4().hex
            (tmp_path / f"{self.name}.opened").touch()

        def read(self, *args):
            yield from super().read(*args)
            if breaks:
                raise ConnectionError("the store went away")
            yield from super().read(*args)

        def close(self):
            (tmp_path / f"{self.name}.closed").touch()

    register_client("stuttering", FlakyReadClient)
    put(tmp_path, *map(row, range(7)))
    if breaks:
        with pytest.raises(Exception, match="the store went away"):
            download(database, tmp_path, "stuttering")
        assert not database.snapshot().table_names
    else:
        assert_rows_equal(
            download(database, tmp_path, "stuttering"), map(row, range(7))
        )
    opened, closed = (
        {f.stem for f in tmp_path.glob(glob)} for glob in ("*.opened", "*.closed")
    )
    assert opened and opened == closed


def test_download_fails_on_vector_dimension_mismatch(database, tmp_path):
    put(tmp_path, row(1, [1.0, 2.0]))
    with pytest.raises(Exception, match="do not fit frame_embeddings"):
        download(database, tmp_path)


def test_preview_after_purge_lists_and_reads_files_only_on_executors(spark, tmp_path):
    class ExecutorOnlyClient(FolderClient):
        def parts(self, collection):
            assert TaskContext.get()
            return super().parts(collection)

        def _read_file(self, collection, name):
            assert TaskContext.get()
            return super()._read_file(collection, name)

    put(tmp_path, *map(row, range(15)))
    client = put(tmp_path, row(14, [2.0]))
    for key in range(12):
        client.delete(COLLECTION, "batch", pa.table({"id": [key]}))
    preview = ExecutorOnlyClient({"path": str(tmp_path)}).preview(COLLECTION, 10)
    assert_rows_equal(
        [tuple(r.values()) for r in preview], [row(12), row(13), row(14, [2.0])]
    )


def test_preview_reads_only_required_files(spark, tmp_path):
    put(tmp_path, *map(row, range(30)))
    # Add an older, corrupt file that would fail the preview if it were read.
    (tmp_path / COLLECTION.name / "0.parquet").write_text("junk")
    store = VectorStore("folder", {"path": str(tmp_path)})
    preview = preview_feature(store, [COLLECTION], POOLED.name)
    assert len(preview) == 10 and all(
        tuple(r.values()) == row(r["id"]) for r in preview
    )


@pytest.mark.parametrize(
    ("feature", "complaint"), [(PATCHES, "declared"), (POOLED, "has no")]
)
def test_undeclared_and_missing_collections_are_rejected(
    database, tmp_path, feature, complaint
):
    args = VectorStore("folder", {"path": str(tmp_path)}), [COLLECTION], feature.name
    with pytest.raises(ConfigError, match=complaint):
        preview_feature(*args)
    with pytest.raises(Exception, match=complaint):
        download_feature(database, *args)
    assert not list(tmp_path.iterdir())
