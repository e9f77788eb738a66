"""Tests for reading directories of many small files. File names and contents are synthetic."""

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from rainlane.sources import small_files
from rainlane.sources.page_files import read_page_files
from rainlane.sources.task_files import BUFFER_BYTES
from tests.support import assert_same_rows

VISIBLE_PATHS = (
    "top.html",
    "K 1/2014-7-1.html",
    "K%2F+2/a%20b.html",
    "K3/deep/er/page.gz",
    "_k=v/page.html",
)
IGNORED_PATHS = (
    "_SUCCESS",
    "K3/.attempt",
    "K3/page.html._COPYING_",
    "_temporary/page.html",
    "K3/.old/page.html",
)


def test_distributed_listing_matches_spark_reader_without_driver_file_index(
    spark, tmp_path, monkeypatch
):
    pages_dir = tmp_path / "saved pages"
    for name in (*VISIBLE_PATHS, *IGNORED_PATHS):
        (pages_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (pages_dir / name).write_bytes(b"\xff\r\n" + name.encode())
    (pages_dir / "K3" / "empty.html").touch()
    (pages_dir / "K4").mkdir()
    pages_df = read_page_files(spark, str(pages_dir))
    assert pages_df.inputFiles() == []
    assert pages_df.count() == len(VISIBLE_PATHS)
    monkeypatch.setattr(small_files, "_is_open_to_tasks", lambda location: False)
    indexed_df = read_page_files(spark, str(pages_dir))
    assert indexed_df.inputFiles()
    assert_same_rows(pages_df, indexed_df, tolerance=0)


def test_empty_directory_returns_no_pages_and_missing_directory_raises(spark, tmp_path):
    assert read_page_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_page_files(spark, str(tmp_path / "absent"))


def test_reads_files_in_size_bounded_batches(tmp_path):
    names = [f"{i}.html" for i in range(5)]
    for name in names:
        (tmp_path / name).write_bytes(b"x" * (BUFFER_BYTES // 2))
    batches = small_files._read_file_batches(
        str(tmp_path), [pa.record_batch({"name": names})]
    )
    assert [len(batch) for batch in batches] == [2, 2, 1]
