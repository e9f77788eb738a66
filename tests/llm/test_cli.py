"""Test that the CLI writes job output that persists after intermediate files are cleaned up."""

import pyarrow.parquet as pq

from rainlane.llm.cli import main
from tests.llm.corpus import EDGE_CASE_ROWS


def test_passes_flags_to_job(spark, odd_corpus, tmp_path):
    main(
        [
            "document_shards",
            "--input",
            odd_corpus,
            "--output",
            str(tmp_path),
            "--shards",
            "3",
        ]
    )
    shards = pq.read_table(tmp_path / "document_shards.parquet")["shard"].to_pylist()
    assert len(shards) == len(EDGE_CASE_ROWS["documents"]) and set(shards) == {0, 1, 2}


def test_persists_archives_in_archive_dir(spark, odd_corpus, tmp_path):
    main(
        [
            "archived_pages",
            "--input",
            odd_corpus,
            "--output",
            str(tmp_path),
            "--archive-dir",
            str(tmp_path / "warc"),
        ]
    )
    assert list((tmp_path / "warc").glob("*.warc.gz"))
    assert len(pq.read_table(tmp_path / "archived_pages.parquet")) == len(
        EDGE_CASE_ROWS["pages"]
    )
