"""Tests that large CSV files are read with bounded memory. All test data is synthetic."""

import csv
import io
import random
import tracemalloc

import pyarrow as pa
import pytest

from rainlane.sources import csv_records
from rainlane.sources.csv_records import BLOCK_BYTES


def as_batches(**block) -> list[pa.RecordBatch]:
    return [pa.RecordBatch.from_pylist([block])]


def test_neither_pass_loads_full_block_into_memory(tmp_path):
    path = tmp_path / "export.csv"
    num_records = 30_000
    path.write_text("id,note\n" + f'1,"{"x" * 500}\n{"y" * 500}"\n' * num_records)
    block = as_batches(path=str(path), start=0, starts_inside=False, before=0)
    tracemalloc.start()
    try:
        (summary,) = csv_records._summarize_blocks(BLOCK_BYTES, block)
        num_read = sum(map(len, csv_records._read_record_batches(BLOCK_BYTES, block)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (summary["records"][0][0].as_py(), num_read) == (
        num_records + 1,
        num_records,
    )
    assert peak_bytes < BLOCK_BYTES / 4


@pytest.mark.parametrize(
    "slice_bytes, line_end", [(1, "\r\n"), (23, "\r\n"), (23, "\r")]
)
def test_reads_records_spanning_slice_and_block_boundaries(
    tmp_path, monkeypatch, slice_bytes, line_end
):
    monkeypatch.setattr(csv_records, "SLICE_BYTES", slice_bytes)
    rng = random.Random(5)
    path = tmp_path / "export.csv"
    records = []
    for row_id in range(100):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            [row_id, "".join(rng.choices('",\\\n\r é', k=rng.choice([1, 5, 40, 400])))]
        )
        records.append(buffer.getvalue().removesuffix("\r\n"))
    path.write_bytes(line_end.join(["id,note", *records]).encode())
    actual, in_quotes, record_offset, block_bytes = [], False, 0, 200
    for start in range(0, path.stat().st_size, block_bytes):
        block = as_batches(
            path=str(path), start=start, starts_inside=in_quotes, before=record_offset
        )
        actual += [
            row
            for batch in csv_records._read_record_batches(block_bytes, block)
            for row in batch.to_pylist()
        ]
        (summary,) = next(csv_records._summarize_blocks(block_bytes, block)).to_pylist()
        in_quotes, record_offset = (
            summary["ends_inside"][in_quotes],
            record_offset + summary["records"][in_quotes],
        )
    assert [(row["record_no"], row["record"]) for row in actual] == list(
        enumerate(records, 1)
    )


def test_reads_large_station_file_in_small_batches(tmp_path):
    path, num_records = tmp_path / "K1.csv", 500_000
    path.write_text("date,actual_mean_temp\n" + "2016-10-10,70\n" * num_records)
    block = as_batches(path=str(path), start=0, starts_inside=False, before=0)
    batches = list(csv_records._read_record_batches(BLOCK_BYTES, block))
    assert pa.Table.from_batches(batches)["record_no"].to_pylist() == list(
        range(1, num_records + 1)
    )
    assert max(batch["record"].nbytes for batch in batches) < 2 << 20
