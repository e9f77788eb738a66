"""Split CSV files into records in parallel, even when quoted fields contain line breaks.

Spark's multiline reader uses one task per file. This module splits files into line-aligned blocks instead.
The first pass counts the records per block in multi-block files for both initial quote states (inside and
outside a quoted field), then propagates the state across blocks to resolve which applies. The second pass
reads the complete records that start in each block. Only one row per block is shuffled, and field parsing is
left to Spark. Both passes stream blocks in small slices, so task memory depends on the longest record rather
than on block or file size.
"""

import csv
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice, tee

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.sources.task_files import resolve_file_system

BLOCK_BYTES = 32 << 20
SLICE_BYTES = 1 << 20

# Match complete fields followed by an unclosed quoted field. A quote is special only at the start of a field.
_REST_OF_QUOTED = r'(?:[^"]|"")*'
_REST_OF_FIELD = r'(?:[^",][^,]*)?,'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_REST_OF_QUOTED}")?{_REST_OF_FIELD})*"{_REST_OF_QUOTED}'
)
# Match lines that end inside quotes. The first pattern assumes the line starts outside quotes, the second inside.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"^{_UNCLOSED_QUOTE_PATTERN}$",
    rf'^{_REST_OF_QUOTED}(?:"{_REST_OF_FIELD}{_UNCLOSED_QUOTE_PATTERN})?$',
)


def column_name(header: str) -> str:
    """Convert a header to snake case, e.g. ``Start_Time`` to ``start_time``, ``MedianIncome`` to ``median_income``."""
    return re.sub(r"\W+|(?<=[a-z])(?=[A-Z])", "_", header.strip()).lower().strip("_")


def read_headers(files_df: DataFrame) -> DataFrame:
    """Return each file's ``path`` and column ``names``, normalised with :func:`column_name`."""
    return files_df.select("path").mapInArrow(
        _read_header_batches, "path string, names array<string>"
    )


def read_records(files_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each ``record`` after the header, with its ``path`` and ``record_no``.

    ``files_df`` must have ``path`` and ``length`` columns. Records end in LF or CRLF, or in a bare CR if the
    file's header does. Empty lines count towards ``record_no`` but are not returned.
    """
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // block_bytes,
    )
    first_blocks_df = files_df.selectExpr(
        "path", "0L AS start", "false AS starts_inside", "0L AS before"
    )
    non_final_blocks_df = files_df.filter(F.col("length") > block_bytes).selectExpr(
        "path",
        f"explode(sequence(0L, length - {block_bytes} - 1, {block_bytes})) AS start",
    )
    schema = (
        "path string, start bigint, ends_inside array<boolean>, records array<bigint>"
    )
    summaries_df = non_final_blocks_df.repartition(
        num_partitions, "path", "start"
    ).mapInArrow(partial(_summarize_blocks, block_bytes), schema)
    # A block resets, preserves or toggles the quote state, so only the blocks since the last reset matter.
    window_sql = "OVER (PARTITION BY path ORDER BY start)"
    toggles_at_reset = f"max(if(ends_inside[0] = ends_inside[1], turns - int(ends_inside[0]), 0)) {window_sql}"
    later_blocks_df = (
        summaries_df.selectExpr("*", f"sum(int(ends_inside[0])) {window_sql} AS turns")
        .selectExpr("*", f"(turns - {toggles_at_reset}) % 2 = 1 AS inside")
        .selectExpr("*", f"records[int(lag(inside, 1, false) {window_sql})] AS own")
        .selectExpr(
            "path", f"start + {block_bytes}", "inside", f"sum(own) {window_sql}"
        )
    )
    blocks_df = (
        first_blocks_df.union(later_blocks_df)
        if total_bytes > block_bytes
        else first_blocks_df
    )
    schema = "path string, record_no bigint, record string"
    return blocks_df.repartition(num_partitions, "path", "start").mapInArrow(
        partial(_read_record_batches, block_bytes), schema
    )


class _CsvFile:
    """Reader for an open CSV file that parses the ``header`` and detects the line terminator from it."""

    def __init__(self, file: io.BufferedReader):
        self._file = file
        text = io.TextIOWrapper(file, "utf-8-sig", errors="replace", newline="")
        lines, lines_copy = tee(text)
        reader = csv.reader(lines)
        self.header = next(reader, [])
        self.line_end = (
            "\r"
            if "".join(islice(lines_copy, reader.line_num)).endswith("\r")
            else "\n"
        )
        text.detach()

    def block_lines(self, start: int, size: int) -> Iterator[pa.Array]:
        """Yield the lines that start within a byte range, one slice at a time."""
        self._file.seek(max(start - 1, 0))
        size -= len(self._to_line_end()) - 1 if start else 0
        while size > 0 and (chunk := self._file.read(min(size, SLICE_BYTES))):
            text = self._to_line_end(chunk)
            size -= len(text)
            yield self._split(text)

    def block_records(
        self, start: int, size: int, in_quotes: bool
    ) -> Iterator[pa.Array]:
        """Yield slices of the records that start within a byte range. ``in_quotes`` is the initial quote state."""
        # Buffer each slice until the next record starts, because its last record may span slices.
        pending, pending_starts = [], None
        for lines in self.block_lines(start, size):
            states = _quote_states(lines)[int(in_quotes)]
            record_starts = np.flatnonzero(~states[:-1])
            in_quotes = states[-1]
            if len(record_starts):
                if pending:
                    yield self._join(
                        [*pending, lines[: record_starts[0]]], pending_starts
                    )
                pending, pending_starts = [lines], record_starts
            elif pending:
                pending.append(lines)
        if pending:
            yield self._join(
                [*pending, *self.rest_of_record()] if in_quotes else pending,
                pending_starts,
            )

    def rest_of_record(self) -> Iterator[pa.Array]:
        """Yield lines up to and including the first one that ends outside a quoted field."""
        while len(line := self._split(self._to_line_end())):
            yield line
            if not _quote_states(line)[1, 1]:
                return

    def _to_line_end(self, prefix: bytes = b"") -> bytes:
        parts = [prefix]
        terminator = self.line_end.encode()
        while not parts[-1].endswith(terminator) and (lookahead := self._file.peek()):
            parts.append(
                self._file.read(lookahead.find(terminator) + 1 or len(lookahead))
            )
        return b"".join(parts)

    def _split(self, text: bytes) -> pa.Array:
        decoded = (
            [text.decode(errors="replace").removesuffix(self.line_end)] if text else []
        )
        return pc.split_pattern(pa.array(decoded, pa.string()), self.line_end).flatten()

    def _join(self, parts: list[pa.Array], record_starts: np.ndarray) -> pa.Array:
        lines = pa.concat_arrays(parts)
        grouped = pa.ListArray.from_arrays(
            np.append(record_starts, len(lines)).astype(np.int32), lines
        )
        return pc.utf8_rtrim(pc.binary_join(grouped, self.line_end), "\r")


@contextmanager
def _open_csv(location: str) -> Iterator[_CsvFile]:
    fs, path = resolve_file_system(location)
    with io.BufferedReader(fs.open_input_file(path)) as file:
        yield _CsvFile(file)


def _read_header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_column_names(path: str) -> list[str]:
        with _open_csv(path) as file:
            return [column_name(header) for header in file.header]

    for batch in batches:
        yield batch.append_column(
            "names",
            pa.array(
                map(read_column_names, batch["path"].to_pylist()), pa.list_(pa.string())
            ),
        )


def _summarize_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        in_quotes = np.array([False, True])
        record_counts = np.zeros(2, int)
        with _open_csv(block["path"]) as file:
            for lines in file.block_lines(block["start"], block_bytes):
                states = _quote_states(lines)[in_quotes.astype(int)]
                in_quotes, record_counts = states[:, -1], record_counts + (
                    ~states[:, :-1]
                ).sum(axis=1)
        yield pa.RecordBatch.from_pylist(
            [
                block
                | {"ends_inside": in_quotes.tolist(), "records": record_counts.tolist()}
            ]
        )


def _read_record_batches(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        path = block["path"]
        record_offset = block["before"]
        with _open_csv(path) as file:
            for records in file.block_records(
                block["start"], block_bytes, block["starts_inside"]
            ):
                record_numbers = record_offset + np.arange(len(records))
                record_offset += len(records)
                rows = pa.record_batch(
                    {
                        "path": pa.repeat(path, len(records)),
                        "record_no": record_numbers,
                        "record": records,
                    }
                )
                yield rows.filter(
                    pc.and_(pc.not_equal(records, ""), record_numbers > 0)
                )


def _quote_states(lines: pa.Array) -> np.ndarray:
    """Return whether a quoted field is open before each line and after the last one.

    Row 0 assumes the input starts outside quotes, and row 1 assumes it starts inside.
    """
    quoted_indices = np.flatnonzero(pc.match_substring(lines, '"'))
    from_outside = np.zeros(len(lines) + 1, bool)
    from_inside = np.ones(len(lines) + 1, bool)
    if len(quoted_indices):
        for ends_in_quotes, pattern in zip(
            (from_outside, from_inside), _ENDS_IN_QUOTES_PATTERNS
        ):
            ends_in_quotes[quoted_indices + 1] = pc.match_substring_regex(
                lines.take(quoted_indices), pattern
            )
    resets = from_outside == from_inside
    toggles = np.cumsum(from_outside)
    states = (
        toggles - np.maximum.accumulate((toggles - from_outside) * resets)
    ) % 2 == 1
    return np.stack([states, states == np.logical_or.accumulate(resets)])
