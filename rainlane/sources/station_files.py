"""Read and write per-station weather files, named ``<station>.csv``, with one record per day.

Each file has its own header. Characters that are not valid in a file name are percent-encoded.
"""

import shutil
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.values import percent_decode
from rainlane.operators.frames import evaluate_once, union_by_name
from rainlane.sources.csv_files import (
    to_csv_field,
    to_struct_type,
    parse_csv_field,
    parse_record,
)
from rainlane.sources.csv_records import BLOCK_BYTES, read_headers, read_records
from rainlane.sources.folders import Folder, child
from rainlane.sources.tables import SCHEMAS
from rainlane.sources.task_files import BUFFER_BYTES, resolve_file_system, replacing
from rainlane.workspace import with_known_size

# Maps a column name to an alternative header accepted for it.
HEADER_ALIASES = {"obs_date": "date", "file_index": "index"}

_EMPTY_CODE_STEM = "%"
_MAX_STEM_LENGTH = 255 - len(".csv")


def read_station_files(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the folder's top-level ``*.csv`` files as one ``station_weather`` table, matching columns by name.

    Columns missing from a file are null. ``line_no`` defaults to the record's position after the header
    when the file does not provide it.

    Spark's CSV reader applies one header to all files, so each record is instead parsed by position and joined
    to its file's header. This takes a single scan regardless of the number of distinct headers, and large files
    are still split across tasks.
    """
    fields = [
        field
        for field in to_struct_type(SCHEMAS["station_weather"])
        if field.name != "station"
    ]
    # Recursive lookup disables partition discovery; files in subfolders are never opened.
    listing_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.csv", recursiveFileLookup=True)
        .load(folder)
    )
    files_df = listing_df.filter(
        ~Folder(spark, folder).relative_path().contains("/")
    ).select("path", "length")
    layouts_df = with_known_size(
        _resolve_file_layouts(read_headers(files_df), [field.name for field in fields])
    )
    max_width = layouts_df.agg(F.max("width")).first()[0] or 1
    padded = F.concat("record", F.repeat(F.lit(","), max_width - F.col("width")))
    records_df = read_records(files_df, block_bytes).join(layouts_df, "path", "left")
    parsed_df = evaluate_once(
        records_df, parsed=parse_record(padded, max_width)
    ).selectExpr("*", "array(parsed.*) AS cells")
    values = {
        field.name: parse_csv_field(
            F.get("cells", F.col(f"{field.name}_cell")), field.dataType
        )
        for field in fields
    }
    values["line_no"] = F.coalesce(values["line_no"], F.col("record_no"))
    return parsed_df.select(
        "station", *[value.alias(name) for name, value in values.items()]
    )


def write_station_files(
    df: DataFrame,
    folder: str,
    order: Column,
    omit_empty_columns: bool = False,
    also_for: DataFrame | None = None,
) -> None:
    """Write one CSV file per station, without the ``station`` column. Files for other stations are left untouched.

    With ``omit_empty_columns``, each file omits the columns that are entirely null for its station.
    Stations in ``also_for`` get a file even if they have no rows. Raises before any file is written if
    a station code fails :func:`fits_file_name_limit`.
    """
    dtypes = dict(df.drop("station").dtypes)
    mask_sql = ", ".join(
        f"count({name}) > 0" if omit_empty_columns else "true" for name in dtypes
    )
    combined_df = (
        df if also_for is None else union_by_name([df, also_for.select("station")])
    )
    station = F.col("station")
    file_name_error = F.raise_error(
        F.concat_ws(" ", F.lit("No file can be named after the station"), station)
    )
    file = F.when(
        fits_file_name_limit(station), F.concat(file_stem(station), F.lit(".csv"))
    ).otherwise(file_name_error)
    layouts_df = with_known_size(
        combined_df.groupBy("station")
        .agg(F.expr(f"array({mask_sql}) AS kept"))
        .withColumn("file", file)
    )

    def to_csv_line(cells: list[Column]) -> Column:
        return F.concat_ws(
            ",",
            *[F.when(F.col("kept")[index], cell) for index, cell in enumerate(cells)],
        ).alias("line")

    headers_df = layouts_df.select(
        "file", F.lit(0).alias("part"), to_csv_line([F.lit(name) for name in dtypes])
    )
    records_df = df.join(layouts_df, "station", "left").select(
        "file",
        F.lit(1).alias("part"),
        order.alias("rank"),
        to_csv_line([to_csv_field(*column) for column in dtypes.items()]),
    )
    _write_lines(union_by_name([records_df, headers_df]), folder)


def fits_file_name_limit(station: Column) -> Column:
    """Return whether the encoded station code fits the file name length limit."""
    return F.length(file_stem(station)) <= _MAX_STEM_LENGTH


def file_stem(station: Column) -> Column:
    """Percent-encode a station code, including characters that Spark treats as a hidden-file prefix or a glob."""
    stem = F.url_encode(station)
    for pattern, escape in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"\A\.", "%2E"),
        (r"\A_", "%5F"),
        (r"\A\z", _EMPTY_CODE_STEM),
    ):
        stem = F.regexp_replace(stem, pattern, escape)
    return stem


def _write_lines(lines_df: DataFrame, path: str) -> None:
    """Sort the lines globally, write a part file per task and output file, then concatenate each file's parts.

    Only the final byte copy is serial for each file, regardless of how many rows its station has.
    """
    folder = Folder(lines_df.sparkSession, path)
    sort_keys = ("file", "part", "rank", "line")
    with folder.temporary() as temp_dir:
        sorted_df = (
            lines_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("file", "line")
        )
        write_fn = partial(_write_part_files, child(folder.location, temp_dir))
        parts_df = sorted_df.mapInArrow(
            write_fn, "file string, task bigint, piece string"
        )
        # File rows are small but expensive to process, so set the partition count to prevent AQE coalescing.
        repartitioned_df = parts_df.repartition(
            lines_df.sparkSession.sparkContext.defaultParallelism, "file"
        )
        files_df = repartitioned_df.groupBy("file").agg(
            F.expr("sort_array(collect_list(struct(task, piece))).piece AS pieces")
        )
        files_df.mapInArrow(
            partial(_merge_part_files, folder.location), "file string"
        ).count()
    folder.mark_finished()


def _write_part_files(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def split_batches_by_file() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["file"]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))

    fs, root = resolve_file_system(location)
    for name, chunks in groupby(
        split_batches_by_file(), lambda chunk: chunk["file"][0].as_py()
    ):
        part_path = f"{root}/{uuid.uuid4().hex}"
        with fs.open_output_stream(part_path) as file:
            file.writelines(
                "\n".join([*chunk["line"].to_numpy(zero_copy_only=False), ""]).encode()
                for chunk in chunks
            )
        yield pa.record_batch(
            {
                "file": [name],
                "task": [TaskContext.get().partitionId()],
                "piece": [part_path],
            }
        )


def _merge_part_files(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_file_system(location)
    for batch in batches:
        for name, part_paths in zip(
            batch["file"].to_pylist(), batch["pieces"].to_pylist()
        ):
            with replacing(fs, f"{root}/{name}") as file:
                for part_path in part_paths:
                    with fs.open_input_stream(part_path) as source:
                        shutil.copyfileobj(source, file, BUFFER_BYTES)
        yield batch.select(["file"])


def _resolve_file_layouts(headers_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each file's station, its field count, and the field index of each column."""
    stem = F.regexp_extract("path", r"([^/]*)\.csv\z", 1)
    field_indexes = [
        F.expr(
            f"int(coalesce(nullif(array_position(names, '{name}'), 0), "
            f"array_position(names, '{HEADER_ALIASES.get(name, name)}'))) - 1 AS {name}_cell"
        )
        for name in columns
    ]
    station = F.when(stem == _EMPTY_CODE_STEM, "").otherwise(percent_decode(stem))
    return headers_df.select(
        "path", station.alias("station"), F.size("names").alias("width"), *field_indexes
    )
