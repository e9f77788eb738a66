"""Write pages to WARC archives, read archives into a DataFrame of chunks, and write chunks back to archives.

Both reads and writes split payloads into rows keyed by record and chunk number. Tasks compress or hash
one chunk at a time, so memory usage is independent of record and archive size.

Executors open the archives through PyArrow, so the folder must be a shared mount, HDFS or an object store.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from gzip import BadGzipFile
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainlane.llm.arrays import SLICE_BYTES, iter_batch_slices
from rainlane.llm.frames import store
from rainlane.llm.warc_format import (
    CorruptArchiveError,
    compress_records,
    stream_chunks,
    verified,
    with_heads,
)
from rainlane.operators.joins import join_lookup
from rainlane.sources.folders import Folder
from rainlane.sources.task_files import resolve_file_system, replacing

CHUNK_BYTES = 64 << 10
MIN_REVISIT_BYTES = 100

CHUNKS_SCHEMA = """
    archive string, record_no bigint, record_id string, record_type string, original_id string, page_id bigint,
    url string, chunk_no bigint, is_last boolean, head binary, chunk binary, bytes_so_far bigint,
    digest_so_far string, error string"""

_BYTES_PER_CHUNK_ROW = 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to an empty folder, one archive per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` (nulls last) gets a
    response record and the duplicates get revisit records that refer to it. Null HTML becomes an empty payload,
    a null URL becomes ``about:blank``, and invalid URL characters are percent-encoded. The record ID is a hash
    of the three columns, so duplicate rows produce identical records. Other columns are ignored.
    """
    target = _require_empty_folder(pages.sparkSession, folder)
    _write_partitions(
        _build_chunk_rows(pages, min_revisit_bytes, chunk_bytes),
        target,
        partial(with_heads, date=date),
    )


def write_chunks(chunks: DataFrame, folder: str) -> None:
    """Write :func:`read_chunks` rows, given in any order, to an empty folder, preserving records byte for byte.

    Use this to filter or merge archives whose records do not fit in memory. Running digests are verified while
    writing, so a missing or modified chunk fails the write. Error rows are skipped.
    """
    key_cols = ["archive", "record_no"]
    valid_df = chunks.where("error IS NULL").select(
        *key_cols, "chunk_no", "is_last", "head", "chunk", "digest_so_far"
    )
    sorted_df = valid_df.repartition(*key_cols).sortWithinPartitions(
        *key_cols, "chunk_no"
    )
    _write_partitions(
        sorted_df, _require_empty_folder(chunks.sparkSession, folder), verified
    )


def read_chunks(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the payloads in a folder's ``.warc`` and ``.warc.gz`` files as ``CHUNKS_SCHEMA`` rows.

    Each chunk has the payload's cumulative size and running SHA-256 digest, so the last chunk describes the
    full payload. An empty payload produces one empty chunk. In ``strict`` mode, a corrupt archive fails the
    read with an error naming the file. Otherwise, the chunks before the corruption are returned, followed by
    one row with only ``archive`` and ``error`` set.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNKS_SCHEMA))

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            for row in _read_archive_chunks(archive, chunk_bytes, strict):
                rows.append(row | {"archive": archive})
                batch_bytes += (
                    len(row.get("head") or b"")
                    + len(row.get("chunk", b""))
                    + _BYTES_PER_CHUNK_ROW
                )
                if batch_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return archives.select("path").mapInArrow(read_archives, CHUNKS_SCHEMA)


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the ``payload_bytes`` and ``payload_digest`` computed on read.

    A revisit takes both values from its original response, along with that response's page ID as ``refers_to``.
    All three are null if the response is not in ``chunks``.
    """
    record_cols = ["page_id", "url", "record_type", "record_id", "archive", "record_no"]
    payload_exprs = ["bytes_so_far AS payload_bytes", "digest_so_far AS payload_digest"]
    records = store(
        chunks.where("is_last").selectExpr(*record_cols, "original_id", *payload_exprs)
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit).drop("original_id")
    originals = non_revisits.selectExpr(
        "record_id AS original_id",
        "payload_bytes",
        "payload_digest",
        "page_id AS refers_to",
    )
    revisits = records.where(is_revisit).select(*record_cols, "original_id")
    resolved = join_lookup(
        revisits, originals.dropDuplicates(["original_id"]), ["original_id"]
    ).drop("original_id")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _require_empty_folder(spark: SparkSession, folder: str) -> Folder:
    target = Folder(spark, folder)
    if any(target.matching("*")):
        raise FileExistsError(f"{folder} is not empty")
    target.make(".")
    return target


def _write_partitions(
    chunks: DataFrame,
    target: Folder,
    prepare: Callable[[Iterable[dict]], Iterator[dict]],
) -> None:
    """Write one archive per non-empty partition. Each record's chunks must be contiguous and in order."""
    location = target.location

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in iter_batch_slices(batch["chunk"])
            for row in batch[part].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        fs, root = resolve_file_system(location)
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        with replacing(fs, f"{root}/{filename}") as file:
            file.writelines(compress_records(prepare(chain([first_row], rows))))
        yield pa.record_batch({"archive": [filename]})

    chunks.mapInArrow(write_archive, "archive string").count()
    target.mark_finished()


def _build_chunk_rows(
    pages: DataFrame, min_revisit_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Split pages into ordered chunks, with header fields in the first's ``record``. Revisits get one empty chunk."""
    payloads = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    records = payloads.selectExpr(
        "*", "length(payload) AS size", "sha2(payload, 256) AS digest"
    ).withColumn(
        "name", F.expr("left(sha1(to_json(struct(page_id, url, digest))), 32)")
    )
    first_id = F.min(F.struct(F.isnull("page_id"), "page_id", "name"))["name"].alias(
        "first"
    )
    groups = (
        records.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_id, F.count("*").alias("pages"))
    )
    duplicates = store(groups.where("pages > 1").drop("pages"))
    joined = records.join(duplicates, "digest", "left").withColumn(
        "original", F.nullif("first", "name")
    )
    last_chunk_no = F.expr(
        f"if(original IS NULL, greatest(size - 1, 0) div {chunk_bytes}, 0)"
    )
    chunks = joined.withColumn("last", last_chunk_no).withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), "last"))
    )
    return chunks.selectExpr(
        "if(chunk_no = 0, struct(name, original, page_id, url, size, digest), NULL) AS record",
        "chunk_no",
        "chunk_no = last AS is_last",
        f"substring(payload, int(chunk_no * {chunk_bytes} + 1), if(original IS NULL, {chunk_bytes}, 0)) AS chunk",
    )


def _read_archive_chunks(
    archive: str, chunk_bytes: int, strict: bool
) -> Iterator[dict]:
    fs, path = resolve_file_system(archive)
    try:
        with fs.open_input_stream(path, compression=None) as file:
            yield from stream_chunks(file, chunk_bytes)
    except (CorruptArchiveError, BadGzipFile, EOFError, zlib.error) as error:
        if strict:
            raise CorruptArchiveError(f"{archive}: {error}") from error
        yield {"error": str(error)}
