"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainlane.operators.frames import alias_columns
from rainlane.sources.folders import Folder, child
from rainlane.sources.parquet_files import store_parquet
from rainlane.workspace import unique_work_path

Built = TypeVar("Built")
Materializer = Callable[[DataFrame], DataFrame]

# Byte budget for the text sample that a single task fits a model on.
SAMPLE_BYTES = 64 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return ``text`` in a form Python can decode: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def wrap_row(rows: DataFrame, *excluded_columns: str) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    names = [name for name in rows.columns if name.lower() not in excluded_columns]
    return F.struct(
        *[F.col("`" + name.replace("`", "``") + "`") for name in names]
    ).alias("row")


def unwrap_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_columns``, which replace any fields of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in names],
        *alias_columns(extra_columns)
    )


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, by default in the shared work directory, where it survives executor loss.

    Spark deletes the write's shuffle files as soon as it finishes, instead of waiting for garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        return store_parquet(
            rows, path or unique_work_path(rows.sparkSession, "corpus")
        )
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize_with_row_ids(
    rows: DataFrame, materialize: Materializer = store
) -> DataFrame:
    """Materialize rows with a unique, stable ``row_no`` that distinguishes even identical rows."""
    return materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`store` whose tables are deleted when the context exits."""
    root = unique_work_path(spark, "scratch")
    with Folder(spark, root).temporary() as temp_dir:
        yield lambda rows: store(rows, child(root, temp_dir, uuid.uuid4().hex))


def broadcast_model(
    spark: SparkSession, model_bytes: bytes, load_model: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast a serialized model and return a function that tasks call to load it lazily with ``load_model``.

    Python workers reuse broadcast values across tasks, so the loaded model is cached per worker.
    """
    broadcast = spark.sparkContext.broadcast({"content": model_bytes})

    def get_model() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = load_model(broadcast.value["content"])
        return broadcast.value["built"]

    return get_model


def sample_texts(
    rows: DataFrame,
    group_column: str,
    fraction: Column,
    row_limit: int,
    byte_limit: int,
) -> DataFrame:
    """Deterministically sample a ``fraction`` of each group's distinct texts by text hash, ranking them in ``place``.

    A group's sample stops after ``row_limit`` texts, or with the text that reaches ``byte_limit``. Texts are
    never truncated.
    """
    sample_key = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(2**53)) / 2**53
    sampled = rows.filter(sample_key < fraction).select(group_column, "text").distinct()
    window = Window.partitionBy(group_column).orderBy(sample_key, "text")
    text_bytes = F.octet_length("text")
    ranked = sampled.withColumns(
        {
            "place": F.row_number().over(window),
            "before": F.sum(text_bytes).over(window) - text_bytes,
        }
    )
    return ranked.filter(
        (F.col("place") <= row_limit) & (F.col("before") < byte_limit)
    ).drop("before")
