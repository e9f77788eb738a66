"""Backfill an incremental job's output by replaying a table's history in arrival order.

The staged deliveries also track which rows have been delivered, so later runs deliver only new rows.
Delivered rows cannot be retracted, so the run fails if any have been updated or deleted in the source.
"""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainlane.functions.values import flag
from rainlane.operators.frames import union_by_name
from rainlane.sources.folders import SUCCESS_MARKER, Folder, child
from rainlane.sources.parquet_files import write_parquet
from rainlane.streaming.runner import read_parquet_stream
from rainlane.workspace import materialize

NUM_DELIVERIES = 3

_STATIC_DIGESTS_FILE = "_static_tables.json"


class ChangedInputError(ValueError):
    """Raised when an input no longer matches the data that a stored table was built from."""


def stage_new_rows(
    df: DataFrame, assign_delivery: Callable[[DataFrame], Column], path: str
) -> list[str]:
    """Stage rows that no earlier run has staged, partitioned by delivery number, and return all pending deliveries."""
    spark = df.sparkSession
    folder = Folder(df.sparkSession, path)
    run_dirs = [
        marker.rpartition("/")[0]
        for marker in folder.matching(f"waiting/*/{SUCCESS_MARKER}")
    ]
    folder.make("inbox")
    if run_dirs:
        reader = spark.read.schema(df.schema).option("recursiveFileLookup", True)
        staged_df = reader.parquet(
            *[child(path, name) for name in ("inbox", *run_dirs)]
        )
        if not staged_df.exceptAll(df).isEmpty():
            raise ChangedInputError(
                f"Rows delivered through {path} have changed or gone; use a new output folder"
            )
        df = materialize(df.exceptAll(staged_df))
    if not run_dirs or not df.isEmpty():
        run_dirs.append(f"waiting/{len(run_dirs):06d}")
        write_parquet(
            df.withColumn("delivery", assign_delivery(df)),
            child(path, run_dirs[-1]),
            "delivery",
        )
    split_paths = (
        name.rpartition("/delivery=")
        for name in folder.matching("waiting/*/delivery=*")
    )
    return [
        "".join(parts)
        for parts in sorted(split_paths, key=lambda p: (p[0], int(p[2])))
        if parts[0] in run_dirs
    ]


def require_unchanged(tables: Mapping[str, DataFrame], path: str) -> None:
    """Record a digest of each static table on the first run, and raise if a table has changed on a later run."""
    hash_dfs = [
        df.select(F.lit(name).alias("name"), F.xxhash64("*").alias("hash"))
        for name, df in tables.items()
    ]
    digests = dict(
        union_by_name(hash_dfs)
        .groupBy("name")
        .agg(F.expr("string(sum(hash::decimal(20)))"))
        .collect()
    )
    folder = Folder(hash_dfs[0].sparkSession, path)
    if not folder.has(_STATIC_DIGESTS_FILE):
        folder.write_text(_STATIC_DIGESTS_FILE, json.dumps(digests))
    stored_digests = json.loads(folder.read_text(_STATIC_DIGESTS_FILE))
    if changed_tables := [
        name for name in tables if stored_digests.get(name) != digests.get(name)
    ]:
        raise ChangedInputError(
            f"{', '.join(changed_tables)} changed since {path} was started; use a new output folder"
        )


def replay(
    df: DataFrame,
    arrival_order: Column,
    path: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Split new rows into roughly equal deliveries by the numeric ``arrival_order`` and stream them one at a time.

    The query stops after each delivery and restarts from its checkpoint, as a scheduled job would.
    An interrupted replay resumes where it left off.
    """

    def assign_delivery(new_df: DataFrame) -> Column:
        probabilities = [index / deliveries for index in range(1, deliveries)]
        bounds = new_df.select(arrival_order.alias("arrival")).approxQuantile(
            "arrival", probabilities, 0.01
        )
        return sum((flag(arrival_order > bound) for bound in bounds), F.lit(0))

    pending_deliveries = stage_new_rows(df, assign_delivery, path)
    folder = Folder(df.sparkSession, path)
    stream_df = read_parquet_stream(df.sparkSession, child(path, "inbox"), df.schema)
    for name in pending_deliveries:
        folder.move(
            name,
            child("inbox", name.removeprefix("waiting/").replace("/delivery=", "-")),
        )
        start_query(stream_df).awaitTermination()
    if not pending_deliveries:
        start_query(stream_df).awaitTermination()
