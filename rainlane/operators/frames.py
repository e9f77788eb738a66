"""Small helpers for shaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class NoRowsError(ValueError):
    """Raised when no rows remain after a job's filters are applied."""


def require_rows(rows: DataFrame, message: str) -> DataFrame:
    """Return ``rows`` unchanged, or raise :class:`NoRowsError` if empty. The check stops at the first row."""
    if rows.isEmpty():
        raise NoRowsError(message)
    return rows


def available_columns(rows: DataFrame, candidates: Iterable[str]) -> list[str]:
    """Return the candidate columns that exist in ``rows``, preserving candidate order."""
    existing_columns = set(rows.columns)
    return [name for name in candidates if name in existing_columns]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select``, ``agg`` or ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack(
    rows: DataFrame, cases: Iterable[Mapping[str, Column]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per case. All cases must define the same columns."""
    return rows.select(*keep, _explode_cases(cases))


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, evaluating expensive expressions such as parsers only once per row.

    The optimizer inlines a projected expression into every filter that references it. It cannot push
    those filters through a generator, so wrapping the expressions in one prevents re-evaluation.
    """
    replaced = available_columns(rows, columns)
    return rows.select(
        F.expr(f"* EXCEPT ({', '.join(replaced)})" if replaced else "*"),
        _explode_cases([columns]),
    )


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that would use at most half the cluster's cores, before expensive per-row work.

    A large input already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append a single all-null row.

    Column statistics ignore it, but it ensures a report still has its rows when the input is empty.
    """
    return rows.unionByName(
        rows.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted constants, via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _explode_cases(cases: Iterable[Mapping[str, Column]]) -> Column:
    return F.inline(F.array(*[F.struct(*alias_columns(case)) for case in cases]))
