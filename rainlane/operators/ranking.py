"""Exact running totals, row numbers and ranks over groups of any size.

A window function processes an entire group in a single task. These operators range-partition the rows
instead, sum each partition independently, and exchange only the partition totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from rainlane.operators.joins import join_lookup
from rainlane.workspace import materialize

# Positions up to this limit are looked up with a per-task top-N, which avoids a shuffle.
MAX_TOP_ROWS = 10_000


def with_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<col>_before`` (sum of the group's preceding rows) and ``<col>_total`` for each value column.

    ``order`` must be unique within a group; aggregate ties first if it is not. Range boundaries are
    sampled, so the partitioned data is materialized before it is read twice. The boundaries affect
    only load balancing, never the result.
    """
    group_cols = list(by) or ["_whole_table"]
    repartitioned_df = rows.repartitionByRange(*by, *order)
    partitioned_df = materialize(
        repartitioned_df.selectExpr(
            "*", "spark_partition_id() AS _slice", "true AS _whole_table"
        )
    )
    totals_df = partitioned_df.withColumns(
        _running_total_columns(
            value_cols, Window.partitionBy("_slice", *group_cols).orderBy(*order)
        )
    )
    if not partitioned_df.filter("_slice > 0").isEmpty():
        totals_df = _add_partition_offsets(
            totals_df, partitioned_df, value_cols, group_cols
        )
    return totals_df.drop("_slice", "_whole_table")


def with_row_number(
    rows: DataFrame, name: str, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number per group. ``order`` must be unique within a group."""
    counts_df = with_running_totals(
        rows.withColumn("_row", F.lit(1)), order, ["_row"], by
    )
    return counts_df.select(*rows.columns, (F.col("_row_before") + 1).alias(name))


def with_descending_rank(
    rows: DataFrame, name: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based rank per group by descending ``value``, with gaps after ties. Null values get a null rank."""
    rows = materialize(rows)
    value_counts_df = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count("*").alias("ties"))
    )
    cumulative_df = with_running_totals(value_counts_df, [F.desc(value)], ["ties"], by)
    ranks_df = cumulative_df.select(*by, value, (F.col("ties_before") + 1).alias(name))
    return join_lookup(rows, ranks_df, [*by, value]).select(*rows.columns, name)


def get_row_at(rows: DataFrame, position: int, order: Sequence[str]) -> Row:
    """Return the ``order`` columns of the row at a 1-based position in sort order."""
    keys_df = rows.select(*order)
    if position <= MAX_TOP_ROWS:
        return keys_df.orderBy(*order).offset(position - 1).first()
    numbered_df = with_row_number(keys_df, "_position", order)
    return numbered_df.filter(F.col("_position") == position).drop("_position").first()


def top_n_rows(
    rows: DataFrame, count: int, order: Sequence[Column], rank_col: str
) -> DataFrame:
    """Return the first ``count`` rows by ascending, non-null ``order`` values, with a 1-based rank.

    Each task computes a local top-N, so only ``count`` rows per task are shuffled.
    """
    top_df = rows.orderBy(*order).limit(count)
    sorted_entries = F.sort_array(
        F.collect_list(
            F.struct(F.struct(*order).alias("key"), F.struct("*").alias("row"))
        )
    )
    entries_df = top_df.agg(sorted_entries.alias("entries")).select(
        F.posexplode("entries").alias("position", "entry")
    )
    return entries_df.select("entry.row.*", (F.col("position") + 1).alias(rank_col))


def _running_total_columns(
    value_cols: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        f"{name}_{suffix}": F.coalesce(F.sum(name).over(frame), F.lit(0))
        for name in value_cols
        for suffix, frame in (("before", preceding_frame), ("total", full_frame))
    }


def _add_partition_offsets(
    totals_df: DataFrame,
    partitioned_df: DataFrame,
    value_cols: Sequence[str],
    group_cols: list[str],
) -> DataFrame:
    """Convert partition-local sums to global sums by adding each group's offsets from other partitions."""
    subtotals_df = partitioned_df.groupBy("_slice", *group_cols).agg(
        *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in value_cols]
    )
    join_key = F.struct("_slice", *group_cols).alias("_piece")
    offsets_df = (
        subtotals_df.withColumns(
            _running_total_columns(
                value_cols, Window.partitionBy(*group_cols).orderBy("_slice")
            )
        )
        .withColumn("_pieces", F.count("*").over(Window.partitionBy(*group_cols)))
        .filter("_pieces > 1")
        .select(
            join_key,
            F.struct(
                *[f"{name}_before" for name in value_cols],
                *[
                    F.expr(f"{name}_total - {name} AS {name}_total")
                    for name in value_cols
                ],
            ).alias("_carry"),
        )
    )
    # Only a partition's first and last groups can span partitions, so it has at most two offset rows to broadcast.
    joined_df = totals_df.select("*", join_key).join(
        F.broadcast(offsets_df), "_piece", "left"
    )
    sum_cols = [
        f"{name}_{suffix}" for name in value_cols for suffix in ("before", "total")
    ]
    adjusted_df = joined_df.withColumns(
        {name: F.expr(f"{name} + coalesce(_carry.{name}, 0)") for name in sum_cols}
    )
    return adjusted_df.drop("_piece", "_carry")
