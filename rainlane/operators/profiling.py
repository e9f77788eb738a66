"""Profile the columns of any table. Each operator scans its input once, regardless of the number of columns.

Null and NaN both count as missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType

from rainlane.operators.frames import append_null_row
from rainlane.operators.joins import join_group_stats
from rainlane.operators.quantiles import (
    QUARTILES,
    weighted_mean,
    quartiles,
    cumulative_value_counts,
    value_counts,
)
from rainlane.operators.ranking import with_running_totals
from rainlane.workspace import materialize


def column_value_exprs(rows: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return a SQL expression per column that converts NaN to null and dates to days since the Unix epoch."""
    templates = {
        "double": "nanvl(`{}`, NULL)",
        "float": "nanvl(`{}`, NULL)",
        "date": "unix_date(`{}`)",
    }
    dtypes = dict(rows.dtypes)
    return {name: templates.get(dtypes[name], "`{}`").format(name) for name in columns}


def unpivot_columns(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot to long format: the ``by`` columns, ``column_name`` and ``value``. Dates become epoch days.

    Without grouping columns, every column gets a row even when the input is empty.
    """
    cast_exprs = [
        f"cast({expr} AS {as_type}) AS `{name}`"
        for name, expr in column_value_exprs(rows, columns).items()
    ]
    wide = rows.selectExpr(*by, *cast_exprs)
    return (wide if by else append_null_row(wide)).unpivot(
        list(by), None, "column_name", "value"
    )


def missingness(rows: DataFrame) -> DataFrame:
    """Return each column's type, non-null count and missing fraction, ranked from most to least missing."""
    value_exprs = column_value_exprs(rows, rows.columns)
    column_structs_sql = ", ".join(
        f"struct(count({value_exprs[name]}) AS non_null_count, '{name}' AS column_name, '{data_type}' AS data_type)"
        for name, data_type in rows.dtypes
    )
    counts = rows.selectExpr(
        "count(*) AS row_count", f"sort_array(array({column_structs_sql})) AS entries"
    )
    return counts.selectExpr(
        "row_count", "posexplode(entries) AS (position, entry)"
    ).selectExpr(
        "entry.column_name",
        "entry.data_type",
        "row_count",
        "entry.non_null_count",
        "try_divide(row_count - entry.non_null_count, row_count) AS missing_fraction",
        "position + 1 AS missing_rank",
    )


def numeric_profile(
    rows: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles. Defaults to all numeric and date columns."""
    columns = columns or [
        name for name in _columns_of_type(rows, NumericType, DateType) if name not in by
    ]
    group_keys = [*by, "column_name"]
    counts = value_counts(
        unpivot_columns(rows, columns, by), "value", group_keys
    ).withColumn("mass", F.expr("value * copies"))
    cumulative_counts = with_running_totals(
        counts, ["value"], ["copies", "mass"], group_keys
    )
    sum_of_squares = (
        "sum(copies * pow(value - try_divide(mass_total, copies_total), 2))"
    )
    stddev = F.expr(f"""CASE WHEN sum(copies) < 2 THEN NULL WHEN count(value) = 1 THEN 0
                 ELSE sqrt({sum_of_squares} / (sum(copies) - 1)) END""")
    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("copies").alias("value_count"),
        weighted_mean().alias("mean"),
        F.when(
            ~F.col("column_name").isin(_columns_of_type(rows, DateType)), stddev
        ).alias("std"),
        F.min("value").alias("min"),
        *quartiles(),
        F.max("value").alias("max"),
    )


def text_profile(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the non-null count, distinct count and mode (smallest value on a tie) of string columns."""
    unpivoted = unpivot_columns(
        rows, columns or _columns_of_type(rows, StringType), as_type="string"
    )
    mode_sql = "min(struct(-copies AS rarity, value)) FILTER (WHERE value IS NOT NULL)"
    return (
        value_counts(unpivoted, "value", ["column_name"])
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("value_count"),
            F.count("value").alias("distinct_count"),
            F.expr(mode_sql).alias("top"),
        )
        .selectExpr(
            "* EXCEPT (top)", "top.value AS top_value", "-top.rarity AS top_count"
        )
    )


def histograms(
    rows: DataFrame, columns: Sequence[str], num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in equal-width bins between each column's minimum and maximum, including empty bins.

    The last bin includes the maximum. A constant column uses a range of width 1 centred on its value.
    """
    group_keys = [*by, "column_name"]
    counts = materialize(
        value_counts(
            unpivot_columns(rows, columns, by).filter("value IS NOT NULL"),
            "value",
            group_keys,
        )
    )
    margin = "if(min(value) = max(value), 0.5D, 0)"
    bounds = counts.groupBy(*group_keys).agg(
        F.expr(f"min(value) - {margin} AS lo"), F.expr(f"max(value) + {margin} AS hi")
    )
    binned = join_group_stats(counts, bounds, group_keys).withColumn(
        "bin",
        F.expr(
            f"least(floor({num_bins} * (value - lo) / nullif(hi - lo, 0)), {num_bins - 1})"
        ),
    )
    bin_counts_sql = ", ".join(
        f"sum(if(bin = {index}, copies, 0))" for index in range(num_bins)
    )
    return (
        binned.groupBy(*group_keys, "lo", "hi")
        .agg(F.expr(f"array({bin_counts_sql}) AS tally"))
        .selectExpr("*", "posexplode(tally) AS (bin, value_count)")
        .selectExpr(
            *group_keys,
            "bin",
            f"lo + bin * (hi - lo) / {num_bins} AS bin_low",
            f"lo + (bin + 1) * (hi - lo) / {num_bins} AS bin_high",
            "value_count",
        )
    )


def box_stats(rows: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's ``size``, quartiles, whiskers (most extreme values within 1.5 IQR) and outlier count."""
    cumulative_counts = cumulative_value_counts(rows, value_col, by)
    group_quartiles = cumulative_counts.groupBy(*by).agg(*quartiles())
    is_inlier = "value BETWEEN q1 - 1.5D * (q3 - q1) AND q3 + 1.5D * (q3 - q1)"
    return (
        join_group_stats(cumulative_counts, group_quartiles, by)
        .groupBy(*by, F.col("copies_total").alias("size"), *QUARTILES)
        .agg(
            F.expr(f"min(value) FILTER (WHERE {is_inlier}) AS whisker_low"),
            F.expr(f"max(value) FILTER (WHERE {is_inlier}) AS whisker_high"),
            F.expr(f"sum(if({is_inlier}, 0, copies)) AS outlier_count"),
        )
    )


def _columns_of_type(rows: DataFrame, *types: type) -> list[str]:
    return [field.name for field in rows.schema if isinstance(field.dataType, types)]
