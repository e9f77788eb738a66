"""Exact train/test splits and samples.

To avoid a global sort, each operator counts rows per date or hash bucket, finds the cutoff row,
and compares every row against it. Results are independent of partitioning and row order.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainlane.functions.values import seeded_hash
from rainlane.operators.city_days import CITY_KEYS, CITY_DAY_KEYS
from rainlane.operators.ranking import get_row_at
from rainlane.workspace import materialize, with_known_size

# Default training fraction and seed for all random sampling.
TRAIN_SHARE = 0.8
SEED = 42

# Row hashes are spread uniformly over 2 ** BUCKET_BITS buckets; only one bucket per stratum is sorted.
BUCKET_BITS = 16


def chronological_split(
    df: DataFrame, share: float = TRAIN_SHARE, tiebreak_cols: Sequence[str] = CITY_KEYS
) -> DataFrame:
    """Add ``split``: ``train`` for the earliest ``share`` of rows, rounded down, and ``test`` for the rest.

    ``date`` and ``tiebreak_cols`` must form a unique, non-null key. One date may span both splits.
    """
    df = materialize(df)
    # Safe to collect: one row per calendar day, regardless of table size.
    date_counts = sorted(df.groupBy("date").count().collect())
    remaining = int(sum(count for _, count in date_counts) * _to_fraction(share))
    is_train = F.lit(False)
    for day, count in date_counts:
        if 0 < remaining <= count:
            cutoff_row = get_row_at(
                df.filter(F.col("date") == day), remaining, tiebreak_cols
            )
            cutoff_key = F.struct(
                *[F.lit(cutoff_row[name]).alias(name) for name in tiebreak_cols]
            )
            is_train = (F.col("date") < day) | (
                (F.col("date") == day) & (F.struct(*tiebreak_cols) <= cutoff_key)
            )
        remaining -= count
    return df.withColumn("split", _split_label(is_train))


def stratified_split(
    df: DataFrame,
    label_col: str,
    share: float = TRAIN_SHARE,
    seed: int = SEED,
    keys: Sequence[str] = CITY_DAY_KEYS,
) -> DataFrame:
    """Add ``split``: ``train`` for a random ``share`` of each class, rounded down, and ``test`` for the rest."""
    fraction = _to_fraction(share)
    train_size = F.expr(f"size * {fraction.numerator} div {fraction.denominator}")
    flagged_df = _mark_stratified_sample(
        df, label_col, train_size, seeded_hash(seed, "split", *keys), keys
    )
    return flagged_df.select(
        *df.columns, _split_label(F.col("is_drawn")).alias("split")
    )


def sample_per_cohort(
    df: DataFrame,
    cohort_col: str,
    size: int,
    seed: int = SEED,
    keys: Sequence[str] = CITY_DAY_KEYS,
) -> DataFrame:
    """Sample ``size`` rows per cohort (all rows if fewer) without replacement, numbered by ``draw_no``."""
    sample_size = F.least("size", F.lit(size))
    sampled_df = _mark_stratified_sample(
        df, cohort_col, sample_size, seeded_hash(seed, "sample", *keys), keys
    ).filter("is_drawn")
    draw_no = (
        F.row_number()
        .over(Window.partitionBy(cohort_col).orderBy("lot"))
        .alias("draw_no")
    )
    return sampled_df.select(*df.columns, draw_no)


def class_balance(df: DataFrame, label_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute each class's ``row_count``, ``share`` of rows and balanced class ``weight``."""
    class_counts_df = df.groupBy(*by, label_col).agg(F.count("*").alias("row_count"))
    group_totals_df = class_counts_df.groupBy(*by).agg(
        F.sum("row_count").alias("size"),
        F.collect_list(F.struct(label_col, "row_count")).alias("classes"),
    )
    return group_totals_df.select("*", F.inline("classes")).selectExpr(
        *by,
        label_col,
        "row_count",
        "row_count / size AS share",
        "size / (size(classes) * row_count) AS weight",
    )


def split_summary(df: DataFrame, label_col: str) -> DataFrame:
    """Summarize each split's date range, size and 0/1 label shares, with balanced class weights for ``train``."""
    split_stats_df = df.groupBy("split").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("row_count"),
        F.count_if(F.col(label_col) == 1).alias("positive"),
        F.count_if(F.col(label_col) == 0).alias("negative"),
    )
    classes = ("positive", "negative")
    weight_template = "CASE WHEN split = 'train' THEN try_divide(row_count, (sign(positive) + sign(negative)) * {0}) END"
    return split_stats_df.selectExpr(
        "* EXCEPT (positive, negative)",
        *[f"{name} / row_count AS {name}_share" for name in classes],
        *[f"{weight_template.format(name)} AS {name}_weight" for name in classes],
    )


def _mark_stratified_sample(
    df: DataFrame,
    stratum_col: str,
    sample_size: Column,
    row_hash: Column,
    keys: Sequence[str],
) -> DataFrame:
    """Add a random sort key, ``lot``, and flag the first ``sample_size`` rows per stratum as ``is_drawn``.

    ``sample_size`` is an expression over ``size``, the stratum's row count.
    """
    bucketed_df = materialize(df).withColumns(
        {
            "_stratum": F.struct(stratum_col),
            "_bucket": F.shiftright(row_hash, 64 - BUCKET_BITS),
            "lot": F.struct(row_hash.alias("chance"), *keys),
        }
    )
    stratum_window = Window.partitionBy("_stratum")
    cutoff_buckets_df = (
        bucketed_df.groupBy("_stratum", "_bucket")
        .count()
        .withColumn("size", F.sum("count").over(stratum_window))
        .withColumn(
            "_place",
            sample_size
            - F.sum("count").over(stratum_window.orderBy("_bucket"))
            + F.col("count"),
        )
        .filter("_place BETWEEN 1 AND count")
        .select("_stratum", "_bucket", "_place")
    )
    cutoff_keys_df = (
        bucketed_df.join(with_known_size(cutoff_buckets_df), ["_stratum", "_bucket"])
        .withColumn(
            "_position",
            F.row_number().over(
                Window.partitionBy("_stratum", "_bucket").orderBy("lot")
            ),
        )
        .filter("_position = _place")
        .selectExpr("_stratum", "lot AS _last_lot")
    )
    joined_df = bucketed_df.join(with_known_size(cutoff_keys_df), "_stratum", "left")
    return joined_df.withColumn("is_drawn", F.expr("(lot <= _last_lot) IS TRUE"))


def _to_fraction(share: float) -> Fraction:
    if not 0 <= share <= 1:
        raise ValueError("The train share must lie between 0 and 1")
    return Fraction(share).limit_denominator(100_000)


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test")
