"""Synthetic minority oversampling (SMOTE; Chawla, Bowyer, Hall and Kegelmeyer, 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.functions.values import seeded_fraction, seeded_hash
from rainlane.models.examples import count_classes
from rainlane.models.neighbours import with_nearest_neighbours
from rainlane.operators.city_days import CITY_DAY_KEYS
from rainlane.operators.frames import union_by_name
from rainlane.operators.ranking import with_row_number
from rainlane.operators.splitting import SEED

NUM_NEIGHBOURS = 5


def synthetic_rows(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    keys: Sequence[str] = CITY_DAY_KEYS,
    num_neighbours: int = NUM_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Generate minority samples that exactly balance preprocessed training data; none if the class has under two rows.

    Each sample is interpolated by a random fraction ``gap`` between a random minority row (the base) and
    one of its nearest neighbours in that class. ``keys`` identify both source rows.
    """
    num_neg, num_pos = count_classes(train_df, label_col)
    minority_label, minority_count = (1, num_pos) if num_pos < num_neg else (0, num_neg)
    num_synthetic = abs(num_neg - num_pos) if minority_count > 1 else 0
    vector = F.array(*features).cast("array<double>").alias("vector")
    minority_df = with_row_number(
        train_df.filter(F.col(label_col) == minority_label).select(*keys, vector),
        "id",
        keys,
    )

    samples_df = train_df.sparkSession.range(1, num_synthetic + 1).select(
        F.col("id").alias("sample_no"),
        (
            F.pmod(seeded_hash(seed, "base", "id"), F.lit(max(minority_count, 1))) + 1
        ).alias("base_id"),
        seeded_hash(seed, "neighbour", "id").alias("choice"),
        seeded_fraction(seed, "gap", "id").alias("gap"),
    )
    interpolated = F.zip_with(
        "base_vector",
        "neighbour_vector",
        lambda start, end: start + F.col("gap") * (end - start),
    )
    return (
        samples_df.join(
            _prefix_columns(
                "base", with_nearest_neighbours(minority_df, num_neighbours)
            ),
            "base_id",
        )
        .withColumn(
            "neighbour_id",
            F.expr("base_neighbours[int(pmod(choice, size(base_neighbours)))]"),
        )
        .join(_prefix_columns("neighbour", minority_df), "neighbour_id")
        .select(
            "sample_no",
            F.lit(minority_label).alias("label"),
            *[f"{prefix}_{key}" for prefix in ("base", "neighbour") for key in keys],
            "gap",
            interpolated.alias("features"),
        )
    )


def with_synthetic_rows(
    train_df: DataFrame,
    synthetic_df: DataFrame,
    features: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Union the training data with its :func:`synthetic_rows`. ``sample_no`` is null for the original rows."""
    columns = [
        F.col("features")[index].alias(name) for index, name in enumerate(features)
    ]
    return union_by_name(
        [
            train_df,
            synthetic_df.select("sample_no", F.col("label").alias(label_col), *columns),
        ]
    )


def _prefix_columns(prefix: str, df: DataFrame) -> DataFrame:
    return df.select([F.col(name).alias(f"{prefix}_{name}") for name in df.columns])
