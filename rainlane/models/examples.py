"""Convert preprocessed training rows to MLlib's input format."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.operators.frames import alias_columns
from rainlane.workspace import materialize

FEATURES_COL = "_feature_vector"

# Limit partition size so that a task can hold a forest's per-tree state in memory.
MAX_ROWS_PER_TASK = 200_000


def count_classes(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(
        df.agg(
            F.count_if(F.col(label_col) == 0), F.count_if(F.col(label_col) == 1)
        ).first()
    )


def balanced_weight(label_col: str, num_negative: int, num_positive: int) -> Column:
    """Return a sample weight column that gives each class half of the total weight."""
    return (
        (num_negative + num_positive)
        / 2
        / F.when(F.col(label_col) == 1, num_positive).otherwise(num_negative)
    )


def build_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    """Build the stage that assembles the feature columns into ``FEATURES_COL``."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURES_COL)


def task_count(num_rows: int, min_rows_per_task: int) -> int:
    """Return the task count for ``num_rows`` rows. MLlib makes many passes, so each task must justify its overhead.

    Task count and rows per task grow at the same rate, up to ``MAX_ROWS_PER_TASK`` rows. The result is
    independent of cluster size, because bootstrap samples are drawn per task.
    """
    return max(
        math.isqrt(2 * num_rows // min_rows_per_task) + 1,
        math.ceil(num_rows / MAX_ROWS_PER_TASK),
    )


def prepare_examples(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight: Column,
    num_partitions: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """Materialize the features, ``label`` and ``weight`` in a deterministic layout and add ``FEATURES_COL``.

    Bootstrap samples are drawn by row position, so a retried task must see the same rows in the
    same order.
    """
    columns = {
        "label": F.col(label_col).cast("double"),
        "weight": weight,
        "_row": F.xxhash64("*"),
    }
    partitioned_df = (
        train_df.select(*feature_cols, *alias_columns(columns))
        .repartition(num_partitions, "_row")
        .sortWithinPartitions(*order, "_row")
    )
    return build_assembler(feature_cols).transform(materialize(partitioned_df))
