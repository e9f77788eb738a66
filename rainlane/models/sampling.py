"""Random sampling for forest training, using Spark's samplers on examples with a materialized partition layout.

The Java API samplers are seeded the same way as MLlib's, so a given seed produces the same forest in both
implementations. PySpark's samplers would select different rows and are much slower.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A lap is one cycle of marker values. It must be short enough for a marker to fit in a byte, and long enough
# that every lap has a sampled marker: the probability of an empty lap is below 1e-55.
_SHORTEST_LAP, _LONGEST_LAP = 128, 256
_MARKS_PER_STEP = 65_536
_ROWS_PER_TILE = 128
_COUNTS_SCHEMA = pa.schema(
    {"part": pa.int64(), "tree": pa.int64(), "counts": pa.binary()}
)


class FeatureSampler:
    """Samples the candidate features for each node of a forest, level by level.

    Nodes take their seeds from one generator, so their order matters. As in MLlib, trees follow Scala map iteration
    order, and each level visits the previous level's children in reverse.
    """

    def __init__(self, spark: SparkSession, num_features: int, seed: int):
        self._spark, self._features = spark, num_features
        self._next_seed = spark._jvm.java.util.Random(seed).nextLong
        self._parents: dict[int, list[int]] = {}

    def next_level(self, is_active: np.ndarray) -> np.ndarray:
        """Return feature subsets indexed by tree and node. Only nodes flagged in ``is_active`` are sampled."""
        nodes = [(tree, 0) for tree in range(len(is_active))]
        if self._parents:
            tree_map = self._spark._jvm.PythonUtils.toScalaMap(
                dict.fromkeys(sorted(self._parents), 0)
            )
            trees = map(int, tree_map.keys().mkString(",").split(","))
            nodes = [
                (tree, 2 * parent + side)
                for tree in trees
                for parent in self._parents[tree]
                for side in (0, 1)
            ]
        nodes = [node for node in reversed(nodes) if is_active[node]]
        subsets, self._parents = (
            np.zeros((*is_active.shape, features_per_node(self._features)), int),
            {},
        )
        for (tree, node), features in zip(nodes, self._reservoirs(len(nodes))):
            subsets[tree, node] = features
            self._parents.setdefault(tree, []).append(node)
        return subsets

    def _reservoirs(self, num_samples: int) -> np.ndarray:
        """Draw ``num_samples`` reservoir samples of the features (Vitter, 1985), each with its own seed."""
        size = features_per_node(self._features)
        reservoirs = np.tile(np.arange(size), (num_samples, 1))
        remaining_features = range(size, self._features)
        if remaining_features:
            rand_sql = ", ".join(
                f"rand({self._next_seed()}L)" for _ in range(num_samples)
            )
            values_sql = ", ".join(map(str, remaining_features))
            for feature, random_values in self._spark.sql(
                f"SELECT *, array({rand_sql}) AS x FROM VALUES {values_sql}"
            ).collect():
                slots = (np.array(random_values) * (feature + 1)).astype(int)
                reservoirs[slots < size, slots[slots < size]] = feature
        return reservoirs


def features_per_node(num_features: int) -> int:
    """Return the number of candidate features per node of a classification tree."""
    return math.ceil(math.sqrt(num_features))


def sample_without_replacement(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample approximately ``fraction`` of the rows without replacement."""
    spark = df.sparkSession
    derived_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        seed
    ).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, derived_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def bootstrap_counts(df: DataFrame, num_trees: int, seed: int) -> DataFrame:
    """Return how many times each row is sampled, per partition (``part``) and ``tree``.

    ``counts`` holds one byte per row. It may be longer than the partition; rows beyond its end have a count of zero.
    The sampler emits an item once per draw. Its input is a one-byte marker for each row and tree, numbered in
    repeating cycles (laps), so a partition's draws reach Python as one byte string instead of one row per draw.
    """
    laps_per_row = math.ceil(num_trees / _LONGEST_LAP)
    lap_size = max(math.ceil(num_trees / laps_per_row), _SHORTEST_LAP)

    def decode_tree_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partition_id, markers in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            if not markers.as_buffer().size:
                continue
            counts = _count_draws(
                np.frombuffer(markers.as_buffer(), np.uint8), lap_size
            )
            for tree, tree_counts in enumerate(_transpose_counts(counts, num_trees)):
                yield pa.record_batch(
                    [[partition_id.as_py()], [tree], [tree_counts.tobytes()]],
                    schema=_COUNTS_SCHEMA,
                )

    spark, jvm = df.sparkSession, df.sparkSession._jvm
    encoders = jvm.org.apache.spark.sql.Encoders
    keys_rdd = getattr(
        df.select(F.explode(F.array_repeat(F.lit(0), laps_per_row)))._jdf, "as"
    )(encoders.INT()).javaRDD()
    marker_values = jvm.scala.Predef.wrapByteArray(bytes(range(lap_size))).toList()
    markers_rdd = (
        spark.sparkContext._jsc.sc()
        .parallelize(marker_values, 1, encoders.scalaByte().clsTag())
        .toJavaRDD()
    )
    sampled_rdd = (
        keys_rdd.cartesian(markers_rdd)
        .sampleByKey(True, {0: 1.0}, seed + 1)
        .values()
        .rdd()
        .glom()
    )
    sampled_df = DataFrame(
        spark._jsparkSession.createDataset(sampled_rdd, encoders.BINARY()).toDF(), spark
    )
    return sampled_df.select(F.spark_partition_id(), "value").mapInArrow(
        decode_tree_counts, "part long, tree long, counts binary"
    )


def _count_draws(markers: np.ndarray, lap_size: int) -> bytearray:
    """Count the draws of each index, given the sampled indices in ascending order modulo ``lap_size``."""
    counts = bytearray(1)
    for start in range(0, len(markers), _MARKS_PER_STEP):
        chunk = markers[start : start + _MARKS_PER_STEP]
        previous = np.concatenate(
            [[np.uint8((len(counts) - 1) % lap_size)], chunk[:-1]]
        )
        # uint8 wraps around at 256, so a delta that crosses a lap boundary is too large by 256 - lap_size.
        deltas = chunk - previous - (chunk < previous) * np.uint8(256 - lap_size)
        chunk_counts = np.bincount(deltas.astype(np.intp).cumsum())
        chunk_counts[0] += counts.pop()
        counts += chunk_counts.astype(np.uint8).tobytes()
    return counts


def _transpose_counts(counts: bytearray, num_trees: int) -> np.ndarray:
    """Transpose counts from (row, tree) to (tree, row) order. The input may omit trailing zeros.

    The transpose is tiled so that each count is loaded into the CPU cache only once.
    """
    flat = np.frombuffer(counts, np.uint8)
    num_rows = len(counts) // num_trees
    by_row = flat[: num_rows * num_trees].reshape(num_rows, num_trees)
    remainder = flat[num_rows * num_trees :]
    transposed = np.zeros((num_trees, num_rows + 1), np.uint8)
    for start in range(0, num_rows, _ROWS_PER_TILE):
        tile = by_row[start : start + _ROWS_PER_TILE]
        transposed[:, start : start + len(tile)] = tile.T
    transposed[: len(remainder), num_rows] = remainder
    return transposed
