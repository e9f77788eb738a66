"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.workspace import materialize, with_known_size

# Number of salt buckets per hot key.
SALT_BUCKETS = 256
# A join key with more right-side rows than this is treated as a hot key.
HOT_MATCHES = 1024

_MAX_PARTITION_COUNT = 2**31 - 1


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table with one row per key.

    No join hint is used: Spark broadcasts the lookup only if its estimated or measured size is under the
    session's threshold. Otherwise both sides are shuffled and adaptive query execution (AQE) splits the
    skewed partitions. This requires each side to come directly from a shuffle, which is not the case for
    a lookup just grouped by the same keys. The ``coalesce`` merges no partitions; it discards the
    lookup's known output partitioning so that Spark inserts the shuffle.
    """
    return rows.join(lookup.coalesce(_MAX_PARTITION_COUNT), list(keys), how)


def join_group_stats(rows: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each row to its group's statistics. The join is null-safe, so null keys match each other."""
    group_key = F.struct(*by).alias("_group")
    return join_lookup(
        rows.select("*", group_key), stats.select("*", group_key).drop(*by), ["_group"]
    ).drop("_group")


def skew_left_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join with salting to handle skew on the right side, which AQE cannot split.

    A first pass over the join keys detects hot keys; if there are none, this is a plain join. Only right-side
    rows with hot keys are salted, and each left row is replicated only to the salt buckets its key occupies.
    Every replica has a match, so salting never produces more rows than the result contains.
    """
    keys = list(keys)
    key_counts = right.groupBy(*keys).agg(F.count("*").alias("_matches"))
    hot_keys = with_known_size(key_counts.filter(F.col("_matches") > HOT_MATCHES))
    if hot_keys.isEmpty():
        return rows.join(right, keys, "left")
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(SALT_BUCKETS))
    salted = materialize(
        right.join(hot_keys, keys, "left_semi").withColumn("_lane", salt)
    )
    unsalted = right.join(hot_keys, keys, "left_anti").withColumn("_lane", F.lit(0))
    salts_by_key = with_known_size(
        salted.groupBy(*keys).agg(F.collect_set("_lane").alias("_lane"))
    )
    replicated = rows.join(salts_by_key, keys, "left").withColumn(
        "_lane", F.expr("explode(coalesce(_lane, array(0)))")
    )
    return replicated.join(salted.unionByName(unsalted), [*keys, "_lane"], "left").drop(
        "_lane"
    )


def suffix_conflicting_columns(
    right: DataFrame, left: DataFrame, keys: Sequence[str], suffix: str
) -> DataFrame:
    """Append ``suffix`` to the columns of ``right`` that also exist in ``left``, excluding the join keys."""
    conflicts = set(right.columns) & set(left.columns) - set(keys)
    return (
        right.withColumnsRenamed({name: name + suffix for name in conflicts})
        if conflicts
        else right
    )
