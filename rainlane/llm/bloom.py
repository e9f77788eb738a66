"""A bounded-size Bloom filter for selecting candidate rows without shuffling the full dataset."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words per filter. The false positive rate is about 2% with 30 million keys.
FILTER_WORDS = 1 << 22


def build_bloom_filter(keys_df: DataFrame, num_words: int = FILTER_WORDS) -> DataFrame:
    """Build a Bloom filter from the 64-bit hashes in the ``key`` column and return its non-zero words."""
    word_index, bitmask = _place(F.col("key"), num_words)
    return keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bitmask).alias("bits")
    )


def probe_bloom_filter(
    df: DataFrame, key: Column, bloom_df: DataFrame, num_words: int = FILTER_WORDS
) -> DataFrame:
    """Add ``is_suspect``, which is true for every key in the filter and for occasional false positives."""
    word_index, bitmask = _place(key, num_words)
    joined_df = df.withColumn("word", word_index).join(
        F.broadcast(bloom_df), "word", "left"
    )
    return joined_df.withColumn(
        "is_suspect", F.col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    ).drop("word", "bits")


def _place(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bitmask. Each of the four bit positions comes from six of the key's high bits."""
    bit_positions = [
        F.shiftright(key, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    return F.pmod(key, F.lit(num_words)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
