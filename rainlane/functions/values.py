"""Expressions for numbers, flags and validation rules. Missing values are always null, never NaN."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"

# Minimum severity, on a scale of 1 to 4, at which an accident is classified as severe.
HIGH_SEVERITY_THRESHOLD = 3


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.when(~F.isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed string of digits as an integer; null if invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a string in plain decimal notation as a double; null if invalid."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, leaving malformed strings unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def rate_per_100k(count: Column, population: Column) -> Column:
    """Compute the rate per 100,000 residents; null if the population is zero or null."""
    return F.try_divide(count, population) * 100_000


def list_violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of rules whose violation condition is true, in order; empty if none."""
    return F.concat_ws(
        ",", *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a deterministic, uniformly distributed 64-bit hash of the keys.

    Unlike ``rand``, it does not depend on partitioning or row order, so a task retried after
    executor loss produces the same values. Different salts give independent hashes.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def seeded_fraction(seed: int, salt: str, *keys: Column | str) -> Column:
    """Scale :func:`seeded_hash` to a double in ``[0, 1)``."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(2**53)
