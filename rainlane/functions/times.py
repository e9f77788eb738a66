"""Date and time expressions. All timestamps are local wall-clock times, independent of the session time zone."""

from collections.abc import Sequence
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Y-M-D with optional HH:MM:SS and fractional seconds. A plain cast would also accept "2019", "today" or a time zone.
TIME_PATTERN = (
    r"\A *+(?!0000)\d{4}-\d\d?+-\d\d?+(?:[ T]\d\d:\d\d:\d\d(?:\.\d++)?)? *+\z"
)

# Northern-hemisphere seasons in calendar order, three months each, starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Fall")

SATURDAY = 5


def is_valid_timestamp(col_name: str) -> Column:
    """Return whether a string column matches ``TIME_PATTERN`` and is a valid date and time."""
    # Fast path: nearly all values are YYYY-MM-DD HH:MM:SS. For castable strings, checking the
    # separator positions confirms that format at a tenth of the cost of the regex.
    seconds = ", ".join(f"':{second:02d}'" for second in range(60))
    value = f"string(`{col_name}`)"
    fast_check = (
        f"{value} >= '1' AND instr({value}, '-') = 5 AND instr({value}, ':') = 14"
    )
    is_well_formed = f"({fast_check} AND substring({value}, 17) IN ({seconds})) OR {value} RLIKE r'{TIME_PATTERN}'"
    return F.expr(
        f"({is_well_formed}) AND try_cast({value} AS timestamp_ntz) IS NOT NULL"
    )


def parse_timestamp(col_name: str, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a string column as ``timestamp_ntz``, truncated to microseconds; null if it cannot be parsed.

    Values that fail :func:`is_valid_timestamp` are tried against ``fallback_formats``, which are Spark datetime
    patterns such as ``M/d/yyyy H:mm``. Every operator accepts a pre-parsed column in place of the string.
    """
    parsed = F.when(
        is_valid_timestamp(col_name), F.expr(f"try_cast(`{col_name}` AS timestamp_ntz)")
    )
    return F.coalesce(
        parsed, *[_parse_format(col_name, pattern) for pattern in fallback_formats]
    )


def parse_date(col_name: str) -> Column:
    """Parse a string column as a date, with the same validation as :func:`parse_timestamp`."""
    return F.when(
        is_valid_timestamp(col_name), F.expr(f"try_cast(`{col_name}` AS date)")
    )


def in_years(date_col: Column, first_year: int, last_year: int) -> Column:
    """Return whether a date is in the inclusive year range, in a form that supports predicate pushdown."""
    return date_col.between(date(first_year, 1, 1), date(last_year, 12, 31))


def may_be_in_years(text: Column, first_year: int, last_year: int) -> Column:
    """Prefilter unparsed timestamps by year, with no false negatives, so that a scan can skip row groups."""
    return text.between(f"{first_year:04d}-", f"{last_year:04d}.") | text.startswith(
        " "
    )


def in_dates(col_name: str, dates: Iterable[date]) -> Column:
    """Build an ``IN`` predicate on a date column that can be pushed down to a Parquet scan."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"{col_name} IN ({date_literals or 'NULL'})")


def in_period(date_col: Column, start: date, end: date) -> Column:
    """Return whether ``start <= date_col < end``."""
    return (date_col >= start) & (date_col < end)


def season(month: Column) -> Column:
    """Map a month number to its season."""
    return F.get(F.lit(list(SEASONS)), (month % 12 / 3).cast("int"))


def is_weekend(date_col: Column) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(date_col) >= SATURDAY


def day_type(date_col: Column, is_holiday: Column) -> Column:
    """Classify a date as ``holiday``, ``weekend`` or ``weekday``. Holidays take precedence over weekends."""
    return (
        F.when(is_holiday == 1, "holiday")
        .when(is_weekend(date_col), "weekend")
        .otherwise("weekday")
    )


def format_unpadded_date(date_col: Column, separator: str = "-") -> Column:
    """Format a date without leading zeros, such as ``2014-7-1``."""
    return F.when(
        date_col.isNotNull(),
        F.concat_ws(
            separator, F.year(date_col), F.month(date_col), F.dayofmonth(date_col)
        ),
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Return the signed wall-clock duration from ``start`` to ``end`` in fractional minutes."""
    return (end - start).cast("decimal(18, 6)").cast("double") / 60


def _parse_format(col_name: str, pattern: str) -> Column:
    """Parse with ``pattern`` via UTC: Spark's null-on-error parsing needs a time zone, and UTC has no DST gaps."""
    instant = F.try_to_timestamp(F.concat(col_name, F.lit("Z")), F.lit(f"{pattern}X"))
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
