"""Column expressions shared by the readers, features and models.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values of the header line of the rating exports.
HEADER_USER = "user_id"
HEADER_BUSINESS = "business_id"

# A plain decimal number: digits with an optional fraction ('4', '4.0', '4.5').
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"

# As-of date for account age, and the length of a year in days.
AS_OF_DATE = "2022-01-01"
DAYS_PER_YEAR = 365.25


def trimmed(name: str) -> Column:
    """The column with leading and trailing white space removed."""
    return F.btrim(F.col(name), F.lit(" \t\n\r\x0b\x0c"))


def is_plain_decimal(c: Column) -> Column:
    """True when the (already trimmed) text is a plain decimal number."""
    return F.coalesce(c.rlike(PLAIN_DECIMAL), F.lit(False))


def parse_stars(c: Column) -> Column:
    """Stars text to double: null unless a plain decimal number in [1, 5]."""
    value = F.when(is_plain_decimal(c), c.try_cast("double"))
    return F.when((value >= 1.0) & (value <= 5.0), value)


def is_id(c: Column) -> Column:
    """A usable (trimmed) id: non-null and non-empty."""
    return c.isNotNull() & (F.length(c) > 0)


def is_header(user: Column, business: Column) -> Column:
    """The header words in the id fields."""
    return F.coalesce((user == HEADER_USER) | (business == HEADER_BUSINESS), F.lit(False))


def count_substring(c: Column, needle: str) -> Column:
    """Number of non-overlapping occurrences of a literal substring."""
    return (F.length(c) - F.length(F.replace(c, F.lit(needle), F.lit("")))) / F.lit(len(needle))


def count_20(c: Column) -> Column:
    """Occurrences of '20' in a delimited text (the final feature set's count)."""
    return count_substring(c, "20").cast("bigint")


def comma_tokens(c: Column) -> Column:
    """Number of commas plus one (the earlier feature sets' count)."""
    return (count_substring(c, ",") + F.lit(1)).cast("bigint")


def account_age(c: Column, as_of: str = AS_OF_DATE) -> Column:
    """Years from the date in the first ten characters to the as-of date."""
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    return F.datediff(F.to_date(F.lit(as_of)), day).cast("double") / F.lit(DAYS_PER_YEAR)


def map_total(c: Column) -> Column:
    """Sum of the values of a map; 0 for an empty map, null for a null map."""
    return F.aggregate(F.map_values(c), F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("bigint")))


def clamp(c: Column, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Bound a value to [lo, hi]; null stays null."""
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def snap_band(c: Column, lo: float = 2.5, hi: float = 2.75, value: float = 2.0) -> Column:
    """Replace values in the closed band [lo, hi] by a fixed value."""
    return F.when(c.between(lo, hi), F.lit(value)).otherwise(c)


def round12(c: Column) -> Column:
    """Weights rounded to 12 places, the precision at which weights tie."""
    return F.round(c, 12)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0 (zero variance)."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))
