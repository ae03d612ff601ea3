"""Column expressions used across the library.

All helpers return :class:`pyspark.sql.Column` objects built from Spark built-ins, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A month written exactly as yyyy-MM with a month from 01 to 12.
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_label(c: Column | str) -> Column:
    """Comparison form of a text label: trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """NULL for empty or all-blank strings, the value otherwise."""
    c = _col(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def month_key(c: Column | str) -> Column:
    """``yyyy-MM`` text to the integer ``yyyymm``; NULL when malformed."""
    c = _col(c)
    return F.when(
        c.rlike(MONTH_PATTERN),
        F.substring(c, 1, 4).cast("int") * 100 + F.substring(c, 6, 2).cast("int"),
    ).cast("int")


def repeated_keys(df: DataFrame, key: Column) -> DataFrame:
    """``_key``: the values of a hash ``key`` that occur in more than one row.

    Rows with another hash are unique in what was hashed, so a job that looks for copies can
    leave them where they are and shuffle only the hashes and the rest.
    """
    return df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1).select("_key")


def year_of(key: Column | str) -> Column:
    """Year of a ``yyyymm`` key."""
    return (_col(key) / 100).cast("int")


def month_of(key: Column | str) -> Column:
    """Calendar month of a ``yyyymm`` key."""
    return (_col(key) % 100).cast("int")


def months_apart(start_key: Column | str, end_key: Column | str) -> Column:
    """Month boundaries crossed from one ``yyyymm`` key to another; may be negative."""
    s, e = _col(start_key), _col(end_key)
    return (12 * (year_of(e) - year_of(s)) + (month_of(e) - month_of(s))).cast("int")


def digits_key(first: Column | str, second: Column | str, dtype: str) -> Column:
    """Key made of the decimal digits of ``first`` followed by those of ``second``.

    The warehouse keys population rows by year then borough id (2012 and 5 give 20125)
    and weather rows by month key then grid id.  The fixed-width prefix keeps them unique.
    NULL when either part is NULL.
    """
    return F.concat(_col(first).cast("string"), _col(second).cast("string")).cast(dtype)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that gives NULL instead of failing on a zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def utc_days(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 UTC of a timestamp, independent of the session zone."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_month_key(ts: Column | str) -> Column:
    """``yyyymm`` of the UTC calendar month of a timestamp."""
    d = F.date_from_unix_date(utc_days(ts))
    return (F.year(d) * 100 + F.month(d)).cast("int")
