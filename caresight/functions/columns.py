"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Time arithmetic goes through ``unix_micros`` so results do not
depend on the session time zone: days, months and years are UTC calendar units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A plain decimal number: optional sign, digits with an optional fraction, '.' as separator.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# A diagnosis code written as one letter and three digits without its dot.
DOTLESS_DX_PATTERN = r"^([A-Z][0-9]{2})([0-9])$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: str | Column) -> Column:
    """Trim outer spaces and lower-case; empty stays empty."""
    return F.lower(F.trim(col(c)))


def norm_text_or_null(c: str | Column) -> Column:
    """Trim and lower-case; an empty result becomes null."""
    t = norm_text(c)
    return F.when(t != "", t)


def norm_code(c: str | Column) -> Column:
    """Catalogue form of a billing or lab code: trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def norm_dx(c: str | Column) -> Column:
    """Catalogue form of a diagnosis code.

    Trimmed and upper-cased; a letter followed by three digits gets the dot
    that belongs before its last digit (``k683`` becomes ``K68.3``).
    """
    u = norm_code(c)
    return F.regexp_replace(u, DOTLESS_DX_PATTERN, "$1.$2")


def parse_decimal(c: str | Column) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else null."""
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_day(ts))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional hours; null when either side is null."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / MICROS_PER_HOUR


def days_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional 24-hour days."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / MICROS_PER_DAY


def whole_years(birth: str | Column, on: str | Column) -> Column:
    """Completed years of age on a given day, null when the birth date is unknown.

    A birth date of 1900-01-01 means unknown; one after the day is an error.
    """
    b, d = col(birth), col(on)
    years = F.year(d) - F.year(b) - F.when(
        (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))), 1
    ).otherwise(0)
    return F.when(b.isNotNull() & (b != F.lit("1900-01-01").cast("date")) & (b <= d), years.cast("int"))


def md5_hash32(text: str | Column) -> Column:
    """First 8 hex digits of the MD5 of a text, as an unsigned 32-bit integer (long)."""
    return F.conv(F.substring(F.md5(col(text)), 1, 8), 16, 10).cast("long")


def key_hash(key: str | Column, seed: int = 42) -> Column:
    """Repeatable hash of a key: MD5 of ``'<seed>:<key in decimal or text>'``."""
    return md5_hash32(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))


def is_train_col(key: str | Column, seed: int = 42, train_pct: int = 80) -> Column:
    return (key_hash(key, seed) % 100) < train_pct


def fold_col(key: str | Column, seed: int = 42, folds: int = 3) -> Column:
    return (F.floor(key_hash(key, seed) / 100) % folds).cast("int")


def normalize_sex(c: str | Column, other: str | None = None) -> Column:
    """'F'/'M' from the many spellings in the register; anything else gives ``other``."""
    t = norm_text(c)
    return (
        F.when(t.isin("f", "female"), F.lit("F"))
        .when(t.isin("m", "male"), F.lit("M"))
        .otherwise(F.lit(other))
    )
