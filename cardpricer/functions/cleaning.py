"""Column expressions that turn raw dump text into typed feature values.

All of them are built-in Spark expressions, so they compile into the scan's
whole-stage code and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price is a finite decimal number: optional sign, digits, optional
# fraction, optional exponent ("0.35", "-0.50", "1e3"). Anything else
# ("", "abc", "NaN", "Infinity", "1,25", "$3.10") is junk.
PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A whole string of ASCII digits (\z: no trailing line break allowed).
DIGITS_PATTERN = r"^[0-9]+\z"

# A calendar date written as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_usd(usd) -> Column:
    """The USD text without surrounding blanks."""
    return F.trim(_col(usd))


def usd_is_valid(usd) -> Column:
    """True when the USD text is a finite decimal number once trimmed; false for null."""
    text = trimmed_usd(usd)
    return F.coalesce(
        text.rlike(PRICE_PATTERN) & (F.abs(text.try_cast("float")) < F.lit(float("inf"))),
        F.lit(False),
    )


def price_float(usd) -> Column:
    """The USD text as a 32-bit float (null unless ``usd_is_valid``)."""
    return F.when(usd_is_valid(usd), trimmed_usd(usd).try_cast("float"))


def stat_to_int(stat) -> Column:
    """Power or toughness as an int: the value when all ASCII digits and it fits, else 0."""
    c = _col(stat)
    return F.coalesce(F.when(c.rlike(DIGITS_PATTERN), c.try_cast("int")), F.lit(0))


def devotion(mana_cost, color: str) -> Column:
    """Occurrences of the literal, case-sensitive ``{color}`` symbol; 0 for null.

    Counted as the length lost by removing the symbol, divided by its length:
    plain string functions, no regular expression per row.
    """
    c = _col(mana_cost)
    symbol = "{" + color + "}"
    removed = F.length(c) - F.length(F.replace(c, F.lit(symbol), F.lit("")))
    return F.coalesce((removed / F.lit(len(symbol))).cast("int"), F.lit(0))


def iso_date(text) -> Column:
    """The date in a strict YYYY-MM-DD text, null when malformed or impossible."""
    c = _col(text)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def days_since(text, as_of: str) -> Column:
    """Whole days from the release date to ``as_of``; negative if later, null if invalid."""
    return F.datediff(F.lit(as_of).cast("date"), iso_date(text)).cast("int")


def creature_flag(type_line) -> Column:
    """1 when the type line contains ``Creature`` (case-sensitive), else 0."""
    return F.when(_col(type_line).contains("Creature"), 1).otherwise(0).cast("int")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def week_monday(date_col) -> Column:
    """The Monday on or before a date."""
    d = _col(date_col)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def log1p_price(price) -> Column:
    """``ln(1 + price)`` in double precision; null at or below -1."""
    p = _col(price).cast("double")
    return F.when(p > -1, F.log1p(p))


# Width in days of the time buckets used to turn as-of joins into equi-joins.
# A price span is copied into every bucket it overlaps and a lookup meets only
# the spans of its own bucket: wide enough that spans are copied few times,
# narrow enough that a bucket holds few spans of one printing.
TIME_BUCKET_DAYS = 28


def time_bucket(ts, days: int = TIME_BUCKET_DAYS) -> Column:
    """Index of the ``days``-wide UTC time bucket holding a timestamp."""
    return F.floor(F.unix_date(utc_date(ts)) / F.lit(days)).cast("int")
