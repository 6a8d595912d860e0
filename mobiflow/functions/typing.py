"""Column expressions that type raw delivery text.

Each function maps a raw text column (null when the field is missing from a
short record) to its typed value and, where the ingest refuses bad text, to a
boolean "bad" flag.  All of them are Catalyst expressions, so they run inside
whole-stage code generation and work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mobiflow.schema import CODE_DOMAINS

# All patterns end in \z: $ would also match before a final line break.
# Signed integer text, as accepted for the age field.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Signed decimal text once a decimal comma has become a point: 5, 5.5, 5., .5
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# MM/yyyy or MM-yyyy with a month from 01 to 12
MONTH_YEAR_PATTERN = r"^(0[1-9]|1[0-2])[/-][0-9]{4}\z"
# yyyy-MM-dd
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# dd-MMM-yyyy HH.mm.ss with a three-letter month name in any case
LONG_DATE_PATTERN = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4} ([01][0-9]|2[0-3])[.][0-5][0-9][.][0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_value(c) -> Column:
    """Text field: kept exactly as written; a missing field is ''."""
    return F.coalesce(_col(c), F.lit(""))


def integer_value(c) -> Column:
    """Integer text to int; '' or missing is null, anything else that is not
    plain signed integer text (or overflows) is null too (see integer_bad)."""
    raw = _col(c)
    return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("int"))


def integer_bad(c) -> Column:
    """True when a non-empty integer field does not type."""
    raw = text_value(c)
    return (raw != "") & integer_value(c).isNull()


def _decimal_text(c) -> Column:
    return F.translate(_col(c), ",", ".")


def decimal_value(c) -> Column:
    """Decimal text with a comma or point to double; '' is null.

    No thousands separator is understood: '1.234,5' does not type.
    """
    text = _decimal_text(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def decimal_bad(c) -> Column:
    raw = text_value(c)
    return (raw != "") & decimal_value(c).isNull()


def _month_year(raw: Column) -> Column:
    # The pattern guarantees a real month and the caller excludes year 0000,
    # so make_date cannot fail here.
    return F.when(
        raw.rlike(MONTH_YEAR_PATTERN),
        F.make_date(F.substring(raw, 4, 4).cast("int"), F.substring(raw, 1, 2).cast("int"), F.lit(1)),
    )


def _iso_date(raw: Column) -> Column:
    # Spark's string-to-date cast is a hand-written parser; it gives null for
    # impossible days such as 2011-02-30.
    return F.when(
        raw.rlike(ISO_DATE_PATTERN) & (F.substring(raw, 1, 4) != "0000"),
        raw.try_cast("date"),
    )


def _long_date(raw: Column) -> Column:
    # The pattern fixes the shape (three-letter month, valid time of day);
    # Spark's date parser reads English month names in any case and gives
    # null for impossible days such as 31-APR.
    return F.when(
        raw.rlike(LONG_DATE_PATTERN) & (F.substring(raw, 8, 4) != "0000"),
        F.try_to_date(F.substring(raw, 1, 11), "dd-MMM-yyyy"),
    )


def date_value(c) -> Column:
    """Start-date text to date, choosing the form by length.

    7 characters: MM/yyyy or MM-yyyy, day 1, null when the year is 0000.
    10: yyyy-MM-dd.  20: dd-MMM-yyyy HH.mm.ss, any-case English month, time
    dropped.  Any other length, or an invalid date, is null.
    """
    # Each use of the text adds to the generated method, so a missing field stays null here.
    raw = _col(c)
    n = F.length(raw)
    return (
        F.when((n == 7) & ~raw.endswith("0000"), _month_year(raw))
        .when(n == 10, _iso_date(raw))
        .when(n == 20, _long_date(raw))
    )


def date_bad(c) -> Column:
    """True when a 7- or 20-character date is not a valid date.

    A 7-character value ending in year 0000 is a known placeholder and types
    to null instead; a bad 10-character value is also just null.
    """
    raw = text_value(c)
    n = F.length(raw)
    return (
        F.when((n == 7) & ~raw.endswith("0000"), _month_year(raw).isNull())
        .when(n == 20, _long_date(raw).isNull())
        .otherwise(F.lit(False))
    )


def code_value(c, domain: list[str] | None = None) -> Column:
    """First character of the field if it is in the domain, else null."""
    name = c if isinstance(c, str) else None
    if domain is None:
        domain = CODE_DOMAINS[name]
    first = F.substring(_col(c), 1, 1)
    return F.when(first.isin(*domain), first)


def flag_value(c) -> Column:
    """True exactly when the text starts with a capital Y; never null."""
    return F.coalesce(_col(c).startswith("Y"), F.lit(False))


def present_count(cols: list[str]) -> Column:
    """Number of non-null fields among ``cols``."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNotNull().cast("int")
    return total
