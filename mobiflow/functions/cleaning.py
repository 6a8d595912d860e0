"""DataFrame-level cleaning and enrichment steps.

Each takes a table and returns it with columns replaced or added, using the
column expressions of ``typing``, ``codes``, ``stay`` and ``rounding``.
They compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mobiflow.functions import codes, rounding, typing
from mobiflow.schema import CODE_DOMAINS


def clean_integers(df: DataFrame, cols: list[str]) -> DataFrame:
    """Integer text to int; '' and bad text become null."""
    return df.withColumns({c: typing.integer_value(c) for c in cols})


def clean_decimals(df: DataFrame, cols: list[str]) -> DataFrame:
    """Decimal comma or point text to double; '' and bad text become null."""
    return df.withColumns({c: typing.decimal_value(c) for c in cols})


def clean_dates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Start-date text to date, by length (see ``typing.date_value``)."""
    return df.withColumns({c: typing.date_value(c) for c in cols})


def clean_flags(df: DataFrame, cols: list[str]) -> DataFrame:
    """True only for text starting with a capital Y; never null."""
    return df.withColumns({c: typing.flag_value(c) for c in cols})


def clean_codes(df: DataFrame, domains: dict | None = None, labels: bool = False) -> DataFrame:
    """Enumerated codes: first character if in its domain, else null.
    With ``labels`` the readable names replace the codes."""
    domains = domains or CODE_DOMAINS
    out = df.withColumns({c: typing.code_value(c, d) for c, d in domains.items()})
    if labels:
        out = out.withColumns({c: codes.code_label(c, c) for c in domains})
    return out


def institution_city(df: DataFrame, col: str, name: str = "institution") -> DataFrame:
    """Add the city code of an institution code column."""
    return df.withColumn(name, codes.institution_city(col))


def institution_key(df: DataFrame, col: str) -> DataFrame:
    """Add ``<col>_key``: characters 4 to 10 of codes of 10 or more characters."""
    return df.withColumn(f"{col}_key", codes.institution_key(col))


def clean_language(df: DataFrame, col: str = "language_taught", name: str = "language") -> DataFrame:
    """Add the upper-cased, untrimmed teaching language ('' as null)."""
    return df.withColumn(name, codes.language(col))


def round_half_down(df: DataFrame, cols: list[str], decimals: int = 3) -> DataFrame:
    """Round measures to nearest, halves toward zero."""
    return df.withColumns({c: rounding.round_half_down(c, decimals) for c in cols})
