"""Expressions over institution codes, languages and enumerated codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mobiflow.schema import CODE_LABELS

# Letters-and-hyphens city part followed by the digits of an institution code.
CITY_PATTERN = r"([A-Z-]+)([0-9]+)"
# A well-formed country code: one or more capital letters A to Z.
COUNTRY_CODE_PATTERN = r"^[A-Z]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def institution_city(c) -> Column:
    """City code of an institution code.

    Drop the first character, trim spaces, and take the letters-and-hyphens
    part of the first match of ([A-Z-]+)([0-9]+); without a match, the trimmed
    text itself.  'E  MADRID03' gives 'MADRID'.
    """
    rest = F.trim(F.substring(_col(c), 2, 1 << 30))
    found = F.regexp_extract(rest, CITY_PATTERN, 1)
    return F.when(found != "", found).otherwise(rest)


def institution_key(c) -> Column:
    """University key: characters 4 to 10 of a code with at least 10
    characters, else the whole code.  'E  MADRID03' gives 'MADRID0'."""
    code = _col(c)
    return F.when(F.length(code) >= 10, F.substring(code, 4, 7)).otherwise(code)


def code_tail(c) -> Column:
    """The code from its 4th character on (after the padded country prefix)."""
    return F.substring(_col(c), 4, 1 << 30)


def language(c="language_taught") -> Column:
    """Teaching language: upper-cased with full Unicode case mapping, not
    trimmed; '' becomes null."""
    up = F.upper(_col(c))
    return F.when(up != "", up)


def well_formed_country(c) -> Column:
    return _col(c).rlike(COUNTRY_CODE_PATTERN)


def code_label(c, field: str) -> Column:
    """Readable name of a typed code; null stays null."""
    labels = CODE_LABELS[field]
    expr = None
    for code, label in labels.items():
        expr = (F.when if expr is None else expr.when)(_col(c) == code, F.lit(label))
    return expr
