"""Resolve which columns describe the stay, and classify it.

A record is a tagged union: ``mobility_type`` S (study) fills the host and
study columns, P (placement) the work-placement and placement columns, and C
(other) or an unknown type neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FULL_YEAR_MONTHS = 7
SPLIT_MONTH = 6


def _by_type(study: Column, placement: Column) -> Column:
    t = F.col("mobility_type")
    return F.when(t == "S", study).when(t == "P", placement)


def destination() -> Column:
    """Host country for study stays, placement country for placements,
    trailing spaces removed and '' as null; null for other types."""
    raw = F.rtrim(_by_type(F.col("country_of_host_institution"), F.col("country_of_work_placement")))
    return F.when(raw != "", raw)


def start_date() -> Column:
    return _by_type(F.col("study_start_date"), F.col("placement_start_date"))


def stay_length() -> Column:
    return _by_type(F.col("length_study_period"), F.col("length_work_placement"))


def grant_amount() -> Column:
    """The grant of the stay's own type; a missing grant is 0.0 for S and P."""
    return _by_type(
        F.coalesce(F.col("study_grant"), F.lit(0.0)),
        F.coalesce(F.col("placement_grant"), F.lit(0.0)),
    )


def resolve_stay(m: DataFrame) -> DataFrame:
    """Add destination, start_date, stay_length and grant_amount."""
    return m.withColumns(
        {
            "destination": destination(),
            "start_date": start_date(),
            "stay_length": stay_length(),
            "grant_amount": grant_amount(),
        }
    )


def period(start: Column, length: Column, full_year: float = FULL_YEAR_MONTHS, split_month: int = SPLIT_MONTH) -> Column:
    """Semester of a stay, first rule that applies:

    length >= full_year -> 'F'; no start -> null; start month > split_month
    with length > 0 -> '1' (fall); any other start month > split_month -> 'F'
    (null, zero or negative length); otherwise '2' (spring).
    """
    month = F.month(start)
    return (
        F.when(length >= full_year, F.lit("F"))
        .when(start.isNull(), F.lit(None).cast("string"))
        .when((month > split_month) & (length > 0), F.lit("1"))
        .when(month > split_month, F.lit("F"))
        .otherwise(F.lit("2"))
    )


def extended(start: Column, length: Column, full_year: float = FULL_YEAR_MONTHS, split_month: int = SPLIT_MONTH) -> Column:
    """'Y' when a fall start (month > split_month) lasts at least full_year
    months, else 'N'; never null."""
    cond = (length >= full_year) & (F.month(start) > split_month)
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))


def classify_period(m: DataFrame, full_year: float = FULL_YEAR_MONTHS, split_month: int = SPLIT_MONTH) -> DataFrame:
    return m.withColumn("period", period(start_date(), stay_length(), full_year, split_month))


def flag_extension(m: DataFrame, full_year: float = FULL_YEAR_MONTHS, split_month: int = SPLIT_MONTH) -> DataFrame:
    return m.withColumn("extended", extended(start_date(), stay_length(), full_year, split_month))
