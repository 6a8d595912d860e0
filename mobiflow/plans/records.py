"""Per-record enrichment jobs: one output row per typed exchange row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mobiflow.functions.codes import code_label
from mobiflow.functions.stay import destination, extended, grant_amount, period, start_date, stay_length
from mobiflow.operators.filters import filter_equals
from mobiflow.schema import EXCHANGE_COLUMNS

DEFAULT_COHORT = {"country_of_home_institution": "ES", "mobility_type": "S"}


def resolve_stay_columns(m: DataFrame) -> DataFrame:
    """Destination, start, length and grant of the stay each record's type says it made."""
    return m.select(
        "source_file",
        "line_no",
        "mobility_type",
        destination().alias("destination"),
        start_date().alias("start_date"),
        stay_length().alias("stay_length"),
        grant_amount().alias("grant_amount"),
    )


def record_labels(m: DataFrame) -> DataFrame:
    """Readable names of gender, study level and mobility type."""
    return m.select(
        "source_file",
        "line_no",
        code_label("gender", "gender").alias("gender_label"),
        code_label("study_level", "study_level").alias("level_label"),
        code_label("mobility_type", "mobility_type").alias("type_label"),
    )


def stay_classification(m: DataFrame, full_year: float = 7, split_month: int = 6) -> DataFrame:
    """Semester period and full-year extension flag of each record."""
    s, n = start_date(), stay_length()
    return m.select(
        "source_file",
        "line_no",
        period(s, n, full_year, split_month).alias("period"),
        extended(s, n, full_year, split_month).alias("extended"),
    )


def filter_cohort(m: DataFrame, values: dict | None = None) -> DataFrame:
    """Typed rows whose columns equal all given values (null never matches)."""
    return filter_equals(m, DEFAULT_COHORT if values is None else values).select(*EXCHANGE_COLUMNS)
