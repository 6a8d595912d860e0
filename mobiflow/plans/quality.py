"""Data-quality and directory jobs over the deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.functions.codes import institution_city, institution_key, well_formed_country
from mobiflow.functions.typing import date_bad, date_value, decimal_bad, integer_bad
from mobiflow.operators.joins import flow_balance, mark_possible_repeats
from mobiflow.plans.ingest import type_records
from mobiflow.plans.reports import HOME, HOST
from mobiflow.schema import (
    CODE_DOMAINS,
    CODE_FIELDS,
    DATE_FIELDS,
    DECIMAL_FIELDS,
    FIELDS,
    INTEGER_FIELDS,
)

COUNTRY_COLUMNS = [HOME, HOST, "country_of_work_placement"]


def delivery_file_summary(raw: DataFrame) -> DataFrame:
    """Per delivery file: arrival time, claimed academic year, rows, and how
    many typing accepted or refused by reason."""
    typed = type_records(raw)
    reason = F.col("reason")
    year = F.regexp_extract("source_file", r"^ay([0-9]{4})", 1)
    return typed.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason == "width").alias("rejected_width"),
        F.count_if(reason == "number").alias("rejected_number"),
        F.count_if(reason == "date").alias("rejected_date"),
    ).select(
        "source_file",
        "received_at",
        F.when(year != "", year.cast("int")).alias("academic_year"),
        "rows",
        "accepted",
        "rejected_width",
        "rejected_number",
        "rejected_date",
    )


def duplicate_records(m: DataFrame) -> DataFrame:
    """Records delivered more than once, compared on the 17 typed fields.

    One exact aggregation over the fields (nulls group together) of those
    records that may be repeated; the others are not shuffled.  Each task
    first collapses repeated (record, file) pairs, so even a record copied
    into a third of all rows reaches the shuffle once per task and file.
    ``m`` is read twice.
    """
    return (
        mark_possible_repeats(m, FIELDS)
        .where("may_repeat")
        .groupBy(*FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"))
        .where(F.col("copies") > 1)
    )


def institution_directory(m: DataFrame) -> DataFrame:
    """Every non-empty institution code seen as sender or host, with its
    city code, university key and traffic in each direction."""
    sent = m.where(F.col("home_institution") != "").groupBy(F.col("home_institution").alias("code")).agg(
        F.count(F.lit(1)).alias("sent")
    )
    received = m.where(F.col("host_institution") != "").groupBy(F.col("host_institution").alias("code")).agg(
        F.count(F.lit(1)).alias("received")
    )
    return sent.join(received, "code", "full_outer").select(
        "code",
        institution_city("code").alias("city"),
        institution_key("code").alias("key"),
        F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"),
        F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
    )


def country_flow_balance(m: DataFrame) -> DataFrame:
    """Sent and received per country side by side, the missing side 0;
    only well-formed host codes count as received."""
    return flow_balance(m, HOME, HOST, well_formed_country(HOST))


def country_code_anomalies(m: DataFrame) -> DataFrame:
    """Country values that are not one or more capital letters, per column."""
    cells = m.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in COUNTRY_COLUMNS])).alias(
            "cell"
        )
    ).select("cell.column", "cell.value")
    return cells.where(~well_formed_country("value")).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def _invalid(name: str) -> F.Column:
    raw = F.col(name)
    non_empty = raw.isNotNull() & (raw != "")
    if name in INTEGER_FIELDS:
        return non_empty & integer_bad(name)
    if name in DECIMAL_FIELDS:
        return non_empty & decimal_bad(name)
    if name in DATE_FIELDS:
        return non_empty & (date_bad(name) | date_value(name).isNull())
    if name in CODE_FIELDS:
        return non_empty & ~F.substring(raw, 1, 1).isin(*CODE_DOMAINS[name])
    if name == "taught_host_lang":
        return non_empty & ~(raw.startswith("Y") | raw.startswith("N"))
    return F.lit(False)


def column_quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw field: nulls, empties, distinct non-null values and values the
    ingest would refuse or type to null.

    Null, empty and unusable counts come from one aggregation over the
    records (one row of per-field counters, partially aggregated per task).
    Distinct counts come from (field, value) pairs: each task drops repeated
    pairs before the shuffle, and the second aggregation counts values per
    field.
    """
    counters = raw.agg(
        *[
            agg
            for c in FIELDS
            for agg in (
                F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                F.count_if(F.col(c) == "").alias(f"{c}__empties"),
                F.count_if(_invalid(c)).alias(f"{c}__invalid"),
            )
        ]
    )
    per_field = counters.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("field"),
                        F.col(f"{c}__nulls").alias("nulls"),
                        F.col(f"{c}__empties").alias("empties"),
                        F.col(f"{c}__invalid").alias("invalid"),
                    )
                    for c in FIELDS
                ]
            )
        ).alias("f")
    ).select("f.*")
    pairs = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in FIELDS])).alias("p")
    ).select("p.field", "p.value")
    distinct = (
        pairs.where(F.col("value").isNotNull())
        .distinct()
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return per_field.join(distinct, "field", "left").select(
        "field",
        "nulls",
        "empties",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "invalid",
    )


def late_deliveries(raw: DataFrame) -> DataFrame:
    """Per claimed academic year (the ``ayYYYY`` folder of the file name):
    delivery files, rows, and rows in files that arrived after that academic
    year ended (1 September of the following year, UTC)."""
    year = F.regexp_extract("source_file", r"^ay([0-9]{4})", 1)
    files = raw.groupBy("source_file").agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("rows"))
    dated = files.where(year != "").withColumn("academic_year", year.cast("int"))
    year_end = F.make_timestamp(
        F.col("academic_year") + 1, F.lit(9), F.lit(1), F.lit(0), F.lit(0), F.lit(0), timezone=F.lit("UTC")
    )
    late = F.col("received_at") >= year_end
    return dated.groupBy("academic_year").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").alias("rows"),
        F.count_if(late).alias("late_files"),
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).alias("late_rows"),
    )
