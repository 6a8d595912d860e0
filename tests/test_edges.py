"""Edge cases of typing, classification, rounding and the reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobiflow.functions import rounding, stay
from mobiflow.plans import ingest, reports
from tests.fixtures import lines_df, record_rows_df

# A made-up full record; the tests below vary one field at a time.
FULL = ["E  TEST01", "ES", "22", "F", "1", "S", "S  HOST01", "SE", "", "5", "0", "09/2011", "", "N", "EN", "100", "0"]


def with_field(name_index: int, value):
    row = list(FULL)
    row[name_index] = value
    return row


def reasons(spark, field_rows):
    raw = record_rows_df(spark, field_rows)
    typed = ingest.type_records(raw).orderBy("line_no")
    return [r.reason for r in typed.collect()]


def test_width(spark):
    assert reasons(spark, [FULL[:6], FULL[:7], FULL[:8], FULL]) == ["width", None, None, None]


@pytest.mark.parametrize("value,reason", [
    ("x", "number"), ("22.0", "number"), ("2l", "number"), ("", None), ("-1", None), ("+5", None),
])
def test_age(spark, value, reason):
    assert reasons(spark, [with_field(2, value)]) == [reason]


@pytest.mark.parametrize("value,expected,reason", [
    ("9,5", 9.5, None), ("4.5", 4.5, None), ("-0", -0.0, None), ("1.234,5", None, "number"),
    ("n/a", None, "number"), ("EUR 900", None, "number"), ("", None, None), ("1e3", None, "number"),
])
def test_decimals(spark, value, expected, reason):
    raw = record_rows_df(spark, [with_field(15, value)])
    row = ingest.type_records(raw).first()
    assert row.reason == reason
    if reason is None:
        assert row.study_grant == expected


@pytest.mark.parametrize("value,expected,reason", [
    ("09/2011", dt.date(2011, 9, 1), None),
    ("09-2011", dt.date(2011, 9, 1), None),
    ("00/0000", None, None),
    ("09/0000", None, None),
    ("13/2011", None, "date"),
    ("1O/2010", None, "date"),
    ("2011", None, None),
    ("15/09/2011", None, None),
    ("2011-02-30", None, None),
    ("2011-02-28", dt.date(2011, 2, 28), None),
    ("15-jan-2012 00.00.00", dt.date(2012, 1, 15), None),
    ("15-JAN-2012 00.00.00", dt.date(2012, 1, 15), None),
    ("31-APR-2011 00.00.00", None, "date"),
    ("", None, None),
])
def test_dates(spark, value, expected, reason):
    raw = record_rows_df(spark, [with_field(11, value)])
    row = ingest.type_records(raw).first()
    assert row.reason == reason
    if reason is None:
        assert row.study_start_date == expected


@pytest.mark.parametrize("value,expected", [("Y", True), ("Yes", True), ("y", False), ("N", False), ("", False), (None, False)])
def test_flags(spark, value, expected):
    row = ingest.type_records(record_rows_df(spark, [with_field(13, value)])).first()
    assert row.taught_host_lang is expected


@pytest.mark.parametrize("index,value,expected", [(3, "f", None), (3, "X", None), (3, "", None), (3, "Female", "F"),
                                                  (4, "3", None), (4, "S", "S"), (5, "X", None), (5, "", None)])
def test_codes(spark, index, value, expected):
    row = ingest.type_records(record_rows_df(spark, [with_field(index, value)])).first()
    assert row[["gender", "study_level", "mobility_type"][index - 3]] == expected


def test_rejects_partition_input(spark):
    rows = [FULL, FULL[:3], with_field(2, "x"), with_field(12, "13/2011"), with_field(16, "1.234,5")]
    raw = record_rows_df(spark, rows)
    accepted = ingest.ingest_records(raw).count()
    rejected = ingest.record_rejects(raw)
    assert accepted + rejected.count() == len(rows)
    got = {r.line_no: (r.reason, r.n_fields) for r in rejected.collect()}
    assert got == {3: ("width", 3), 4: ("number", 17), 5: ("date", 17), 6: ("number", 17)}


def test_line_scan(spark):
    lines = [
        "",
        "HOMEINSTITUTION;whatever",
        "   ",
        ";;;;",
        "END OF FILE",
        ";".join(FULL) + "\r",
        ";".join(FULL[:12]) + ";;;;;",
        ";".join(FULL[:13]) + ";N;;;",
        ";".join(FULL + ["x", "y"]),
        ";".join(FULL[:4]),
    ]
    scanned = ingest.scan_lines(lines_df(spark, lines, header=False)).orderBy("line_no").collect()
    assert [r.line_no for r in scanned] == [3, 4, 5, 6, 7, 8, 9, 10]
    assert [r.n_fields for r in scanned] == [1, 1, 1, 17, 12, 14, 19, 4]
    assert scanned[1].home_institution == "" and scanned[1].country_of_home_institution is None
    assert scanned[3].raw_line == ";".join(FULL)
    accepted = ingest.ingest_lines(lines_df(spark, lines, header=False))
    assert sorted(r.line_no for r in accepted.collect()) == [6, 7, 8]
    rejects = {r.line_no: r.reason for r in ingest.line_rejects(lines_df(spark, lines, header=False)).collect()}
    assert rejects == {3: "width", 4: "width", 5: "width", 9: "width", 10: "width"}


def test_period_and_extension(spark):
    cases = [(7.0, None), (6.5, 7), (6.5, 6), (0.0, 9), (None, 9), (-1.0, 9), (3.0, None)]
    schema = T.StructType([T.StructField("length", T.DoubleType()), T.StructField("month", T.IntegerType())])
    df = spark.createDataFrame(cases, schema).withColumn(
        "start", F.when(F.col("month").isNotNull(), F.make_date(F.lit(2011), F.col("month"), F.lit(1)))
    )
    got = df.select(stay.period(F.col("start"), F.col("length")).alias("p")).collect()
    assert [r.p for r in got] == ["F", "1", "2", "F", "F", "F", None]
    ext_cases = spark.createDataFrame([(7.0, 7), (7.0, 6), (6.5, 9), (7.0, None)], schema).withColumn(
        "start", F.when(F.col("month").isNotNull(), F.make_date(F.lit(2011), F.col("month"), F.lit(1)))
    )
    got = ext_cases.select(stay.extended(F.col("start"), F.col("length")).alias("e")).collect()
    assert [r.e for r in got] == ["Y", "N", "N", "N"]


def test_round_half_down(spark):
    values = [0.0625, 0.1875, 0.0005, -0.0625, float("nan"), None, 22.4444, 875.075]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(rounding.round_half_down("x", 3).alias("r")).collect()]
    assert got[:4] == [0.062, 0.187, 0.0, -0.062]
    assert got[4] != got[4] and got[5] is None and got[6] == 22.444
    two = df.select(rounding.round_half_down("x", 2).alias("r")).collect()
    assert two[7].r == 875.07


def test_ratio_of_country_that_only_receives(spark):
    rows = [with_field(7, "PT"), FULL]
    m = ingest.ingest_records(record_rows_df(spark, rows))
    got = dict(map(tuple, reports.sent_received_ratio(m).collect()))
    assert got["PT"] == 0.0 and got["SE"] == 0.0 and got["ES"] is None


def test_unknown_gender_left_out(spark):
    rows = [with_field(3, "X"), FULL, with_field(3, "M")]
    m = ingest.ingest_records(record_rows_df(spark, rows))
    assert sorted(map(tuple, reports.gender_share(m).collect())) == [("F", 0.5), ("M", 0.5)]


def test_training_rate_extremes(spark):
    rows = [with_field(13, "Y"), with_field(13, "Yes"), with_field(14, "DE")]
    m = ingest.ingest_records(record_rows_df(spark, rows))
    got = dict(map(tuple, reports.language_training_rate(m, None).collect()))
    assert got == {"EN": 1.0, "DE": 0.0}


def test_companions_without_and_with_several_anchors(spark):
    base = ["E  CIUDA-R01", "ES", "22", "F", "1", "S", "S  VASTERA01", "SE", "", "5", "0", "", "", "N", "EN", "1", "0"]
    other = list(base)
    other[1], other[7] = "ZZ", "AA"
    peer = list(base)
    peer[0], peer[6] = "E  OTHER001", "S  ELSEWHERE1"
    m = ingest.ingest_records(record_rows_df(spark, [base, other, peer]))
    assert reports.country_companions(m).first().n == 2
    assert reports.country_companions(m, home="NOPE").first().n == 0
    assert reports.university_companions(m).first().n == 2
    assert reports.university_companions(m, age=40).first().n == 0
