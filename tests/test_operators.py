"""Reusable operators and cleaning steps on small built tables."""

from pyspark.sql import functions as F

from mobiflow.functions import cleaning
from mobiflow.operators import (
    attach_total,
    count_by,
    fill_defaults,
    filter_equals,
    filter_pattern,
    filter_positive,
    filter_prefix,
    filter_present,
    first_n,
    flow_balance,
    grand_total,
    mean_of,
    project_columns,
    rate_by,
    share_by,
    sort_by,
    top_per_group,
    union_inputs,
)
from mobiflow.operators.joins import mark_possible_repeats


def test_filters(spark):
    # Institution codes and countries below are made up for the test.
    df = spark.createDataFrame(
        [("E  MADRID01", "ES", 3.0), ("E  VIGO02", "es", None), ("", "???", -1.0), (None, "FR", 0.0)],
        "code string, country string, x double",
    )
    assert filter_prefix(df, "code", "MAD", offset=3).count() == 1
    assert filter_prefix(df, "code", "E").count() == 2
    assert filter_pattern(df, "country").count() == 2
    assert filter_present(df, ["code"]).count() == 2
    assert filter_positive(df, "x").count() == 1
    assert filter_equals(df, country="ES").count() == 1
    assert filter_equals(df, {"code": None}).count() == 0
    filled = fill_defaults(df, {"x": 0.0, "code": ""})
    assert filled.where(F.col("x").isNull() | F.col("code").isNull()).count() == 0
    assert project_columns(df, "code", upper=F.upper("country")).columns == ["code", "upper"]


def test_aggregates(spark):
    df = spark.createDataFrame([("a", True, 1), ("a", None, 2), ("b", False, 3), ("b", True, None)], "k string, f boolean, v int")
    assert sorted(map(tuple, count_by(df, "k").collect())) == [("a", 2), ("b", 2)]
    assert grand_total(df).first().total == 4 and grand_total(df, "v").first().total == 6
    assert mean_of(df, "v").first().mean == 2.0
    assert sorted(map(tuple, share_by(df, ["k"]).collect())) == [("a", 0.5), ("b", 0.5)]
    assert sorted(map(tuple, rate_by(df, ["k"], "f").collect())) == [("a", 0.5), ("b", 0.5)]
    assert mean_of(df.where("v > 10"), "v").first().mean is None


def test_joins_windows_sets(spark):
    df = spark.createDataFrame([("ES", "SE"), ("ES", "FR"), ("FR", "ES"), ("IT", "es")], "out string, inn string")
    bal = {r.country: (r.sent, r.received) for r in flow_balance(df, "out", "inn", F.col("inn").rlike("^[A-Z]+$")).collect()}
    assert bal == {"ES": (2, 1), "FR": (1, 1), "IT": (1, 0), "SE": (0, 1)}
    counts = count_by(df, "out")
    assert {r.total for r in attach_total(counts, "n").collect()} == {4}
    top = top_per_group(spark.createDataFrame([("a", "x", 2), ("a", "y", 2), ("b", "z", 1)], "g string, d string, n int"), ["g"], "n")
    assert top.count() == 3
    first = top_per_group(spark.createDataFrame([("a", "y", 2), ("a", "x", 2)], "g string, d string, n int"), ["g"], "n", ties="first", tiebreak=["d"])
    assert [r.d for r in first.collect()] == ["x"]
    assert [r.out for r in first_n(df, ["out", "inn"], 2).collect()] == ["ES", "ES"]
    assert [r.out for r in sort_by(df, "out").collect()][-1] == "IT"
    assert union_inputs(df, df, df).count() == 12


def test_cleaning(spark):
    df = spark.createDataFrame(
        [("22", "9,5", "09/2011", "Yes", "F", "1", "S", "E  MADRID03", " en"),
         ("x", "1.234,5", "13/2011", "y", "X", "3", "", "E  VIGO", "")],
        "age string, len string, start string, flag string, gender string, study_level string, mobility_type string, code string, lang string",
    )
    out = (
        df.transform(lambda d: cleaning.clean_integers(d, ["age"]))
        .transform(lambda d: cleaning.clean_decimals(d, ["len"]))
        .transform(lambda d: cleaning.clean_dates(d, ["start"]))
        .transform(lambda d: cleaning.clean_flags(d, ["flag"]))
        .transform(lambda d: cleaning.clean_codes(d, labels=True))
        .transform(lambda d: cleaning.institution_city(d, "code"))
        .transform(lambda d: cleaning.institution_key(d, "code"))
        .transform(lambda d: cleaning.clean_language(d, "lang"))
        .collect()
    )
    a, b = out
    assert (a.age, a.len, str(a.start), a.flag, a.gender, a.study_level, a.mobility_type) == (22, 9.5, "2011-09-01", True, "FEMALE", "FIRST", "STUDY")
    assert (a.institution, a.code_key, a.language) == ("MADRID", "MADRID0", " EN")
    assert (b.age, b.len, b.start, b.flag, b.gender, b.study_level, b.mobility_type) == (None, None, None, False, None, None, None)
    assert (b.institution, b.code_key, b.language) == ("VIGO", "E  VIGO", None)
    r = cleaning.round_half_down(spark.createDataFrame([(0.0625,)], "x double"), ["x"]).first()
    assert r.x == 0.062


def test_every_repeat_is_marked_and_few_other_rows(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, null, id) a", "if(id < 1000, null, 'x') b")
    again = spark.createDataFrame([(10, None), (2000, "x")], "a long, b string")
    marked = mark_possible_repeats(rows.unionByName(again), ["a", "b"])
    counts = {(r.a, r.b): (r.n, r.marks) for r in marked.groupBy("a", "b").agg(
        F.count("*").alias("n"), F.count_if("may_repeat").alias("marks")).collect()}
    assert all(marks == n for n, marks in counts.values() if n > 1)
    assert sum(marks for n, marks in counts.values() if n == 1) < 20
    assert marked.count() == 3002
