"""Values that end in a line break, and numbers written as text."""

import random
import struct


from mobiflow import jobs
from mobiflow.functions import typing
from mobiflow.functions.codes import well_formed_country


def test_line_breaks_do_not_type(spark):
    rows = spark.createDataFrame([("22",), ("22\n",), ("22\r",), ("5,5\n",)], "v string")
    got = rows.select(typing.integer_value("v"), typing.decimal_value("v"), typing.integer_bad("v")).collect()
    assert [tuple(r) for r in got] == [(22, 22.0, False), (None, None, True), (None, None, True), (None, None, True)]


def test_country_codes_with_line_breaks_are_malformed(spark):
    rows = spark.createDataFrame([("ES",), ("ES\n",), ("",), ("es",)], "v string")
    assert [r[0] for r in rows.select(well_formed_country("v")).collect()] == [True, False, False, False]


def test_cohorts_are_filtered_at_the_scan(spark, data_root):
    for job in (jobs.average_age_sent, jobs.gender_share_sent, jobs.average_grant_sent, jobs.sent_by_institution,
                jobs.received_by_institution, jobs.filter_cohort):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "institution,ES)" in plan.split("PushedFilters", 1)[1], job.__name__


def test_companion_reports_scan_once(spark, data_root):
    for job in (jobs.country_companions, jobs.university_companions):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1, job.__name__
