"""The eleven-row fixture through the ingest and every standard report."""

import pytest
from pyspark.sql import functions as F

from mobiflow.plans import ingest, reports
from tests.fixtures import GOLDEN_LINES, lines_df, records_df


def rows(df, keys):
    return [tuple(r) for r in df.orderBy(*keys).collect()]


@pytest.fixture(scope="module")
def m(spark):
    return ingest.ingest_records(records_df(spark, GOLDEN_LINES)).cache()


def test_all_rows_accepted(spark, m):
    assert m.count() == 11
    assert ingest.record_rejects(records_df(spark, GOLDEN_LINES)).count() == 0


def test_lines_give_the_same_table(spark, m):
    from_lines = ingest.ingest_lines(lines_df(spark, GOLDEN_LINES)).drop("source_file", "line_no")
    assert sorted(map(repr, from_lines.collect())) == sorted(
        map(repr, m.drop("source_file", "line_no").collect())
    )


def test_counts(m):
    assert rows(reports.sent_by_country(m), ["country"]) == [
        ("BENL", 1), ("DE", 2), ("ES", 4), ("FR", 2), ("IT", 1), ("SE", 1)
    ]
    assert rows(reports.received_by_country(m), ["country"]) == [
        ("", 2), ("???", 1), ("DE", 1), ("ES", 3), ("FR", 1), ("SE", 3)
    ]


def test_ratio(m):
    got = dict(rows(reports.sent_received_ratio(m), ["country"]))
    assert got["BENL"] is None and got["IT"] is None
    assert got["DE"] == 2.0 and got["FR"] == 2.0
    assert got["ES"] == 4 / 3 and got["SE"] == 1 / 3


def test_institutions(m):
    assert rows(reports.sent_by_institution(m), ["institution"]) == [("CIUDA-R", 2), ("MADRID", 2)]
    assert rows(reports.received_by_institution(m), ["institution"]) == [
        ("MADRID", 1), ("VALENCI", 1), ("XX", 1)
    ]


def test_preferred_destination(m):
    assert rows(reports.preferred_destination(m), ["country", "destination"]) == [
        ("BENL", "FR", 1), ("DE", "ES", 2), ("ES", "SE", 3), ("FR", "DE", 1), ("FR", "ES", 1)
    ]
    assert rows(reports.preferred_destination(m, ties="first"), ["country"]) == [
        ("BENL", "FR", 1), ("DE", "ES", 2), ("ES", "SE", 3), ("FR", "DE", 1)
    ]


def test_means(m):
    assert rows(reports.average_age(m), ["label"]) == [("AGE", 22.444)]
    assert rows(reports.average_age_sent(m), ["label"]) == [("AGE", 22.333)]
    assert rows(reports.average_age_received(m), ["label"]) == [("AGE", 21.5)]
    assert rows(reports.average_grant(m), ["label"]) == [("EU", 875.07)]
    assert rows(reports.average_grant_sent(m), ["label"]) == [("ES", 1150.12)]


def test_shares(m):
    assert rows(reports.gender_share(m), ["gender"]) == [("F", 0.636), ("M", 0.364)]
    assert rows(reports.gender_share_sent(m), ["gender"]) == [("F", 0.75), ("M", 0.25)]
    assert rows(reports.gender_share_received(m), ["gender"]) == [("F", 0.667), ("M", 0.333)]
    assert rows(reports.extension_share(m), ["extended"]) == [("N", 0.909), ("Y", 0.091)]
    assert rows(reports.type_level_share(m), ["mobility_type", "study_level"]) == [
        ("C", "2", 0.1), ("P", "1", 0.1), ("P", "S", 0.1), ("S", "1", 0.5), ("S", "2", 0.2)
    ]


def test_periods_and_languages(m):
    assert rows(reports.stay_period_counts(m), ["period"]) == [("1", 2), ("2", 2), ("F", 3)]
    assert rows(reports.language_counts(m), ["language"]) == [
        ("DE", 1), ("EN", 4), ("ES", 1), ("IT", 1), ("SV", 1)
    ]
    assert rows(reports.language_training_rate(m), ["language"]) == [("EN", 0.5)]


def test_companions(m):
    assert rows(reports.country_companions(m), ["label"]) == [("COUNTRY_COMPANIONS", 3)]
    assert rows(reports.university_companions(m), ["label"]) == [("UNIVERSITY_COMPANIONS", 2)]


def test_typed_values(m):
    first = m.where(F.col("line_no") == 2).first()
    assert first.length_study_period == 9.5 and first.study_grant == 2500.5
    assert str(first.study_start_date) == "2011-08-01" and first.taught_host_lang is False
    third = m.where(F.col("line_no") == 4).first()
    assert str(third.study_start_date) == "2012-01-15" and third.study_grant is None
    short = m.where(F.col("line_no") == 12).first()
    assert short.host_institution == "N  OSLO01" and short.country_of_host_institution == ""
    assert short.length_study_period is None and short.taught_host_lang is False
