"""Reports for every country (or pair) in one pass.

The standard reports answer for one parameter value at a time; these group by
the parameter instead, so one job serves all countries.  Each is one
aggregation (partial then final), followed where needed by a window over the
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.functions.codes import institution_city, language
from mobiflow.functions.rounding import round_half_down
from mobiflow.functions.stay import destination, extended, grant_amount, period, start_date, stay_length
from mobiflow.operators.aggregates import count_by, share_by
from mobiflow.operators.windows import rank_within
from mobiflow.plans.reports import HOME, HOST, destination_flows


def flows_by_country_pair(m: DataFrame) -> DataFrame:
    """Rows per (home country, destination) over rows with a destination."""
    return destination_flows(m)


def flows_by_institution_pair(m: DataFrame) -> DataFrame:
    """Rows per (home institution, host institution), both non-empty, exact text."""
    rows = m.where((F.col("home_institution") != "") & (F.col("host_institution") != ""))
    return count_by(rows, "home_institution", "host_institution")


def top_destinations_per_country(m: DataFrame, k: int = 3) -> DataFrame:
    """Destinations ranked at most ``k`` per home country (ties share a rank)."""
    return rank_within(destination_flows(m), ["country"], "n", k).select("country", "destination", "n", "rank")


def _city_counts(m: DataFrame, country_col: str, code_col: str) -> DataFrame:
    rows = m.where(F.col(code_col) != "")
    return count_by(rows, F.col(country_col).alias("country"), institution_city(code_col).alias("institution"))


def sent_by_institution_all(m: DataFrame) -> DataFrame:
    """Rows per (home country, home city code), every country at once."""
    return _city_counts(m, HOME, "home_institution")


def received_by_institution_all(m: DataFrame) -> DataFrame:
    """Rows per (host country, host city code), every country at once."""
    return _city_counts(m, HOST, "host_institution")


def _age_by(rows: DataFrame, key) -> DataFrame:
    return rows.where(F.col("age") > 0).groupBy(key).agg(
        round_half_down(F.avg("age"), 3).alias("mean_age"), F.count(F.lit(1)).alias("n_students")
    )


def average_age_by_home_country(m: DataFrame) -> DataFrame:
    return _age_by(m, F.col(HOME).alias("country"))


def average_age_by_destination(m: DataFrame) -> DataFrame:
    rows = m.withColumn("destination", destination()).where(F.col("destination").isNotNull())
    return _age_by(rows, "destination")


def _gender_by(rows: DataFrame, key) -> DataFrame:
    known = F.count(F.lit(1))
    return rows.where(F.col("gender").isNotNull()).groupBy(key).agg(
        round_half_down(F.count_if(F.col("gender") == "F") / known, 3).alias("female_share"),
        round_half_down(F.count_if(F.col("gender") == "M") / known, 3).alias("male_share"),
        known.alias("n_known"),
    )


def gender_share_by_home_country(m: DataFrame) -> DataFrame:
    return _gender_by(m, F.col(HOME).alias("country"))


def gender_share_by_destination(m: DataFrame) -> DataFrame:
    rows = m.withColumn("destination", destination()).where(F.col("destination").isNotNull())
    return _gender_by(rows, "destination")


def _grant_by(rows: DataFrame, key) -> DataFrame:
    stays = rows.where(F.col("mobility_type").isin("S", "P"))
    return stays.groupBy(key).agg(
        round_half_down(F.avg(grant_amount()), 2).alias("mean_grant"), F.count(F.lit(1)).alias("n_stays")
    )


def average_grant_by_home_country(m: DataFrame) -> DataFrame:
    return _grant_by(m, F.col(HOME).alias("country"))


def average_grant_by_destination(m: DataFrame) -> DataFrame:
    rows = m.withColumn("destination", destination()).where(F.col("destination").isNotNull())
    return _grant_by(rows, "destination")


def stay_period_by_home_country(m: DataFrame) -> DataFrame:
    rows = m.select(F.col(HOME).alias("country"), period(start_date(), stay_length()).alias("period"))
    return count_by(rows.where(F.col("period").isNotNull()), "country", "period")


def extension_share_by_home_country(m: DataFrame) -> DataFrame:
    rows = m.select(F.col(HOME).alias("country"), extended(start_date(), stay_length()).alias("extended"))
    n = F.count(F.lit(1))
    return rows.groupBy("country").agg(
        round_half_down(F.count_if(F.col("extended") == "Y") / n, 3).alias("share_extended"), n.alias("n")
    )


def type_level_share_by_home_country(m: DataFrame) -> DataFrame:
    rows = m.where(F.col("mobility_type").isNotNull() & F.col("study_level").isNotNull()).withColumnRenamed(
        HOME, "country"
    )
    return share_by(rows, ["mobility_type", "study_level"], within=["country"])


def language_counts_by_destination(m: DataFrame) -> DataFrame:
    rows = m.select(destination().alias("destination"), language().alias("language")).where(
        F.col("destination").isNotNull() & F.col("language").isNotNull()
    )
    return count_by(rows, "destination", "language")


def academic_year(start) -> F.Column:
    """Academic year of a start date: its year from September on, else the year before."""
    return F.when(F.month(start) >= 9, F.year(start)).otherwise(F.year(start) - 1).cast("int")


def exchanges_by_academic_year(m: DataFrame) -> DataFrame:
    rows = m.select(F.col(HOME).alias("country"), start_date().alias("start")).where(F.col("start").isNotNull())
    return count_by(rows, "country", academic_year(F.col("start")).alias("academic_year"))


def country_profile(m: DataFrame) -> DataFrame:
    """One row per home country: sent, received, mean age, female share,
    mean grant and full-year stays, from one aggregation per side."""
    stay_type = F.col("mobility_type").isin("S", "P")
    known = F.count_if(F.col("gender").isNotNull())
    sent = m.groupBy(F.col(HOME).alias("country")).agg(
        F.count(F.lit(1)).alias("sent"),
        round_half_down(F.avg(F.when(F.col("age") > 0, F.col("age"))), 3).alias("mean_age"),
        round_half_down(F.try_divide(F.count_if(F.col("gender") == "F"), known), 3).alias("female_share"),
        round_half_down(F.avg(F.when(stay_type, grant_amount())), 2).alias("mean_grant"),
        F.count_if(period(start_date(), stay_length()) == "F").alias("full_year"),
    )
    received = count_by(m, F.col(HOST).alias("country"), name="received")
    return sent.join(received, "country", "left").select(
        "country",
        "sent",
        F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
        "mean_age",
        "female_share",
        "mean_grant",
        "full_year",
    )


def top_institution_pairs(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (home, host) institution pairs per home country; ties share a rank."""
    rows = m.where((F.col("home_institution") != "") & (F.col("host_institution") != ""))
    counts = count_by(rows, F.col(HOME).alias("country"), "home_institution", "host_institution")
    return rank_within(counts, ["country"], "n", k).select(
        "country", "home_institution", "host_institution", "n", "rank"
    )


def stay_length_distribution(m: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (destination, mobility type) of study and placement stays with a
    positive length: count, mean length (3 decimals) and approximate
    quartiles of the length, for planning grant budgets."""
    rows = m.where(F.col("mobility_type").isin("S", "P")).select(
        destination().alias("destination"), "mobility_type", stay_length().alias("stay_length")
    )
    q = F.percentile_approx("stay_length", [0.25, 0.5, 0.75], accuracy)
    return (
        rows.where(F.col("destination").isNotNull() & (F.col("stay_length") > 0))
        .groupBy("destination", "mobility_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            round_half_down(F.avg("stay_length"), 3).alias("mean_length"),
            q.alias("_q"),
        )
        .select(
            "destination",
            "mobility_type",
            "n",
            "mean_length",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )
