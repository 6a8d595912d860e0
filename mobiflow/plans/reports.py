"""The standard reports over the typed exchange table ``m``.

Each report takes the typed table (``plans.ingest.ingest_records`` or a
table written by ``write_exchange_table``), so refused rows count nowhere and
repeated rows count each time.  Defaults are the usual parameters.  Results
are unordered DataFrames; ``sinks.report_files`` orders and writes them.

Every report aggregates before it joins, ranks or divides, so the wide
operations after the first shuffle run on one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.functions.codes import code_tail, institution_city, institution_key, language, well_formed_country
from mobiflow.functions.stay import destination, extended, grant_amount, period, start_date, stay_length
from mobiflow.operators.aggregates import count_by, mean_of, rate_by, share_by
from mobiflow.operators.joins import flow_balance
from mobiflow.operators.windows import top_per_group

HOME = "country_of_home_institution"
HOST = "country_of_host_institution"


def _label(df: DataFrame, label: str, value: str) -> DataFrame:
    return df.select(F.lit(label).alias("label"), value)


def sent_by_country(m: DataFrame) -> DataFrame:
    """Rows per home country, codes exactly as written ('' included)."""
    return count_by(m, F.col(HOME).alias("country"))


def received_by_country(m: DataFrame) -> DataFrame:
    """Rows per host-institution country; '' and '???' are keys too."""
    return count_by(m, F.col(HOST).alias("country"))


def sent_received_ratio(m: DataFrame) -> DataFrame:
    """Sent over received per country, unrounded.

    Only well-formed host codes count as received.  0.0 when a country only
    receives, null when it only sends.
    """
    balance = flow_balance(m, HOME, HOST, well_formed_country(HOST))
    return balance.select(
        "country", F.when(F.col("received") > 0, F.col("sent") / F.col("received")).alias("ratio")
    )


def _institution_counts(m: DataFrame, country_col: str, code_col: str, country: str, prefix: str) -> DataFrame:
    rows = m.where((F.col(country_col) == country) & F.col(code_col).startswith(prefix))
    return count_by(rows, institution_city(code_col).alias("institution"))


def sent_by_institution(m: DataFrame, country: str = "ES", prefix: str = "E") -> DataFrame:
    """Rows per city code of the home institution, for one country's codes."""
    return _institution_counts(m, HOME, "home_institution", country, prefix)


def received_by_institution(m: DataFrame, country: str = "ES", prefix: str = "E") -> DataFrame:
    """Rows per city code of the host institution, for one country's codes."""
    return _institution_counts(m, HOST, "host_institution", country, prefix)


def destination_flows(m: DataFrame) -> DataFrame:
    """Rows per (home country, destination) over rows with a destination."""
    rows = m.withColumn("destination", destination()).where(F.col("destination").isNotNull())
    return count_by(rows, F.col(HOME).alias("country"), "destination")


def preferred_destination(m: DataFrame, ties: str = "all") -> DataFrame:
    """Most frequent destination per home country; all tied destinations
    kept, or with ``ties='first'`` the smallest one."""
    return top_per_group(destination_flows(m), ["country"], "n", ties=ties, tiebreak=["destination"]).select(
        "country", "destination", "n"
    )


def _mean_age(rows: DataFrame) -> DataFrame:
    return _label(mean_of(rows.where(F.col("age") > 0), "age", 3), "AGE", "mean")


def average_age(m: DataFrame) -> DataFrame:
    """Mean of ages above 0; one row labelled AGE, null when none qualifies."""
    return _mean_age(m)


def average_age_sent(m: DataFrame, country: str = "ES") -> DataFrame:
    return _mean_age(m.where(F.col(HOME) == country))


def average_age_received(m: DataFrame, country: str = "ES") -> DataFrame:
    """Mean age over rows whose destination is ``country`` (placements by
    placement country)."""
    return _mean_age(m.where(destination() == country))


def _gender_share(rows: DataFrame) -> DataFrame:
    return share_by(rows.where(F.col("gender").isNotNull()), ["gender"])


def gender_share(m: DataFrame) -> DataFrame:
    """Share of F and M among rows with a known gender."""
    return _gender_share(m)


def gender_share_sent(m: DataFrame, country: str = "ES") -> DataFrame:
    return _gender_share(m.where(F.col(HOME) == country))


def gender_share_received(m: DataFrame, country: str = "ES") -> DataFrame:
    return _gender_share(m.where(destination() == country))


def stay_period_counts(m: DataFrame, full_year: float = 7, split_month: int = 6) -> DataFrame:
    """Rows per semester period: '1' fall, '2' spring, 'F' full year."""
    rows = m.select(period(start_date(), stay_length(), full_year, split_month).alias("period"))
    return count_by(rows.where(F.col("period").isNotNull()), "period")


def extension_share(m: DataFrame, full_year: float = 7, split_month: int = 6) -> DataFrame:
    """Share of all rows whose fall start extends to the full year (Y) or not (N)."""
    rows = m.select(extended(start_date(), stay_length(), full_year, split_month).alias("extended"))
    return share_by(rows, ["extended"])


def language_counts(m: DataFrame) -> DataFrame:
    """Rows per upper-cased, untrimmed teaching language; '' dropped."""
    rows = m.select(language().alias("language")).where(F.col("language").isNotNull())
    return count_by(rows, "language")


def language_training_rate(m: DataFrame, lang: str | None = "EN") -> DataFrame:
    """Among rows taught in ``lang``, the share with host-language training.
    ``lang=None`` gives every language."""
    rows = m.select(language().alias("language"), "taught_host_lang").where(F.col("language").isNotNull())
    if lang is not None:
        rows = rows.where(F.col("language") == lang)
    return rate_by(rows, ["language"], "taught_host_lang")


def _mean_grant(rows: DataFrame, label: str) -> DataFrame:
    stays = rows.where(F.col("mobility_type").isin("S", "P")).select(grant_amount().alias("g"))
    return _label(mean_of(stays, "g", 2), label, "mean")


def average_grant(m: DataFrame) -> DataFrame:
    """Mean grant over study and placement stays, a missing grant as 0; 2 decimals."""
    return _mean_grant(m, "EU")


def average_grant_sent(m: DataFrame, country: str = "ES") -> DataFrame:
    return _mean_grant(m.where(F.col(HOME) == country), country)


def type_level_share(m: DataFrame) -> DataFrame:
    """Joint distribution over (mobility_type, study_level), both known."""
    rows = m.where(F.col("mobility_type").isNotNull() & F.col("study_level").isNotNull())
    return share_by(rows, ["mobility_type", "study_level"])


def _companions(m: DataFrame, home: Column, host: Column, anchor: Column, label: str) -> DataFrame:
    """Rows of the smallest (home, host) pair that holds an anchor, else 0.

    One aggregation gives each pair's rows and whether it holds an anchor.
    """
    pairs = m.groupBy(home.alias("home"), host.alias("host")).agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or(anchor).alias("anchored")
    )
    smallest = pairs.where("anchored").agg(F.min_by("rows", F.struct("home", "host")).alias("n"))
    return _label(smallest.select(F.coalesce("n", F.lit(0)).cast("bigint").alias("n")), label, "n")


def country_companions(m: DataFrame, home: str = "CIUDA-R", host: str = "VASTERA", age: int = 22) -> DataFrame:
    """Rows sharing the home and host countries of a reference student.

    Anchors have ``age`` and codes whose text from the 4th character starts
    with ``home`` and ``host``; the smallest country pair among them is used.
    No anchor gives 0.
    """
    anchor = (
        (F.col("age") == age)
        & code_tail("home_institution").startswith(home)
        & code_tail("host_institution").startswith(host)
    )
    return _companions(m, F.col(HOME), F.col(HOST), anchor, "COUNTRY_COMPANIONS")


def university_companions(m: DataFrame, home: str = "CIUDA-R", host: str = "VASTERA", age: int = 22) -> DataFrame:
    """Rows sharing the home and host university keys of a reference student."""
    home_key, host_key = institution_key("home_institution"), institution_key("host_institution")
    anchor = (F.col("age") == age) & home_key.startswith(home) & host_key.startswith(host)
    return _companions(m, home_key, host_key, anchor, "UNIVERSITY_COMPANIONS")


# Report name -> (function with default parameters, key columns).
STANDARD_REPORTS = {
    "sent_by_country": (sent_by_country, ["country"]),
    "received_by_country": (received_by_country, ["country"]),
    "sent_received_ratio": (sent_received_ratio, ["country"]),
    "sent_by_institution": (sent_by_institution, ["institution"]),
    "received_by_institution": (received_by_institution, ["institution"]),
    "preferred_destination": (preferred_destination, ["country", "destination"]),
    "average_age": (average_age, ["label"]),
    "average_age_sent": (average_age_sent, ["label"]),
    "average_age_received": (average_age_received, ["label"]),
    "gender_share": (gender_share, ["gender"]),
    "gender_share_sent": (gender_share_sent, ["gender"]),
    "gender_share_received": (gender_share_received, ["gender"]),
    "stay_period_counts": (stay_period_counts, ["period"]),
    "extension_share": (extension_share, ["extended"]),
    "language_counts": (language_counts, ["language"]),
    "language_training_rate": (language_training_rate, ["language"]),
    "average_grant": (average_grant, ["label"]),
    "average_grant_sent": (average_grant_sent, ["label"]),
    "type_level_share": (type_level_share, ["mobility_type", "study_level"]),
    "country_companions": (country_companions, ["label"]),
    "university_companions": (university_companions, ["label"]),
}

# Columns -> reports that read no others and only count rows or average whole
# numbers.  They give the same over a table of these columns in which equal rows
# stand once, with their number as ``equal_rows``; it has far fewer rows.
COUNTED_REPORTS = {
    (HOME, HOST, "country_of_work_placement", "mobility_type", "study_level"): [
        "sent_by_country", "received_by_country", "sent_received_ratio", "preferred_destination", "type_level_share",
    ],
    (HOME, "gender", "age"): ["average_age", "average_age_sent", "gender_share", "gender_share_sent"],
    (HOST, "country_of_work_placement", "mobility_type", "gender", "age"): ["average_age_received", "gender_share_received"],
}
