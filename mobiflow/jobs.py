"""Ready-to-run jobs: each takes a session and the folder holding the raw
tables (``exchange_records.parquet``, ``exchange_lines.parquet``,
``companion_requests.parquet``) and returns a lazy DataFrame.

The jobs type the raw records on the fly.  When many reports run over the
same deliveries, write the typed table once with
``plans.ingest.write_exchange_table`` and call the ``plans`` functions on
``plans.ingest.read_exchange_table`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.operators.filters import filter_equals
from mobiflow.plans import breakdowns, companions, consolidation, ingest, planning, quality, records, reports
from mobiflow.session import checkpoint_root, written_once
from mobiflow.sinks import runs
from mobiflow.sinks.records import export_lines, write_records
from mobiflow.sinks.reports import report_files as write_all_reports
from mobiflow.sources import tables


def typed_records(spark: SparkSession, folder: str, **kept: str) -> DataFrame:
    """Accepted records; ``kept`` names text columns and the value to keep.

    Text columns are typed unchanged, so the raw rows are filtered, at the
    scan, before the others are parsed.
    """
    raw = tables.exchange_records(spark, folder)
    return ingest.ingest_records(filter_equals(raw, kept) if kept else raw)


# Ingest and scans


def ingest_exchange_records(spark: SparkSession, folder: str) -> DataFrame:
    return typed_records(spark, folder)


def ingest_record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.record_rejects(tables.exchange_records(spark, folder))


def scan_exchange_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.scan_lines(tables.exchange_lines(spark, folder))


def ingest_exchange_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_lines(tables.exchange_lines(spark, folder))


def ingest_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.line_rejects(tables.exchange_lines(spark, folder))


def ingest_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_all(tables.exchange_records(spark, folder), tables.exchange_lines(spark, folder))


# The standard reports


def sent_by_country(spark, folder):
    return reports.sent_by_country(typed_records(spark, folder))


def received_by_country(spark, folder):
    return reports.received_by_country(typed_records(spark, folder))


def sent_received_ratio(spark, folder):
    return reports.sent_received_ratio(typed_records(spark, folder))


def sent_by_institution(spark, folder, country="ES"):
    return reports.sent_by_institution(typed_records(spark, folder, country_of_home_institution=country), country)


def received_by_institution(spark, folder, country="ES"):
    return reports.received_by_institution(typed_records(spark, folder, country_of_host_institution=country), country)


def preferred_destination(spark, folder):
    return reports.preferred_destination(typed_records(spark, folder))


def preferred_destination_first(spark, folder):
    return reports.preferred_destination(typed_records(spark, folder), ties="first")


def average_age(spark, folder):
    return reports.average_age(typed_records(spark, folder))


def average_age_sent(spark, folder, country="ES"):
    return reports.average_age_sent(typed_records(spark, folder, country_of_home_institution=country), country)


def average_age_received(spark, folder):
    return reports.average_age_received(typed_records(spark, folder))


def gender_share(spark, folder):
    return reports.gender_share(typed_records(spark, folder))


def gender_share_sent(spark, folder, country="ES"):
    return reports.gender_share_sent(typed_records(spark, folder, country_of_home_institution=country), country)


def gender_share_received(spark, folder):
    return reports.gender_share_received(typed_records(spark, folder))


def stay_period_counts(spark, folder):
    return reports.stay_period_counts(typed_records(spark, folder))


def extension_share(spark, folder):
    return reports.extension_share(typed_records(spark, folder))


def language_counts(spark, folder):
    return reports.language_counts(typed_records(spark, folder))


def language_training_rate(spark, folder):
    return reports.language_training_rate(typed_records(spark, folder))


def language_training_rate_all(spark, folder):
    return reports.language_training_rate(typed_records(spark, folder), None)


def average_grant(spark, folder):
    return reports.average_grant(typed_records(spark, folder))


def average_grant_sent(spark, folder, country="ES"):
    return reports.average_grant_sent(typed_records(spark, folder, country_of_home_institution=country), country)


def type_level_share(spark, folder):
    return reports.type_level_share(typed_records(spark, folder))


def country_companions(spark, folder):
    return reports.country_companions(typed_records(spark, folder))


def university_companions(spark, folder):
    return reports.university_companions(typed_records(spark, folder))


def companions_for_requests(spark, folder):
    return companions.companions_for_requests(typed_records(spark, folder), tables.companion_requests(spark, folder))


def university_companions_for_requests(spark, folder):
    return companions.university_companions_for_requests(
        typed_records(spark, folder), tables.companion_requests(spark, folder)
    )


# Breakdowns over every country


def flows_by_country_pair(spark, folder):
    return breakdowns.flows_by_country_pair(typed_records(spark, folder))


def flows_by_institution_pair(spark, folder):
    return breakdowns.flows_by_institution_pair(typed_records(spark, folder))


def top_destinations_per_country(spark, folder):
    return breakdowns.top_destinations_per_country(typed_records(spark, folder))


def sent_by_institution_all(spark, folder):
    return breakdowns.sent_by_institution_all(typed_records(spark, folder))


def received_by_institution_all(spark, folder):
    return breakdowns.received_by_institution_all(typed_records(spark, folder))


def average_age_by_home_country(spark, folder):
    return breakdowns.average_age_by_home_country(typed_records(spark, folder))


def average_age_by_destination(spark, folder):
    return breakdowns.average_age_by_destination(typed_records(spark, folder))


def gender_share_by_home_country(spark, folder):
    return breakdowns.gender_share_by_home_country(typed_records(spark, folder))


def gender_share_by_destination(spark, folder):
    return breakdowns.gender_share_by_destination(typed_records(spark, folder))


def average_grant_by_home_country(spark, folder):
    return breakdowns.average_grant_by_home_country(typed_records(spark, folder))


def average_grant_by_destination(spark, folder):
    return breakdowns.average_grant_by_destination(typed_records(spark, folder))


def stay_period_by_home_country(spark, folder):
    return breakdowns.stay_period_by_home_country(typed_records(spark, folder))


def extension_share_by_home_country(spark, folder):
    return breakdowns.extension_share_by_home_country(typed_records(spark, folder))


def type_level_share_by_home_country(spark, folder):
    return breakdowns.type_level_share_by_home_country(typed_records(spark, folder))


def language_counts_by_destination(spark, folder):
    return breakdowns.language_counts_by_destination(typed_records(spark, folder))


def exchanges_by_academic_year(spark, folder):
    return breakdowns.exchanges_by_academic_year(typed_records(spark, folder))


def country_profile(spark, folder):
    return breakdowns.country_profile(typed_records(spark, folder))


def top_institution_pairs(spark, folder):
    return breakdowns.top_institution_pairs(typed_records(spark, folder))


# Per-record jobs


def resolve_stay(spark, folder):
    return records.resolve_stay_columns(typed_records(spark, folder))


def record_labels(spark, folder):
    return records.record_labels(typed_records(spark, folder))


def stay_classification(spark, folder):
    return records.stay_classification(typed_records(spark, folder))


def filter_cohort(spark, folder):
    cohort = records.DEFAULT_COHORT
    country = cohort["country_of_home_institution"]
    return records.filter_cohort(typed_records(spark, folder, country_of_home_institution=country), cohort)


# Quality and directory


def delivery_file_summary(spark, folder):
    return quality.delivery_file_summary(tables.exchange_records(spark, folder))


def duplicate_records(spark, folder):
    return quality.duplicate_records(written_once(typed_records(spark, folder)))


def institution_directory(spark, folder):
    return quality.institution_directory(typed_records(spark, folder))


def country_flow_balance(spark, folder):
    return quality.country_flow_balance(typed_records(spark, folder))


def country_code_anomalies(spark, folder):
    return quality.country_code_anomalies(typed_records(spark, folder))


def column_quality_profile(spark, folder):
    return quality.column_quality_profile(tables.exchange_records(spark, folder))


# Writers


def _output(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """The output path of a job; by default below the checkpoint folder."""
    return out_dir or f"{checkpoint_root(spark).rstrip('/')}/{name}"


def export_records(spark, folder, out_dir: str | None = None):
    """Write the typed records as ';' files with a header line, replacing the
    earlier output of ``out_dir``, and return the exported lines."""
    m = written_once(typed_records(spark, folder))
    run = runs.new_run_folder(_output(spark, out_dir, "export-records"))
    write_records(m, run)
    runs.publish(spark, run)
    return export_lines(m)


def report_files(spark, folder, out_dir: str | None = None):
    """Type the records once, compute all standard reports, write one
    tab-separated folder per report and return (report, row_no, line)."""
    typed = ingest.type_records(tables.exchange_records(spark, folder))
    return _typed_reports(spark, typed, _output(spark, out_dir, "report-files"))


def reports_from_files(spark: SparkSession, paths: list[str] | str, out_dir: str):
    """The standard reports over ';' text files, whose fields may be quoted.

    Works like ``report_files``: each run replaces what readers of ``out_dir``
    get.  Refused lines are set aside with their reason.
    """
    lines = ingest.scan_lines(tables.delivery_lines(spark, paths), quotes=True)
    return _typed_reports(spark, ingest.type_lines(lines), out_dir)


def _typed_reports(spark: SparkSession, typed: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed table, refused rows apart, then the reports over it."""
    table = runs.new_run_folder(f"{out_dir.rstrip('/')}/exchange_table")
    ingest.write_typed(typed, table)
    runs.publish(spark, table)
    return write_all_reports(spark, ingest.read_exchange_table(spark, table), out_dir)


# Repeated deliveries counted once


def _everything(spark: SparkSession, folder: str) -> DataFrame:
    """The typed rows of both deliveries, written once, since several steps read them."""
    return written_once(ingest_all_sources(spark, folder))


def consolidated_exchanges(spark, folder, out_dir: str | None = None):
    """Write the exchange table in which repeated deliveries count once, replacing the one before."""
    rows = consolidation.consolidate(_everything(spark, folder))
    return runs.replace_table(rows, _output(spark, out_dir, "consolidated-exchanges"))


def report_changes(spark, folder):
    rows = _everything(spark, folder)
    return consolidation.report_changes(rows, runs.replace_table(consolidation.consolidate(rows), _output(spark, None, "report-changes")))


def completed_countries(spark, folder, out_dir: str | None = None):
    """Write the consolidated table with missing country codes filled in, replacing the one before."""
    rows = consolidated_exchanges(spark, folder)
    return runs.replace_table(consolidation.complete_countries(rows), _output(spark, out_dir, "completed-countries"))


def partnership_periods(spark, folder):
    return planning.partnership_periods(consolidation.consolidate(_everything(spark, folder)))


def open_data_table(spark, folder, k: int = 5, out_dir: str | None = None):
    """Write the open-data table, replacing the one before, unless a line covers fewer than ``k`` students."""
    lines = planning.open_data_table(consolidation.consolidate(_everything(spark, folder)), k)
    return runs.replace_table(lines, _output(spark, out_dir, "open-data"), F.col("students") >= k)


def peak_students_present(spark, folder):
    return planning.peak_students_present(typed_records(spark, folder))


def unusual_grants(spark, folder):
    return planning.unusual_grants(typed_records(spark, folder))


# Approximate aggregates


def approx_distinct_institutions(spark, folder):
    from mobiflow.plans import approx

    return approx.approx_distinct_institutions(typed_records(spark, folder))


def approx_age_quantiles(spark, folder):
    from mobiflow.plans import approx

    return approx.approx_age_quantiles(typed_records(spark, folder))


def approx_grant_quantiles(spark, folder):
    from mobiflow.plans import approx

    return approx.approx_grant_quantiles(typed_records(spark, folder))


def approx_top_host_institutions(spark, folder):
    from mobiflow.plans import approx

    return approx.approx_top_host_institutions(typed_records(spark, folder))


# Network


def institution_rank(spark, folder):
    from mobiflow.graph import network

    return network.institution_rank(typed_records(spark, folder))


def institution_components(spark, folder):
    from mobiflow.graph import network

    return network.institution_components(typed_records(spark, folder))


# Learned models


def grant_regression(spark, folder):
    from mobiflow.ml import models

    return models.grant_regression(typed_records(spark, folder))


def full_year_classifier(spark, folder):
    from mobiflow.ml import models

    return models.full_year_classifier(typed_records(spark, folder))


def destination_recommender(spark, folder):
    from mobiflow.ml import recommender

    return recommender.destination_recommender(typed_records(spark, folder))


def institution_clusters(spark, folder):
    from mobiflow.ml import models

    return models.institution_clusters(typed_records(spark, folder))


def stay_length_distribution(spark, folder):
    return breakdowns.stay_length_distribution(typed_records(spark, folder))


def late_deliveries(spark, folder):
    return quality.late_deliveries(tables.exchange_records(spark, folder))
