"""Plan shape: native expressions only, pushdown and pruning at the scan."""

import pytest

from mobiflow import jobs
from tests.fixtures import GOLDEN_LINES, records_df


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for name in ("sent_by_country", "preferred_destination", "country_profile", "companions_for_requests",
                 "ingest_exchange_lines", "duplicate_records", "column_quality_profile"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.scan_exchange_lines(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<source_file:string,line_no:bigint,received_at:timestamp,line:string>" in plan


def test_building_a_report_runs_no_job(spark, data_root):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    jobs.sent_received_ratio(spark, f"{data_root}/sf0.001")
    jobs.preferred_destination(spark, f"{data_root}/sf0.001")
    assert set(tracker.getJobIdsForGroup(None)) == before


def test_typing_stays_in_methods_the_jvm_compiles(spark, data_root):
    """Methods beyond 8,000 bytes are interpreted for every row."""
    debug = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package")
    for name in ("ingest_exchange_records", "ingest_record_rejects", "ingest_exchange_lines", "ingest_line_rejects",
                 "stay_classification", "filter_cohort", "resolve_stay", "record_labels"):
        plan = getattr(jobs, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan()
        stages = debug.codegenStringSeq(plan).iterator()
        while stages.hasNext():
            assert stages.next()._3().maxMethodCodeSize() < 8000, name


@pytest.mark.parametrize("job", [jobs.export_records, jobs.duplicate_records, jobs.grant_regression, jobs.full_year_classifier])
def test_jobs_of_several_steps_type_the_records_once(spark, tmp_path, job):
    records_df(spark, GOLDEN_LINES).write.parquet(f"{tmp_path}/exchange_records.parquet")
    files = job(spark, str(tmp_path)).inputFiles()
    assert files and not any("exchange_records.parquet" in file for file in files)
