"""Write reports as headerless tab-separated folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.operators.ordering import number_rows
from mobiflow.plans.reports import STANDARD_REPORTS
from mobiflow.sinks.runs import current_run, new_run_folder, publish
from mobiflow.sinks.text import value_text


def report_rows(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """One report as (report, sort_key, line): its columns tab-joined."""
    types = dict(df.dtypes)
    line = F.concat_ws("\t", *[value_text(c, types[c]) for c in df.columns])
    sort_key = F.array(*[F.col(k).cast("string") for k in keys])
    return df.select(F.lit(name).alias("report"), sort_key.alias("sort_key"), line.alias("line"))


def report_lines(m: DataFrame, reports: dict | None = None) -> DataFrame:
    """All reports as (report, row_no, line), rows numbered in key order.

    Text keys order by code point ('' before '???' before letters).  A report
    with many rows is sorted and numbered by many tasks.
    """
    reports = STANDARD_REPORTS if reports is None else reports
    parts = [report_rows(name, fn(m), keys) for name, (fn, keys) in reports.items()]
    rows = number_rows(reduce(DataFrame.unionByName, parts), ["report"], ["sort_key", "line"])
    return rows.select("report", F.col("row_no").cast("int").alias("row_no"), "line")


def write_report_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one headerless folder per report (``<path>/report=<name>``).

    A long report has several part files, whose names are in row order.
    Spark's committer writes ``_SUCCESS`` once every report has been written,
    and a failing report fails the whole job."""
    (
        lines.repartitionByRange("report", "row_no")
        .sortWithinPartitions("report", "row_no")
        .select("report", "line")
        .write.mode(mode)
        .partitionBy("report")
        .text(path)
    )


def write_report(
    df: DataFrame, path: str, keys: list[str], mode: str = "errorifexists", single_file: bool = False
) -> None:
    """Write one report as headerless tab-separated text in key order.

    ``single_file`` writes one part file, for small reports only: the sorted
    partitions are concatenated in order by a single task.
    """
    types = dict(df.dtypes)
    line = F.concat_ws("\t", *[value_text(c, types[c]) for c in df.columns])
    ordered = df.orderBy(*keys).select(line.alias("value"))
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode(mode).text(path)


def report_files(spark: SparkSession, m: DataFrame, out_dir: str) -> DataFrame:
    """Compute every standard report with default parameters and write them.

    A new run below ``out_dir`` gets the numbered lines as the parquet table
    ``lines`` (one job computing all reports) and one text folder per report
    under ``reports``.  Only then does it replace the run before: readers of
    ``out_dir`` (``read_reports``, ``runs.current_run``) see whole runs.
    Returns the lines read back.
    """
    run = new_run_folder(out_dir)
    report_lines(m).write.parquet(f"{run}/lines")
    written = spark.read.parquet(f"{run}/lines")
    write_report_lines(written, f"{run}/reports")
    publish(spark, run)
    return written


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """(report, row_no, line) of the newest complete run below ``out_dir``."""
    return spark.read.parquet(f"{current_run(spark, out_dir)}/lines")
