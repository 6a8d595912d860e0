"""Readers for the raw exchange tables and for delivery files on storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mobiflow.schema import FIELDS, RAW_LINE_SCHEMA, RAW_RECORD_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def exchange_records(spark: SparkSession, folder: str) -> DataFrame:
    """Split delivery records: provenance plus the 17 fields as raw text."""
    return spark.read.schema(RAW_RECORD_SCHEMA).parquet(table_path(folder, "exchange_records"))


def exchange_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unsplit legacy lines: provenance plus the raw ``line``."""
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(table_path(folder, "exchange_lines"))


def companion_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Anchor requests for the companion reports."""
    return read_table(spark, folder, "companion_requests")


def delivery_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read ';'-separated delivery files on storage as unsplit lines.

    Files are split by Spark's text source like any other input, so one large
    file is read by many tasks.  ``source_file`` is the file's path and
    ``received_at`` its modification time; a distributed line reader cannot
    know line numbers, so ``line_no`` is null.  The result has the shape of
    the legacy line table and goes through the same scan and ingest.
    """
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )


def scan_delimited(spark: SparkSession, paths: list[str] | str, sep: str = ";", quotes: bool = True) -> DataFrame:
    """Read delimited delivery files into the 17 raw text fields by position.

    Lines are split by ``scan_lines``: empty fields stay '', missing trailing
    fields are null, header lines and blank lines are skipped.  Fields may stand
    in double quotes but end on their line (see ``exported_records``).
    """
    from mobiflow.plans.ingest import scan_lines

    return scan_lines(delivery_lines(spark, paths), sep, quotes)


def exported_records(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read files written by ``sinks.records.write_records`` as split records.

    Quoted fields may hold line breaks there.  Such a file cannot be cut at any
    line break, so each is read by one task; the writer makes many files.
    """
    fields = StructType([StructField(name, StringType()) for name in FIELDS])
    options = {"sep": ";", "quote": '"', "escape": '"', "lineSep": "\n", "multiLine": True, "header": True, "enforceSchema": True}
    df = spark.read.schema(fields).options(**options).csv(paths)
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        # The reader takes an empty field for null; an exported record has all its fields.
        *[F.coalesce(name, F.lit("")).alias(name) for name in FIELDS],
    )
