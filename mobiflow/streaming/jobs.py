"""Structured Streaming versions of the ingest and of running counts.

Delivery files land in a folder as parquet (split records) or parquet
lines; the file source picks new files up in arrival (modification) order,
``max_files_per_trigger`` at a time, and records what each micro-batch read
in its checkpoint.

Exactly once, without deleting anything: the typed rows and the refused
rows go to Spark's parquet file sink, one streaming query each.  The sink
records every committed micro-batch in its ``_spark_metadata`` log and
readers of the folder see only committed files, so a batch replayed after a
failure neither loses nor doubles rows.

Running counts use update mode: each micro-batch appends the groups it
changed, with their new totals, under ``<out>/batch_id=<n>``;
``read_latest`` keeps the newest row per group.  A replayed batch appends
the same totals again, which the newest-row rule absorbs.  No watermark is
set, so late files still update old groups; the state holds one row per
group (countries, destination-months, days), which stays small however many
records arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mobiflow.functions.stay import destination, start_date
from mobiflow.plans.ingest import (
    REJECT_COLUMNS,
    accepted_rows,
    ingest_records,
    refused_rows,
    scan_lines,
    type_lines,
    type_records,
)
from mobiflow.schema import EXCHANGE_COLUMNS, RAW_LINE_SCHEMA, RAW_RECORD_SCHEMA

LINE_REJECT_COLUMNS = ["source_file", "line_no", "raw_line", "n_fields", "reason"]

#: Parts of a running count's state.  Every micro-batch reads and writes files for each
#: of them, and the state holds only one row per group.
STATE_PARTITIONS = 8


def record_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Split delivery records arriving as parquet files in ``landing``."""
    reader = spark.readStream.schema(RAW_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Legacy line files arriving as parquet files in ``landing``."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _batch_path(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _to_files(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start(path)


class IngestQueries:
    """The two streaming queries of an ingest: accepted rows and quarantine."""

    def __init__(self, accepted: StreamingQuery, quarantined: StreamingQuery):
        self.accepted = accepted
        self.quarantined = quarantined

    def awaitTermination(self) -> None:
        self.accepted.awaitTermination()
        self.quarantined.awaitTermination()

    def stop(self) -> None:
        self.accepted.stop()
        self.quarantined.stop()


def _start_split(typed: DataFrame, accepted_cols, rejected_cols, table, quarantine, checkpoint, available_now):
    root = checkpoint.rstrip("/")
    accepted = accepted_rows(typed).select(*accepted_cols)
    rejected = refused_rows(typed).select(*rejected_cols)
    return IngestQueries(
        _to_files(accepted, table, f"{root}/accepted", available_now),
        _to_files(rejected, quarantine, f"{root}/quarantine", available_now),
    )


def start_record_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> IngestQueries:
    """Type arriving split records; append accepted rows to ``table`` and
    refused rows with their reason to ``quarantine``."""
    typed = type_records(record_stream(spark, landing, max_files_per_trigger))
    return _start_split(typed, EXCHANGE_COLUMNS, REJECT_COLUMNS, table, quarantine, checkpoint, available_now)


def start_line_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> IngestQueries:
    """Type arriving legacy lines; skipped header and blank lines go nowhere."""
    typed = type_lines(scan_lines(line_stream(spark, landing, max_files_per_trigger)))
    return _start_split(typed, EXCHANGE_COLUMNS, LINE_REJECT_COLUMNS, table, quarantine, checkpoint, available_now)


def read_appended(spark: SparkSession, table: str, schema_columns: list[str] | None = None) -> DataFrame:
    """The appended table as committed by the file sink."""
    df = spark.read.parquet(table)
    return df.select(*schema_columns) if schema_columns else df


def _update_writer(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(_batch_path(out, batch_id))

    return handle


def start_running_counts(
    counts: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain a streaming aggregation: each micro-batch appends the groups it changed.

    The state is kept in at most ``STATE_PARTITIONS`` parts.  A query that goes on
    from a checkpoint keeps the number it began with.
    """
    writer = counts.writeStream.outputMode("update").foreachBatch(_update_writer(out)).option(
        "checkpointLocation", checkpoint
    )
    # A query takes the session's settings as they are when it starts.
    conf, name = counts.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, min(int(before), STATE_PARTITIONS))
    try:
        return _trigger(writer, available_now).start()
    finally:
        conf.set(name, before)


def read_latest(spark: SparkSession, out: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current result of a running count: the newest row written per group."""
    df = spark.read.parquet(out)
    # Rows of a replayed batch repeat the same totals, so any newest row will do.
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def sent_by_country_counts(raw: DataFrame) -> DataFrame:
    """Running rows per home country over accepted records."""
    return ingest_records(raw).groupBy(F.col("country_of_home_institution").alias("country")).agg(
        F.count(F.lit(1)).alias("n")
    )


def starts_by_month_counts(raw: DataFrame) -> DataFrame:
    """Running rows per (destination, month of the stay's start)."""
    rows = ingest_records(raw).select(
        destination().alias("destination"), F.trunc(start_date(), "month").alias("window_start")
    )
    return (
        rows.where(F.col("destination").isNotNull() & F.col("window_start").isNotNull())
        .groupBy("destination", "window_start")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def arrivals_by_day_counts(raw: DataFrame) -> DataFrame:
    """Rows received per UTC day and home country as written (null when the
    field is missing), with how many typing accepted and refused."""
    typed = type_records(raw.withColumn("_country", F.col("country_of_home_institution")), extra=["_country"])
    return typed.groupBy(utc_day(F.col("received_at")).alias("day"), F.col("_country").alias("country")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
