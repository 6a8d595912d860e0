"""Streaming jobs give the batch answers, across micro-batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from mobiflow.plans import ingest, reports
from mobiflow.streaming import jobs as stream
from mobiflow.sources import tables


def _stage(raw, landing, files):
    """Write each delivery file's rows as its own parquet file, in order."""
    for f in files:
        raw.where(F.col("source_file") == f).coalesce(1).write.mode("append").parquet(landing)


def _files_in_arrival_order(raw):
    return [r.source_file for r in raw.groupBy("source_file").agg(F.min("received_at").alias("t")).orderBy("t", "source_file").collect()]


@pytest.fixture()
def setup(spark, data_root, scratch):
    raw = tables.exchange_records(spark, f"{data_root}/sf0.001")
    return raw, _files_in_arrival_order(raw), scratch


def _same(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_record_ingest_survives_restart(spark, setup):
    raw, files, d = setup
    half = len(files) // 2
    _stage(raw, f"{d}/landing", files[:half])
    args = (spark, f"{d}/landing", f"{d}/table", f"{d}/quarantine", f"{d}/ckpt")
    stream.start_record_ingest(*args, max_files_per_trigger=1).awaitTermination()
    _stage(raw, f"{d}/landing", files[half:])
    stream.start_record_ingest(*args, max_files_per_trigger=2).awaitTermination()
    _same(stream.read_appended(spark, f"{d}/table", ingest.EXCHANGE_COLUMNS), ingest.ingest_records(raw))
    _same(stream.read_appended(spark, f"{d}/quarantine", ingest.REJECT_COLUMNS), ingest.record_rejects(raw))


def test_running_counts(spark, setup):
    raw, files, d = setup
    landing = f"{d}/landing"
    _stage(raw, landing, files[:1])
    runs = [
        ("sent", stream.sent_by_country_counts, ["country"], ["n"]),
        ("months", stream.starts_by_month_counts, ["destination", "window_start"], ["n"]),
        ("days", stream.arrivals_by_day_counts, ["day", "country"], ["rows", "accepted", "rejected"]),
    ]

    def run_all():
        for name, fn, _, _ in runs:
            counts = fn(stream.record_stream(spark, landing, max_files_per_trigger=1))
            stream.start_running_counts(counts, f"{d}/{name}", f"{d}/ckpt-{name}").awaitTermination()

    run_all()
    _stage(raw, landing, files[1:])
    run_all()
    got = {name: stream.read_latest(spark, f"{d}/{name}", keys, values) for name, _, keys, values in runs}
    m = ingest.ingest_records(raw)
    _same(got["sent"].select("country", "n"), reports.sent_by_country(m))
    _same(got["months"], stream.starts_by_month_counts(raw))
    _same(got["days"], stream.arrivals_by_day_counts(raw))
    assert got["days"].agg(F.sum("rows")).first()[0] == raw.count()


def test_line_ingest(spark, data_root, scratch):
    lines = tables.exchange_lines(spark, f"{data_root}/sf0.001")
    files = _files_in_arrival_order(lines)
    _stage(lines, f"{scratch}/landing", files)
    stream.start_line_ingest(
        spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ckpt", max_files_per_trigger=1
    ).awaitTermination()
    _same(stream.read_appended(spark, f"{scratch}/table", ingest.EXCHANGE_COLUMNS), ingest.ingest_lines(lines))
    _same(
        stream.read_appended(spark, f"{scratch}/quarantine", stream.LINE_REJECT_COLUMNS), ingest.line_rejects(lines)
    )
    assert os.path.isdir(f"{scratch}/ckpt/accepted/offsets") and os.path.isdir(f"{scratch}/table/_spark_metadata")


def test_running_counts_keep_their_state_in_few_parts(spark, scratch):
    rows = spark.createDataFrame([("a",), ("b",), ("a",)], "name string")
    rows.write.parquet(f"{scratch}/landing")
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "40")
    try:
        counts = spark.readStream.schema(rows.schema).parquet(f"{scratch}/landing").groupBy("name").agg(F.count("*").alias("n"))
        stream.start_running_counts(counts, f"{scratch}/result", f"{scratch}/ckpt").awaitTermination()
        assert spark.conf.get(name) == "40"
    finally:
        spark.conf.set(name, before)
    parts = [p for p in os.listdir(f"{scratch}/ckpt/state/0") if p.isdigit()]
    assert len(parts) == stream.STATE_PARTITIONS
    _same(stream.read_latest(spark, f"{scratch}/result", ["name"], ["n"]), spark.createDataFrame([("a", 2), ("b", 1)], "name string, n long"))
