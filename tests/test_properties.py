"""Laws the reports obey on the shared test tables."""

from pyspark.sql import functions as F

from mobiflow.plans import ingest, reports
from mobiflow.sources import tables


def test_counts_sum_to_rows(spark, data_root):
    raw = tables.exchange_records(spark, f"{data_root}/sf0.001")
    m = ingest.ingest_records(raw)
    total = m.count()
    assert reports.sent_by_country(m).agg(F.sum("n")).first()[0] == total
    assert reports.received_by_country(m).agg(F.sum("n")).first()[0] == total
    assert total + ingest.record_rejects(raw).count() == raw.count()


def test_doubling_input_doubles_counts_and_keeps_shares(spark, data_root):
    m = ingest.ingest_records(tables.exchange_records(spark, f"{data_root}/sf0.001"))
    doubled = m.unionByName(m)
    once = dict(map(tuple, reports.sent_by_country(m).collect()))
    twice = dict(map(tuple, reports.sent_by_country(doubled).collect()))
    assert twice == {k: 2 * v for k, v in once.items()}
    assert sorted(map(tuple, reports.gender_share(m).collect())) == sorted(map(tuple, reports.gender_share(doubled).collect()))
    assert reports.average_grant(m).collect() == reports.average_grant(doubled).collect()


def test_repartitioning_changes_nothing(spark, data_root):
    m = ingest.ingest_records(tables.exchange_records(spark, f"{data_root}/sf0.001"))
    for fn in (reports.preferred_destination, reports.type_level_share, reports.stay_period_counts):
        assert sorted(map(repr, fn(m).collect())) == sorted(map(repr, fn(m.repartition(7)).collect()))


def test_written_table_matches_lazy_ingest(spark, data_root, scratch):
    raw = tables.exchange_records(spark, f"{data_root}/sf0.001")
    path = f"{scratch}/table"
    ingest.write_exchange_table(raw, path)
    assert ingest.read_exchange_table(spark, path).count() == ingest.ingest_records(raw).count()
    assert ingest.read_rejects(spark, path).count() == ingest.record_rejects(raw).count()
