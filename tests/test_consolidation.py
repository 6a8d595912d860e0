"""Laws of the consolidated table and of the reports built on it."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from mobiflow import jobs
from mobiflow.operators.aggregates import EQUAL_ROWS, count_by
from mobiflow.plans import consolidation, ingest, planning
from mobiflow.plans.reports import COUNTED_REPORTS, STANDARD_REPORTS
from mobiflow.schema import EXCHANGE_SCHEMA, FIELDS
from tests.fixtures import GOLDEN_LINES, records_df


@pytest.fixture(scope="module")
def everything(spark, data_root):
    return jobs.ingest_all_sources(spark, f"{data_root}/odd").cache()


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_loading_and_sending_again_changes_nothing(everything):
    once = consolidation.consolidate(everything).cache()
    again = everything.unionByName(everything.where("line_no % 3 = 0"))
    originals = everything.where("source_file not like '%r.csv'")
    resent = originals.where("line_no % 2 = 0").withColumn("source_file", F.concat("source_file", F.lit("_r.csv")))
    assert _rows(consolidation.consolidate(again.unionByName(resent))) == _rows(once)
    places = ["origin", "source_file", "line_no"]
    assert _rows(once.where("source_file not like '%r.csv'").select(*places)) == _rows(originals.select(*places).distinct())


def test_corrections_are_picked_out_once(spark, everything, scratch):
    originals = everything.where("source_file not like '%r.csv'").limit(30)
    originals.write.parquet(f"{scratch}/rows")
    # Made-up corrections: one equals an original and one does not, both loaded twice.
    two = originals.orderBy("source_file", "line_no").limit(2).withColumns(
        {"source_file": F.lit("again_r.csv"), "line_no": F.monotonically_increasing_id(), "age": F.when(F.monotonically_increasing_id() == 0, F.col("age")).otherwise(777)}
    )
    two.unionByName(two).write.mode("append").parquet(f"{scratch}/rows")
    once = consolidation.consolidate(spark.read.parquet(f"{scratch}/rows"))
    assert [r.age for r in once.where("source_file = 'again_r.csv'").collect()] == [777]
    leaves = once._jdf.queryExecution().optimizedPlan().collectLeaves()
    files = [leaves.apply(i).relation().location().inputFiles()[0] for i in range(leaves.size())]
    # Rows loaded once, rows loaded again, the count of places and the originals like a correction;
    # the last two stand in the plan twice and run once.
    assert sum(f"{scratch}/rows" in file for file in files) <= 6


def test_report_changes_equal_a_comparison_by_hand(everything):
    clean = consolidation.consolidate(everything).cache()
    wanted = set()
    for name, (report, keys) in STANDARD_REPORTS.items():
        figures = []
        for m in (everything, clean):
            rows = [r.asDict() for r in report(m).collect()]
            figures.append({"\t".join(r[k] for k in keys): float(v) for r in rows for c, v in r.items() if c not in keys and v is not None})
        for key in figures[0].keys() | figures[1].keys():
            old, new = (f.get(key) for f in figures)
            if old != new:
                wanted.add((name, key, old, new))
    found = consolidation.report_changes(everything, clean).collect()
    assert len(found) == len(wanted) > 20 and {tuple(r) for r in found} == wanted
    assert consolidation.report_changes(clean, clean).count() == 0


@pytest.mark.parametrize("lines", [GOLDEN_LINES * 2 + GOLDEN_LINES[:4] + [";;;;;;", "X;FR;-5;M;2;C;Y"], []])
def test_reports_over_counted_rows_equal_those_over_all(spark, lines):
    m = ingest.ingest_records(records_df(spark, lines)).cache()
    # Texts are never null after typing; other tables may hold nulls.
    m = m.unionByName(m.limit(3).withColumns({c: F.lit(None).cast(m.schema[c].dataType) for c in FIELDS})).cache()
    for columns, names in COUNTED_REPORTS.items():
        counted = count_by(m, *columns, name=EQUAL_ROWS)
        for name in names:
            report = STANDARD_REPORTS[name][0]
            assert report(counted).dtypes == report(m).dtypes
            assert _rows(report(counted)) == _rows(report(m)), name


def test_counting_reports_share_a_pass(spark, everything, scratch):
    everything.limit(50).write.parquet(f"{scratch}/old")
    everything.limit(40).write.parquet(f"{scratch}/new")
    changes = consolidation.report_changes(*(spark.read.parquet(f"{scratch}/{side}") for side in ("old", "new")))
    leaves = changes._jdf.queryExecution().optimizedPlan().collectLeaves()
    files = [leaves.apply(i).relation().location().inputFiles()[0] for i in range(leaves.size())]
    read = sum(f"{scratch}/old" in file for file in files)
    # One for each report that needs more than counts, and one more for the total of a share.
    assert 0 < read <= len(STANDARD_REPORTS) - sum(map(len, COUNTED_REPORTS.values())) + 1


def _stays(spark, stays):
    """Typed rows of study stays made up for the test: (host, country, start, months, grant)."""
    blank = dict.fromkeys(EXCHANGE_SCHEMA.names)
    rows = [
        {**blank, "source_file": "f", "line_no": i, "mobility_type": "S", "host_institution": host, "country_of_host_institution": country,
         "length_study_period": months, "study_grant": grant} | {"language_taught": start}
        for i, (host, country, start, months, grant) in enumerate(stays)
    ]
    df = spark.createDataFrame([tuple(r[c] for c in EXCHANGE_SCHEMA.names) for r in rows], EXCHANGE_SCHEMA)
    return df.withColumn("study_start_date", F.col("language_taught").cast("date"))


def test_full_months_count_every_stay(spark):
    draw = random.Random(3)
    stays = [(draw.choice("hhhij"), "X", f"{draw.randint(2000, 2003)}-{draw.randint(1, 12):02}-20", draw.choice([0.1, 1.0, 4.5, 9.0, 30.0]), 1.0) for _ in range(900)]
    stays.append(("h", "X", "2001-05-01", 1e300, 1.0))
    found = {r.host_institution: r for r in planning.peak_students_present(_stays(spark, stays)).collect()}
    for host in "hij":
        present = {}
        for _, _, start, months, _ in (s for s in stays if s[0] == host):
            first = 12 * int(start[:4]) + int(start[5:7]) - 1
            for m in range(first, first + int(min(-(-months // 1), 300))):
                present[m] = present.get(m, 0) + 1
        peak = max(present.values())
        month = min(m for m, n in present.items() if n == peak)
        row = found[host]
        assert (row.students, row.peak) == (sum(s[0] == host for s in stays), peak)
        assert (row.peak_month.year, row.peak_month.month, row.peak_month.day) == (month // 12, month % 12 + 1, 1)


def test_usual_grants_are_medians_of_any_group(spark):
    draw = random.Random(4)
    # One destination holds most rows, and one grant most of those.
    stays = [("h", draw.choice(["AA", "AA", "AA", "BB", "CC"]), None, draw.choice([1.0, 5.0]), draw.choice([300.0, 300.0, float(draw.randint(1, 2000))])) for _ in range(2001)]
    stays.append(("h", "ALONE", None, 1.0, 9.0))
    found = planning.unusual_grants(_stays(spark, stays).repartition(6)).collect()
    wanted = set()
    for country in {s[1] for s in stays}:
        values = sorted(s[4] / s[3] for s in stays if s[1] == country)
        usual = values[(len(values) + 1) // 2 - 1]
        wanted |= {(i, s[4] / s[3], usual) for i, s in enumerate(stays) if s[1] == country and not usual / 2 <= s[4] / s[3] <= usual * 2}
    assert len(found) == len(wanted) and {(r.line_no, r.monthly_grant, r.usual_grant) for r in found} == wanted


def test_open_data_lines_equal_a_count_by_hand(spark):
    draw = random.Random(5)
    blank = dict.fromkeys(EXCHANGE_SCHEMA.names) | {"study_level": "1", "mobility_type": "S", "country_of_host_institution": "SE"}
    # Students made up for the test; some have no institution, age or country.
    students = [(draw.choice(["a", "a", "a", "a", "b", "", None]), draw.choice(["ES", "FR", None]), draw.choice([*[21, 22, 23] * 9, *range(20, 60), None])) for _ in range(400)]
    rows = [blank | {"home_institution": h, "country_of_home_institution": c, "age": a, "study_grant": 2.0, "length_study_period": draw.choice([3.0, None])} for h, c, a in students]
    m = spark.createDataFrame([tuple(r[c] for c in EXCHANGE_SCHEMA.names) for r in rows], EXCHANGE_SCHEMA)
    wanted, left = {}, students
    for detail in (1, 2, 3):
        left = [(h if detail < 2 else None, c, a if detail < 3 else None) for h, c, a in left]
        counts = collections.Counter(left)
        wanted |= {(detail, *key): n for key, n in counts.items() if n >= 5}
        left = [key for key in left if counts[key] < 5]
    lines = planning.open_data_table(m, 5)
    found = lines.collect()
    assert len(found) == len(wanted) and {r.detail for r in found} == {1, 2, 3}
    assert {(r.detail, r.home_institution, r.country_of_home_institution, r.age): r.students for r in found} == wanted
    assert {r.mean_grant for r in found} == {2.0} and {r.mean_length for r in found} == {3.0, None}
    # The table is read once for all three details.
    assert lines._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_completing_twice_changes_no_code(everything):
    once = consolidation.complete_countries(everything).cache()
    twice = consolidation.complete_countries(once.drop("home_filled", "host_filled"))
    assert once.where("home_filled or host_filled").count() > 0
    assert _rows(twice.select(*FIELDS)) == _rows(once.select(*FIELDS))


def test_countries_come_from_both_sides_without_moving_records(spark, scratch):
    blank = dict.fromkeys(EXCHANGE_SCHEMA.names)
    # Codes made up for the test: (home institution, its country, host institution, its country).
    codes = [("a", "ES", "b", "FR"), ("b", "IT", "a", "ES"), ("a", "PT", "b", "it"), ("b", "", "a", ""), ("c", "x", "", "?"), (None, "", "???", "DE"), ("", "", "a", "-")]
    names = ["home_institution", "country_of_home_institution", "host_institution", "country_of_host_institution"]
    rows = [blank | dict(zip(names, c)) | {"line_no": i} for i, c in enumerate(codes)]
    spark.createDataFrame([tuple(r[c] for c in EXCHANGE_SCHEMA.names) for r in rows], EXCHANGE_SCHEMA).write.parquet(f"{scratch}/m")
    found = consolidation.complete_countries(spark.read.parquet(f"{scratch}/m"))
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r[names[1]], r[names[3]], r.home_filled, r.host_filled) for r in found.orderBy("line_no").collect()] == [
        ("ES", "FR", False, False), ("IT", "ES", False, False), ("PT", "FR", False, True), ("FR", "ES", True, True),
        ("x", "?", False, False), ("", "DE", False, False), ("", "ES", False, True),
    ]
