"""Record export round trip and report folders."""

import os
import random

import pytest
from mobiflow.operators.ordering import number_rows
from mobiflow.plans import ingest, reports
from mobiflow.schema import FIELDS, RAW_LINE_SCHEMA
from mobiflow.sinks import reports as report_sink
from mobiflow.sources import tables


def test_row_numbers_equal_a_plain_sort(spark):
    draw = random.Random(3)
    rows = [(draw.choice("aaaaab"), draw.choice(["", "x", "é", f"{i:04}"]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "report string, key string, i int").repartition(7)
    found = number_rows(df, ["report"], ["key", "i"]).collect()
    assert len(found) == 3000
    for report in "ab":
        want = sorted((r for r in rows if r[0] == report), key=lambda r: (r[1].encode(), r[2]))
        assert [tuple(r)[:3] for r in sorted((r for r in found if r.report == report), key=lambda r: r.row_no)] == want
        assert {r.row_no for r in found if r.report == report} == set(range(1, len(want) + 1))


def _quoted(draw, line):
    """The line with some of its fields in double quotes."""
    end = "\r" if line.endswith("\r") else ""
    fields = line.removesuffix("\r").split(";")
    return ";".join('"' + f.replace('"', '""') + '"' if draw.random() < 0.4 else f for f in fields) + end


def test_quotes_that_do_not_enclose_a_field_are_text(spark):
    # Made-up lines; the field texts are those before the header names run out.
    lines = ['"a;b";c;d;e;f;g;h', 'a"b;"c"d;"e;f;g;h;"i', '"";"";""', '""', '"HOMEINSTITUTION";x', '"x""";"""";b;"";"";"";"g";"";""', '"a";b\r']
    rows = [("f", i, None, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, RAW_LINE_SCHEMA)
    found = {r.line_no: [r[k] for k in FIELDS[: r.n_fields]] for r in ingest.scan_lines(df, quotes=True).collect()}
    assert found == {
        0: ["a;b", "c", "d", "e", "f", "g", "h"],
        1: ['a"b', '"c"d', '"e', "f", "g", "h", '"i'],
        2: [""],
        5: ['x"', '"', "b", "", "", "", "g"],
        6: ["a", "b"],
    }


def test_scan_delimited_files(spark, scratch):
    from mobiflow.sources.tables import scan_delimited
    from tests.fixtures import GOLDEN_LINES

    # Invented delivery lines written as text files with two separators.
    for name, sep in (("semi", ";"), ("tab", "\t")):
        folder = f"{scratch}/{name}"
        os.makedirs(folder)
        with open(f"{folder}/delivery.csv", "w") as out:
            out.write("HOMEINSTITUTION" + sep + "X\n")
            for line in GOLDEN_LINES:
                out.write(line.replace(";", sep) + "\n")
        scanned = scan_delimited(spark, folder, sep).collect()
        assert len(scanned) == len(GOLDEN_LINES)
        by_home = {r.home_institution: r for r in scanned if r.home_institution == "S  LUND01"}
        assert by_home["S  LUND01"].n_fields == 7 and by_home["S  LUND01"].length_study_period is None


def test_write_single_report_file(spark, data_root, scratch):
    m = ingest.ingest_records(tables.exchange_records(spark, f"{data_root}/sf0.001"))
    report_sink.write_report(reports.sent_by_country(m), f"{scratch}/one", ["country"], single_file=True)
    parts = [f for f in os.listdir(f"{scratch}/one") if f.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(f"{scratch}/one", parts[0])).read().splitlines()
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys) and len(keys) == reports.sent_by_country(m).count()
