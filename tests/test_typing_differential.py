"""Typing agrees with the independent DuckDB statement on random dirty rows."""

import random

import duckdb
import pandas as pd

from mobiflow.plans import ingest
from mobiflow.plans.reference_sql import reference_sql
from mobiflow.schema import FIELDS
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.fixtures import record_rows_df

# Field values below are made up for the test: clean, dirty and malformed
# forms of each kind of field.
AGES = ["", "22", "-1", "+5", "007", "2l", "x", "22.0", " 22", "99999999999", "0", None]
NUMBERS = ["9,5", "4.5", "-0", "1.234,5", "n/a", "EUR 900", "", "5.", ".5", "1e3", " 5", "-", "+.5", "0,25", "12", None]
DATES = [
    "09/2011", "09-2011", "00/0000", "09/0000", "13/2011", "1O/2010", "00/2011", "2011", "15/09/2011",
    "2011-02-30", "2011-02-28", "0000-01-01", "2011/02/03", "15-jan-2012 00.00.00", "31-APR-2011 00.00.00",
    "29-feb-2012 00.00.00", "29-feb-2011 00.00.00", "01-Xyz-2011 00.00.00", "15-JAN-2012 25.00.00",
    "15-Jan-2012 23.59.59", "", None,
]
CODES = ["F", "M", "f", "X", "", "Female", "1", "2", "S", "3", "P", "C", "Study", None]
FLAGS = ["Y", "N", "y", "Yes", "NO", "", " Y", None]
TEXTS = ["E  MADRID03", "ES", "", "???", " ", "es", "BENL", "Inglés", " EN", "S  LUND01", None]


def _random_value(rng, field):
    if field == "age":
        return rng.choice(AGES)
    if field in ("length_study_period", "length_work_placement", "study_grant", "placement_grant"):
        return rng.choice(NUMBERS)
    if field.endswith("_date"):
        if rng.random() < 0.2:
            n = rng.choice([7, 10, 20])
            return "".join(rng.choice("0123456789/-. JANfeb") for _ in range(n))
        return rng.choice(DATES)
    if field in ("gender", "study_level", "mobility_type"):
        return rng.choice(CODES)
    if field == "taught_host_lang":
        return rng.choice(FLAGS)
    return rng.choice(TEXTS)


def test_random_rows_type_like_reference(spark):
    rng = random.Random(20240917)
    rows = []
    for _ in range(3000):
        row = [_random_value(rng, f) for f in FIELDS]
        if rng.random() < 0.15:
            cut = rng.randint(1, 16)
            row = row[:cut] + [None] * (len(FIELDS) - cut)
        rows.append(row)
    raw = record_rows_df(spark, rows)
    cols = ["source_file", "line_no", *FIELDS, "n_fields", "reason"]
    got = rows_of_spark(ingest.type_records(raw).select(*cols))

    frame = pd.DataFrame(raw.collect(), columns=raw.columns)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("exchange_records_frame", frame)
    con.execute("CREATE VIEW exchange_records AS SELECT * FROM exchange_records_frame")
    want = rows_of_duck(con, f"SELECT {', '.join(cols)} FROM ({reference_sql('typed_records')})")
    assert_same_rows(got, want, "typed_records")
