"""Line scanning and typing agree with the DuckDB statements on random lines."""

import random

import duckdb
import pandas as pd

from mobiflow.plans import ingest
from mobiflow.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.fixtures import lines_df

# Pieces below are made up for the test; lines mix clean and broken records.
PIECES = ["E  MADRID03", "ES", "22", "x", "F", "1", "S", "P", "", " ", "SE", "9,5", "1.234,5", "09/2011",
          "13/2011", "15-jan-2012 00.00.00", "Y", "N", "EN", "1500", "0", "END OF FILE"]


def _line(rng):
    kind = rng.random()
    if kind < 0.05:
        return ""
    if kind < 0.08:
        return "HOMEINSTITUTION;" + rng.choice(PIECES)
    if kind < 0.12:
        return ";" * rng.randint(1, 5)
    width = rng.choice([2, 4, 6, 7, 8, 12, 14, 17, 17, 17, 19])
    line = ";".join(rng.choice(PIECES) for _ in range(width))
    if rng.random() < 0.2:
        line += ";" * rng.randint(1, 5)
    if rng.random() < 0.1:
        line += "\r"
    return line


def test_random_lines_like_reference(spark):
    rng = random.Random(77)
    lines = [_line(rng) for _ in range(2000)]
    df = lines_df(spark, lines, header=False)
    frame = pd.DataFrame(df.collect(), columns=df.columns)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("exchange_lines_frame", frame)
    con.execute("CREATE VIEW exchange_lines AS SELECT * FROM exchange_lines_frame")
    con.execute("CREATE VIEW exchange_records AS SELECT * FROM exchange_lines_frame WHERE false")
    for name, got in (
        ("scan_exchange_lines", ingest.scan_lines(df)),
        ("ingest_exchange_lines", ingest.ingest_lines(df)),
        ("ingest_line_rejects", ingest.line_rejects(df)),
    ):
        assert_same_rows(rows_of_spark(got), rows_of_duck(con, reference_sql(name)), name)
