"""Small inputs built by the tests.

The rows below are made up for the tests: invented institution codes,
countries, dates and grants shaped like real delivery lines, including
short records and dirty values.
"""

from __future__ import annotations

import datetime as dt

from mobiflow.schema import FIELDS, HEADER_LINE, RAW_LINE_SCHEMA, RAW_RECORD_SCHEMA

RECEIVED = dt.datetime(2012, 3, 1, 12, 0, 0)

GOLDEN_LINES = [
    "E  CIUDA-R01;ES;22;M;1;S;S  VASTERA01;SE;;9,5;0;08/2011;;N;EN;2500,5;0",
    "E  CIUDA-R02;ES;24;F;2;S;S  VASTERA01;SE;;5;0;09-2011;;Y;en;1200;",
    "E  MADRID03;ES;21;F;1;S;S  LUND01;SE;;4,5;0;15-JAN-2012 00.00.00;;Y;SV;;",
    "E  MADRID14;ES;0;F;S;P;;;IT;0;3;;07/2011;N;IT;0;900",
    "D  BERLIN01;DE;23;M;2;S;E  VALENCI02;ES;;7;0;02/2012;;Y;ES;1750;0",
    "D  BERLIN01;DE;;F;1;P;;???;ES;0;0;;10-2011;;EN;0;600,25",
    "F  PARIS001;FR;20;F;1;S;EXX;ES;;6;0;00/0000;;N;;800;0",
    "F  PARIS001;FR;25;M;3;S;D  BERLIN01;DE;;6;0;30-jun-2011 00.00.00;;N;de;1000;0",
    "I  ROMA01;IT;26;F;2;C;E  MADRID03;ES;ES;8;2;09/2011;09/2011;Y;EN;3000;500",
    "B  GENT01;BENL;22;M;1;S;F  PARIS001;FR",
    "S  LUND01;SE;19;F;1;S;N  OSLO01",
]


def split_fields(line: str) -> list:
    """The 17 fields of a line as the split-record table holds them: pieces
    as written, missing trailing fields as null."""
    pieces = line.split(";")
    return [pieces[i] if i < len(pieces) else None for i in range(len(FIELDS))]


def records_df(spark, lines: list[str], source_file: str = "ay2011-12/test.csv"):
    rows = [(source_file, i + 2, RECEIVED, *split_fields(line)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, RAW_RECORD_SCHEMA)


def record_rows_df(spark, field_rows: list[list], source_file: str = "ay2011-12/test.csv"):
    """Split records from explicit field lists (None for a missing field)."""
    rows = [(source_file, i + 2, RECEIVED, *(list(r) + [None] * (len(FIELDS) - len(r)))) for i, r in enumerate(field_rows)]
    return spark.createDataFrame(rows, RAW_RECORD_SCHEMA)


def lines_df(spark, lines: list[str], source_file: str = "ay2011-12/legacy.csv", header: bool = True):
    body = ([HEADER_LINE] if header else []) + lines
    rows = [(source_file, i + 1, RECEIVED, line) for i, line in enumerate(body)]
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)
