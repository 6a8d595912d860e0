"""Typing jobs: raw delivery text to the typed exchange table.

Two deliveries exist.  Split records carry the 17 fields as text columns, a
field missing from a short line being null.  Legacy line files carry whole
';'-joined lines, which ``scan_lines`` splits first.  Both go through the
same typing rules:

- at least 7 fields must be present (for lines: 7 to 17 pieces), else 'width';
- age, lengths and grants must be empty or valid number text, else 'number';
- a 7- or 20-character start date must be a valid date (or a 0000 year),
  else 'date'.

The first failing check is the row's ``reason``.  Accepted and rejected rows
partition the input exactly.  Every step is a native expression, so a job
that writes both outputs reads its input once (``write_exchange_table``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.functions.typing import (
    code_value,
    date_value,
    decimal_value,
    flag_value,
    integer_value,
    present_count,
    text_value,
)
from mobiflow.schema import (
    CODE_FIELDS,
    DATE_FIELDS,
    DECIMAL_FIELDS,
    EXCHANGE_COLUMNS,
    FIELDS,
    FLAG_FIELDS,
    HEADER_NAMES,
    INTEGER_FIELDS,
    MIN_FIELDS,
    PROVENANCE,
    TEXT_FIELDS,
)

REJECT_COLUMNS = ["source_file", "line_no", "received_at", "reason", "n_fields"]


def typed_field(name: str) -> Column:
    """The typed value of one of the 17 fields, from its raw text column."""
    if name in TEXT_FIELDS:
        expr = text_value(name)
    elif name in CODE_FIELDS:
        expr = code_value(name)
    elif name in INTEGER_FIELDS:
        expr = integer_value(name)
    elif name in DECIMAL_FIELDS:
        expr = decimal_value(name)
    elif name in DATE_FIELDS:
        expr = date_value(name)
    elif name in FLAG_FIELDS:
        expr = flag_value(name)
    else:
        raise ValueError(name)
    return expr.alias(name)


def _raw(name: str) -> str:
    return f"_raw_{name}"


def number_bad() -> Column:
    """A non-empty age, length or grant whose typed value is null.

    Reads the typed columns next to their raw text (``_raw_<name>``), so the
    parsing expressions are evaluated once per row.
    """
    bad = F.lit(False)
    for c in INTEGER_FIELDS + DECIMAL_FIELDS:
        bad = bad | ((F.col(_raw(c)) != "") & F.col(c).isNull())
    return bad


def dates_bad() -> Column:
    """A 7- or 20-character start date (other than a 0000 placeholder)
    whose typed value is null."""
    bad = F.lit(False)
    for c in DATE_FIELDS:
        raw = F.col(_raw(c))
        n = F.length(raw)
        checked = ((n == 7) & ~raw.endswith("0000")) | (n == 20)
        bad = bad | (checked & F.col(c).isNull())
    return bad


def reject_reason(width_ok: Column) -> Column:
    """First failing check: 'width', then 'number', then 'date'; null if none."""
    return (
        F.when(~width_ok, F.lit("width"))
        .when(number_bad(), F.lit("number"))
        .when(dates_bad(), F.lit("date"))
    )


def _in_small_methods(c: Column) -> Column:
    """The same value, taken through a higher-order function.

    Spark makes no whole-stage code for a projection that has such a function,
    but a method for each part of it.  All typing expressions in one method
    exceed 8,000 bytes, and the JVM interprets such a method for every row.
    """
    return F.get(F.transform(F.array(c), lambda x: x), F.lit(0))


def _typed(df: DataFrame, n_fields: Column, width_ok, keep: list[str]) -> DataFrame:
    """Two projections: typed values (each parsed once), then the reason
    from typed values and raw text.  The optimizer keeps them apart because
    merging would evaluate the parsing expressions twice.

    The first projection also carries ``_task`` (the task's partition id).
    Being nondeterministic, it stops Catalyst from pushing the accept/refuse
    filters below the parsing: pushed down, the filter would inline every
    parsing expression (and, for lines, the split) once per reference.
    """
    checked = INTEGER_FIELDS + DECIMAL_FIELDS + DATE_FIELDS
    values = df.select(
        *keep,
        *[F.col(c).alias(_raw(c)) for c in checked],
        *[typed_field(c) for c in FIELDS],
        _in_small_methods(n_fields).alias("n_fields"),
        F.spark_partition_id().alias("_task"),
    )
    return values.select(
        *keep, *FIELDS, "n_fields", reject_reason(width_ok(F.col("n_fields"))).alias("reason"), "_task"
    )


def accepted_rows(typed: DataFrame) -> DataFrame:
    """Rows of a typed table that passed every check."""
    return typed.where(F.col("reason").isNull() & (F.col("_task") >= 0))


def refused_rows(typed: DataFrame) -> DataFrame:
    """Rows of a typed table that failed a check."""
    return typed.where(F.col("reason").isNotNull() & (F.col("_task") >= 0))


def type_records(raw: DataFrame, extra: list[str] | tuple = ()) -> DataFrame:
    """Split records with typed fields, ``n_fields`` (present fields) and
    ``reason`` (null when the row is accepted); ``extra`` columns of the
    input are carried along."""
    return _typed(raw, present_count(FIELDS), lambda n: n >= MIN_FIELDS, PROVENANCE + list(extra))


def ingest_records(raw: DataFrame) -> DataFrame:
    """Accepted split records as the typed exchange table; repeated rows kept."""
    return accepted_rows(type_records(raw)).select(*EXCHANGE_COLUMNS)


def record_rejects(raw: DataFrame) -> DataFrame:
    """Refused split records with the reason and the present-field count."""
    return refused_rows(type_records(raw)).select(*REJECT_COLUMNS)


def _quoted_fields(line: Column, sep: str) -> Column:
    """The line's fields, of which some may stand in double quotes.

    A quoted field ends with a quote before ``sep`` or the line's end and holds
    other quotes doubled.  In all other fields a quote is plain text.
    """
    # After a separator put in front, every field starts with one.
    quoted = r'"[^"]*+(?:""[^"]*+)*+"'
    found = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(f"{sep}(?:{quoted}(?={sep}|\\z)|[^{sep}]*+)"), 0)

    def text(field: Column) -> Column:
        inner = F.regexp_replace(F.substring(field, 3, 1 << 30), r'"\z', "")
        return F.when(field.rlike(f"^{sep}{quoted}\\z"), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            F.substring(field, 2, 1 << 30)
        )

    return F.transform(found, text)


def scan_lines(lines: DataFrame, sep: str = ";", quotes: bool = False) -> DataFrame:
    """Split legacy lines into the 17 raw text fields.

    One trailing carriage return is dropped (``raw_line``).  Empty lines and
    lines starting with the header name HOMEINSTITUTION are skipped.  Trailing
    separators are removed and the rest split on ``sep``; ``n_fields`` is the
    number of pieces, the first 17 fill the fields and the others are ignored.
    A line of only separators has one empty field.

    With ``quotes``, fields may stand in double quotes.  Everything then goes by
    the fields' text without the quotes, so quoting a field changes nothing.
    """
    quoted = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    line = F.col("line")
    raw_line = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    pieces = F.split(F.regexp_replace(F.col("raw_line"), f"(?:{quoted})+\\z", ""), quoted, -1)
    kept = lines.withColumn("raw_line", raw_line)
    if quotes:
        # Only lines that hold a quote take the slower way.
        fields = F.when(F.col("raw_line").contains('"'), _quoted_fields(F.col("raw_line"), quoted))
        kept = kept.withColumn("_fields", fields)
        last = F.array_max(F.transform("_fields", lambda x, i: F.when(x != "", i + 1).otherwise(1)))
        pieces = F.when(F.col("_fields").isNotNull(), F.slice("_fields", 1, last)).otherwise(pieces)
        first, alone = F.get("_fields", F.lit(0)), F.size("_fields") == 1
        skipped = first.startswith(HEADER_NAMES[0]) | (alone & (first == ""))
        kept = kept.where(F.col("_fields").isNull() | ~skipped)
    kept = kept.where((F.col("raw_line") != "") & ~F.col("raw_line").startswith(HEADER_NAMES[0]))
    return kept.withColumn("_pieces", pieces).select(
        *PROVENANCE,
        "raw_line",
        F.size("_pieces").cast("int").alias("n_fields"),
        *[F.get(F.col("_pieces"), i).alias(name) for i, name in enumerate(FIELDS)],
    )


def type_lines(scanned: DataFrame) -> DataFrame:
    """Scanned lines with typed fields and ``reason``; 7 to 17 pieces pass
    the width check and missing fields count as ''."""
    return _typed(
        scanned, F.col("n_fields"), lambda n: (n >= MIN_FIELDS) & (n <= len(FIELDS)), PROVENANCE + ["raw_line"]
    )


def ingest_lines(lines: DataFrame, quotes: bool = False) -> DataFrame:
    """Accepted legacy lines as the typed exchange table."""
    return accepted_rows(type_lines(scan_lines(lines, quotes=quotes))).select(*EXCHANGE_COLUMNS)


def line_rejects(lines: DataFrame) -> DataFrame:
    """Legacy lines that are neither skipped nor accepted, with the reason."""
    return refused_rows(type_lines(scan_lines(lines))).select(
        "source_file", "line_no", "raw_line", "n_fields", "reason"
    )


def ingest_all(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Bag union of both deliveries, typed, tagged with ``origin``."""
    return ingest_records(records).withColumn("origin", F.lit("records")).unionByName(
        ingest_lines(lines).withColumn("origin", F.lit("lines"))
    )


def write_exchange_table(raw: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Type split records and write accepted and refused rows in one pass."""
    write_typed(type_records(raw), path, mode)


def write_typed(typed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write accepted and refused rows of a typed table in one pass.

    The output is one parquet table partitioned by ``status`` ('accepted' or
    'rejected'), so the raw input is scanned once; ``read_exchange_table``
    and ``read_rejects`` prune to their partition.
    """
    typed = typed.drop("_task").withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    )
    # A local sort by home country inside each task (no shuffle) gives the
    # parquet row groups tight country ranges, so country filters skip data.
    (
        typed.sortWithinPartitions("status", "country_of_home_institution")
        .write.mode(mode)
        .partitionBy("status")
        .parquet(path)
    )


def read_exchange_table(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("status") == "accepted").select(*EXCHANGE_COLUMNS)


def read_rejects(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("status") == "rejected").select(*REJECT_COLUMNS)
