"""One clean exchange table from repeated deliveries, and what that changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.functions.codes import well_formed_country
from mobiflow.operators.aggregates import EQUAL_ROWS, count_by
from mobiflow.operators.joins import mark_possible_matches, mark_possible_repeats
from mobiflow.operators.windows import top_per_group
from mobiflow.plans.reports import COUNTED_REPORTS, HOME, HOST, STANDARD_REPORTS
from mobiflow.schema import FIELDS
from mobiflow.session import written_once

# Ends the name of a file that sends records again.
CORRECTION_SUFFIX = "_r.csv"
PLACE = ["origin", "source_file", "line_no"]
# Texts that stand for no institution.
NO_INSTITUTION = ["", "???"]


def _loaded_once(rows: DataFrame) -> DataFrame:
    """One row for each place in a delivery; only rows that may repeat are shuffled."""
    marked = mark_possible_repeats(rows, PLACE)
    again = marked.where("may_repeat").dropDuplicates(PLACE)
    return marked.where("not may_repeat").unionByName(again).drop("may_repeat")


def consolidate(rows: DataFrame) -> DataFrame:
    """Typed rows of all deliveries, each exchange as often as it was reported.

    A line that was loaded again counts once.  A row of a correction file goes
    if any original file, of either origin, has a row with the same 17 fields;
    equal rows within the originals are different students and stay.

    Only rows that may have been loaded again, corrections and the originals
    that may equal one are shuffled.  ``rows`` is read several times, but the
    corrections, which several steps need, are picked out and written once.
    """
    resent = F.col("source_file").endswith(CORRECTION_SUFFIX)
    originals, corrections = rows.where(~resent), written_once(rows.where(resent))
    similar = mark_possible_matches(originals.select(*FIELDS), corrections, FIELDS)
    known = similar.where("may_match").select(*FIELDS).distinct().alias("o")
    equal = reduce(lambda a, b: a & b, (F.col(f"c.{c}").eqNullSafe(F.col(f"o.{c}")) for c in FIELDS))
    return _loaded_once(originals).unionByName(_loaded_once(corrections).alias("c").join(known, equal, "left_anti"))


def _figures(m: DataFrame, side: str) -> DataFrame:
    """(report, row_key, <side>): every figure of the standard reports.

    Reports that only count share one pass over ``m`` for each set of columns.
    """
    inputs = {}
    for columns, names in COUNTED_REPORTS.items():
        inputs |= dict.fromkeys(names, written_once(count_by(m, *columns, name=EQUAL_ROWS)))
    parts = []
    for name, (report, keys) in STANDARD_REPORTS.items():
        found = report(inputs.get(name, m))
        (figure,) = set(found.columns) - set(keys)
        parts.append(found.select(F.lit(name).alias("report"), F.concat_ws("\t", *keys).alias("row_key"), F.col(figure).cast("double").alias(side)))
    return reduce(DataFrame.unionByName, parts)


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Figures of the standard reports that differ between two exchange tables.

    A row that one side lacks has a null figure there, and two nulls are equal.
    """
    both = _figures(old, "old_value").unionByName(_figures(new, "new_value"), allowMissingColumns=True)
    matched = both.groupBy("report", "row_key").agg(*(F.max(c).alias(c) for c in ("old_value", "new_value")))
    return matched.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def usual_countries(m: DataFrame) -> DataFrame:
    """(institution, usual): the country code that most often stands beside each institution.

    Sending and receiving count alike; of equally frequent codes the smallest is taken.
    """
    seen = F.array(
        *(
            F.struct(F.col(code).alias("institution"), F.col(country).alias("usual"))
            for code, country in (("home_institution", HOME), ("host_institution", HOST))
        )
    )
    named = m.select(F.inline(seen)).where(~F.col("institution").isin(NO_INSTITUTION) & well_formed_country("usual"))
    counts = count_by(named, "institution", "usual")
    return top_per_group(counts, ["institution"], "n", ties="first", tiebreak=["usual"]).select("institution", "usual")


def complete_countries(m: DataFrame) -> DataFrame:
    """Home and host country codes that are not well-formed, taken from the institution beside them.

    ``home_filled`` and ``host_filled`` tell whether a code was replaced.
    Without a usual country a code stays as it is.
    """
    # Both lookups read this table.  Spark knows its size once it is written, and
    # moves no records to look institutions up unless there are very many.
    usual, columns = written_once(usual_countries(m)), m.columns
    # Rows whose codes are both well-formed need no institution looked up.
    complete = F.coalesce(well_formed_country(HOME) & well_formed_country(HOST), F.lit(False))
    whole = m.where(complete).withColumns({"home_filled": F.lit(False), "host_filled": F.lit(False)})
    m = m.where(~complete)
    for side, code, country in (("home", "home_institution", HOME), ("host", "host_institution", HOST)):
        own = usual.select(F.col("institution").alias(code), F.col("usual").alias("_usual"))
        filled = ~well_formed_country(country) & F.col("_usual").isNotNull()
        m = m.join(own, code, "left").withColumn(f"{side}_filled", filled)
        m = m.withColumn(country, F.when(F.col(f"{side}_filled"), F.col("_usual")).otherwise(F.col(country))).drop("_usual")
    return whole.unionByName(m.select(*columns, "home_filled", "host_filled"))
