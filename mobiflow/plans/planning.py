"""Reports for planning: full months, partnerships, odd grants and open data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.functions.stay import destination, grant_amount, resolve_stay, start_date, stay_length
from mobiflow.operators.aggregates import count_by
from mobiflow.operators.ordering import number_rows
from mobiflow.plans.breakdowns import academic_year
from mobiflow.plans.consolidation import NO_INSTITUTION
from mobiflow.plans.reports import HOME
from mobiflow.session import checkpoint_root

# Later than any month in which a stay can start (dates end in the year 9999).
LAST_MONTH = 12 * 10_000


def peak_students_present(m: DataFrame) -> DataFrame:
    """Per host institution, the most study students present in one month and the first such month.

    A student is there from the month of the start on, for the stay's length
    rounded up to whole months.  Each stay is one arrival and one departure,
    counted by month before the running sum, so the work per institution is
    bounded by the months of the calendar, however long the stays.
    """
    stays = resolve_stay(m).where(
        (F.col("mobility_type") == "S") & (F.col("host_institution") != "") & F.col("start_date").isNotNull() & (F.col("stay_length") > 0)
    )
    first = 12 * F.year("start_date") + F.month("start_date") - 1
    after = F.least(first + F.ceil(F.least("stay_length", F.lit(float(LAST_MONTH)))), F.lit(LAST_MONTH))
    moves = F.array(
        F.struct(first.cast("long").alias("month"), F.lit(1).alias("change")),
        F.struct(after.cast("long").alias("month"), F.lit(-1).alias("change")),
    )
    months = (
        stays.select("host_institution", F.inline(moves))
        .groupBy("host_institution", "month")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started"))
    )
    so_far = Window.partitionBy("host_institution").orderBy("month")
    present = months.withColumn("present", F.sum("change").over(so_far))
    best = F.max(F.struct("present", -F.col("month")))
    return (
        present.groupBy("host_institution")
        .agg(F.sum("started").alias("students"), best.alias("best"))
        .select("host_institution", "students", F.col("best.present").alias("peak"), (-F.col("best.col2")).alias("month"))
        .select(
            "host_institution",
            "students",
            "peak",
            F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)).alias("peak_month"),
        )
    )


def unusual_grants(m: DataFrame, factor: float = 2) -> DataFrame:
    """Exchanges whose monthly grant is over ``factor`` times the usual one, or under its ``factor``-th part.

    The usual grant is the exact median of the rows with the same destination
    and mobility type, the lower one of two.  It is found by row numbers of a
    distributed sort, so no task holds a whole destination.
    """
    stays = m.select(
        "source_file",
        "line_no",
        destination().alias("destination"),
        "mobility_type",
        stay_length().alias("months"),
        grant_amount().alias("amount"),
    ).where("destination is not null and months > 0 and amount > 0")
    checkpoint_root(m.sparkSession)
    # Three steps read these few columns; the records are typed once.
    stays = stays.withColumn("monthly_grant", F.col("amount") / F.col("months")).drop("months", "amount").checkpoint()
    group = ["destination", "mobility_type"]
    # Equal grants are spread over tasks by a hash of the row.
    grants = stays.select(*group, "monthly_grant", F.xxhash64("source_file", "line_no").alias("spread"))
    numbered = number_rows(grants, group, ["monthly_grant", "spread"])
    middle = count_by(stays, *group).withColumn("row_no", F.ceil(F.col("n") / 2)).drop("n")
    usual = numbered.join(middle, [*group, "row_no"]).select(*group, F.col("monthly_grant").alias("usual_grant"))
    value, median = F.col("monthly_grant"), F.col("usual_grant")
    return (
        stays.join(usual, group)
        .where((value > factor * median) | (value < median / factor))
        .select("source_file", "line_no", *group, "monthly_grant", "usual_grant")
    )


def open_data_table(m: DataFrame, k: int = 5) -> DataFrame:
    """Exchange figures in which every line covers at least ``k`` students.

    Combinations that fewer share lose the home institution, then the age;
    what is still rare is withheld.  A mean over fewer than ``k`` values is
    null.  Each step adds up the sums of the one before and passes on the lines
    that are already released, so the records are read and shuffled once.
    """
    length, grant = stay_length(), grant_amount()
    keys = ["home_institution", HOME, "destination", "gender", "age", "study_level", "mobility_type"]
    sums = ["students", "lengths", "total_length", "grants", "total_grant"]
    lines = m.withColumn("destination", destination()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(length > 0).alias("lengths"),
        F.sum(F.when(length > 0, length)).alias("total_length"),
        F.count(grant).alias("grants"),
        F.sum(grant).alias("total_grant"),
    )
    lines = lines.withColumn("detail", F.lit(1))
    released = F.col("students") >= k
    for detail, dropped in ((2, "home_institution"), (3, "age")):
        coarser = lines.withColumns(
            {"detail": F.when(released, F.col("detail")).otherwise(detail), dropped: F.when(released, F.col(dropped))}
        )
        lines = coarser.groupBy("detail", *keys).agg(*(F.sum(c).alias(c) for c in sums))
    lines = lines.where(released)
    means = (
        F.when(F.col(n) >= k, F.col(total) / F.col(n)).alias(name)
        for n, total, name in (("lengths", "total_length", "mean_length"), ("grants", "total_grant", "mean_grant"))
    )
    return lines.select("detail", *keys, "students", *means)


def partnership_periods(m: DataFrame) -> DataFrame:
    """Runs of consecutive academic years in which a pair of institutions exchanged students.

    ``idle_years`` are those since the pair's previous period, null for its first.
    """
    pair = ["home_institution", "host_institution"]
    rows = m.withColumn("year", academic_year(start_date())).where(F.col("year").isNotNull())
    years = count_by(rows.where(~F.col(pair[0]).isin(NO_INSTITUTION) & ~F.col(pair[1]).isin(NO_INSTITUTION)), *pair, "year")
    in_order = Window.partitionBy(*pair).orderBy("year")
    idle = F.col("year") - F.lag("year").over(in_order) - 1
    marked = years.withColumn("idle", idle).withColumn("fresh", F.coalesce(F.col("idle"), F.lit(1)) > 0)
    periods = marked.withColumn("period", F.count_if("fresh").over(in_order))
    return periods.groupBy(*pair, "period").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("n").alias("exchanges"),
        F.max(F.when(F.col("fresh"), F.col("idle"))).alias("idle_years"),
    ).drop("period")
