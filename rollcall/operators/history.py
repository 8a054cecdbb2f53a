"""Per-enrollment week histories: absence streaks, running rates, gaps and first absences.

Each works on week-level states aggregated from the attendance rows first, so a window
never sees more rows than an enrollment has distinct weeks, however many attendance rows a hot
enrollment holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import is_absent, rounded_percentage
from rollcall.operators.core import contract_columns
from rollcall.operators.report import attendance_cells

PAIR = ("enrollment_id", "semester_id")


def _labelled(attendance: DataFrame) -> DataFrame:
    """Rows with both labels. Repeats stay: they change no week's state, and the aggregate that
    follows folds them where they are read."""
    return contract_columns(attendance, "attendance").where(F.col("week_id").isNotNull() & F.col("semester_id").isNotNull())


def week_states(attendance: DataFrame) -> DataFrame:
    """One row per (enrollment_id, semester_id, week_id) with labels present.

    all_absent: every row of the week is an explicit 0; any_absent: at least one is.
    """
    return _labelled(attendance).groupBy(*PAIR, "week_id").agg(
        F.bool_and(is_absent()).alias("all_absent"),
        F.bool_or(is_absent()).alias("any_absent"))


def consecutive_absence_streaks(attendance: DataFrame) -> DataFrame:
    """Longest run of consecutive absent week numbers per enrollment and semester.

    Runs are found with the gaps-and-islands rule: within a run, week_id minus its rank among
    absent weeks is constant.
    """
    absent = week_states(attendance).where(F.col("all_absent"))
    order = Window.partitionBy(*PAIR).orderBy("week_id")
    islands = absent.withColumn("island", F.col("week_id") - F.row_number().over(order))
    runs = islands.groupBy(*PAIR, "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("week_id").alias("start"))
    best = runs.groupBy(*PAIR).agg(
        F.max(F.struct(F.col("length"), (-F.col("start")).alias("neg_start"))).alias("best"),
        F.sum("length").alias("absent_weeks"))
    return best.select(
        *PAIR, F.col("best.length").cast("int").alias("longest_streak"),
        (-F.col("best.neg_start")).cast("long").alias("streak_start_week"),
        F.col("absent_weeks").cast("int").alias("absent_weeks"))


def cumulative_attendance_to_date(attendance: DataFrame) -> DataFrame:
    """Running row counts and percentage of each enrollment and semester up to each week."""
    cells = attendance_cells(attendance, ("semester_id", "week_id"), keep_null_enrollment=True)
    upto = (Window.partitionBy(*PAIR).orderBy("week_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = cells.select(
        *PAIR, "week_id",
        F.sum("total_rows").over(upto).alias("rows_to_date"),
        F.sum("present_rows").over(upto).alias("present_to_date"))
    return running.withColumn("pct_to_date",
                              rounded_percentage("present_to_date", "rows_to_date"))


def week_coverage_gaps(attendance: DataFrame) -> DataFrame:
    """Enrollment-semester pairs with week numbers missing between their first and last week."""
    weeks = _labelled(attendance).select(*PAIR, "week_id").distinct()
    spans = weeks.groupBy(*PAIR).agg(
        F.min("week_id").alias("first_week"), F.max("week_id").alias("last_week"),
        F.collect_list("week_id").alias("weeks"))
    missing = F.array_except(F.sequence("first_week", "last_week"), F.col("weeks"))
    return (spans.select(*PAIR, "first_week", "last_week", missing.alias("missing_weeks"))
            .where(F.size("missing_weeks") > 0))


def first_absence_week(attendance: DataFrame) -> DataFrame:
    """First week with an explicit absence, and how many distinct weeks came before it."""
    states = week_states(attendance)
    pair = Window.partitionBy(*PAIR)
    first = states.withColumn(
        "first_absent_week", F.min(F.when(F.col("any_absent"), F.col("week_id"))).over(pair))
    return (first.where(F.col("first_absent_week").isNotNull())
            .groupBy(*PAIR).agg(
                F.first("first_absent_week").alias("first_absent_week"),
                F.count_if(F.col("week_id") < F.col("first_absent_week")).alias("weeks_before")))
