"""Publish attendance without exposing single students.

A figure about few students says something about each of them. Such weeks are hidden, and so are
enough other weeks that the term's total minus the shown weeks never leaves a few students.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import rounded_percentage
from rollcall.operators.core import broadcast_if_small

MIN_STUDENTS = 5
_TERM = ("semester_id", "course_name")


def hide_small_groups(counts: DataFrame, min_students: int = MIN_STUDENTS) -> DataFrame:
    """One row for each week and term (null ``week_id``) of a course; hidden figures are null.

    ``counts`` holds ``present_rows`` and ``total_rows`` per semester_id, course_name, week_id and
    student_id. It is read several times, so pass a stored table. A term of fewer than
    ``min_students`` is hidden with all its weeks. Otherwise small weeks are hidden, and if those
    hold too few students together, the smallest other week as well: it has enough of its own.
    Rows without a student id count in the figures but not as students.
    """
    sums = [F.sum(c).alias(c) for c in ("present_rows", "total_rows")]
    weeks = counts.groupBy(*_TERM, "week_id").agg(F.count("student_id").alias("students"), *sums)
    terms = counts.groupBy(*_TERM, "student_id").agg(*sums) \
        .groupBy(*_TERM).agg(F.count("student_id").alias("students"), *sums)
    small = F.col("students") < min_students
    exposed = counts.join(broadcast_if_small(weeks.where(small).select(*_TERM, "week_id")), [*_TERM, "week_id"]) \
        .groupBy(*_TERM).agg((F.count_distinct("student_id") < min_students).alias("_exposed"))
    # The smallest week that is not small itself comes first.
    order = Window.partitionBy(*_TERM).orderBy(small, "students", "week_id")
    hidden = small | F.col("_term_small") | (F.coalesce("_exposed", F.lit(False)) & (F.col("_n") == 1))
    weekly = weeks.withColumn("_n", F.row_number().over(order)) \
        .join(terms.select(*_TERM, small.alias("_term_small")), [*_TERM]).join(exposed, [*_TERM], "left") \
        .select(*_TERM, "week_id", hidden.alias("hidden"), "present_rows", "total_rows")
    total = terms.select(*_TERM, F.lit(None).cast("long").alias("week_id"), small.alias("hidden"), "present_rows", "total_rows")
    return weekly.unionByName(total).select(
        "semester_id", "week_id", "course_name", "hidden", F.when(~F.col("hidden"), F.col("total_rows")).alias("rows"),
        F.when(~F.col("hidden"), rounded_percentage("present_rows", "total_rows")).alias("attendance_pct"))
