"""Rebuild reports as they stood at past month ends, from the files that arrived until then.

A record's rows are those of the last file that named it, so each version of a record holds from
the month of its file until the month of the next one. Versions are joined and counted once, as a
change at the start and at the end of their time; running sums over the months of a group give all
month-end reports. The work grows with the rows and with the output, not with rows times months.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.entities import REPORT_KEYS
from rollcall.functions import rounded_percentage
from rollcall.operators.core import coerce_flag
from rollcall.operators.report import enrollment_course_map, report_input_rows


def utc_month(moment: str):
    """First day of the calendar month, in UTC, of a timestamp column."""
    return F.trunc(F.to_utc_timestamp(moment, F.current_timezone()), "month")


def month_end_versions(current: DataFrame, arrived: DataFrame, key: str, first_month: date) -> DataFrame:
    """All rows that the table held at some month's end, with the months ``since`` and ``until``.

    ``current`` is the stored table before any file of ``arrived`` (rows with ``path`` and
    ``modified_at``). ``until`` is the first month without the row, null if it still stands. Of
    the files of a month only the last that names a key counts, ties to the greater path.
    """
    stamp = F.struct("modified_at", "path")
    dated = arrived.withColumn("since", utc_month("modified_at"))
    last = F.max(stamp).over(Window.partitionBy(key, "since"))
    rows = dated.withColumn("_last", last).where(stamp == F.col("_last")).drop("_last", "modified_at", "path")
    # Distinct rows of a file, then the flag as the stored table has it.
    rows = coerce_flag(rows)
    months = rows.select(key, "since").distinct()
    ends = months.withColumn("until", F.lead("since").over(Window.partitionBy(key).orderBy("since")))
    first = months.groupBy(key).agg(F.min("since").alias("until"))
    stood = current.join(first, key, "left").withColumn("since", F.lit(first_month))
    # A record that the first month's files replace was never there at a month's end.
    stood = stood.where(F.coalesce(F.col("until") > F.col("since"), F.lit(True)))
    return stood.unionByName(rows.join(ends, [key, "since"]))


def month_end_reports(versions: DataFrame, enrollments: DataFrame, courses: DataFrame, last_month: date,
                      months: Sequence[date] | None = None) -> DataFrame:
    """The weekly report at the end of every month up to ``last_month``, or of ``months`` only."""
    times = ("since", "until")
    rows = report_input_rows(versions, assume_distinct=True, keep=times)
    counts = rows.join(enrollment_course_map(enrollments, courses), "enrollment_id").groupBy(*REPORT_KEYS, *times).agg(
        F.count_if("_present").alias("present"), F.count("*").alias("total"))
    changes = counts.select(*REPORT_KEYS, F.inline(F.array(
        F.struct(F.col("since").alias("month"), "present", "total"),
        F.struct(F.col("until").alias("month"), (-F.col("present")).alias("present"), (-F.col("total")).alias("total")))))
    changes = changes.where("month IS NOT NULL").groupBy(*REPORT_KEYS, "month").agg(
        F.sum("present").alias("present"), F.sum("total").alias("total"))
    in_order = Window.partitionBy(*REPORT_KEYS).orderBy("month")
    standing = changes.select(
        *REPORT_KEYS, "month", F.add_months(F.lead("month").over(in_order), -1).alias("_to"),
        F.sum("present").over(in_order).alias("present"), F.sum("total").over(in_order).alias("total")).where("total > 0")
    each = F.explode(F.sequence("month", F.coalesce("_to", F.lit(last_month)), F.expr("interval 1 month")))
    report = standing.select(each.alias("month"), *REPORT_KEYS, rounded_percentage("present", "total").alias("attendance_pct"))
    return report if months is None else report.where(F.col("month").isin(list(months)))
