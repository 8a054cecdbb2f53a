"""Take back files that turned out to be faulty, and show what that changes in the report.

A merged table holds, for each key, the rows of the last file that named it. Without the faulty
files an earlier file counts again, or the rows from before any file. Each version of a record that
counts before or after the withdrawal is kept once and marked, so one join serves both reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.entities import REPORT_KEYS
from rollcall.functions import rounded_percentage
from rollcall.operators.core import coerce_flag
from rollcall.operators.report import enrollment_course_map, report_input_rows

STATES = ("before", "after")


def record_versions(current: DataFrame, arrived: DataFrame, key: str = "attendance_id") -> DataFrame:
    """All rows of the merged table ``before`` and ``after`` the withdrawal, marked with two flags.

    ``current`` is the stored table before any file. ``arrived`` holds the rows that files brought,
    with ``path``, ``modified_at`` and the flag ``faulty``. Files are ordered by time, then path.
    """
    new = coerce_flag(arrived)
    stood = current.select("*", *(F.lit(None).cast(new.schema[c].dataType).alias(c) for c in ("path", "modified_at", "faulty")))
    # Ranges of keys are made once for all steps, and keep rows small to shuffle and to store.
    rows = stood.unionByName(new).repartitionByRange(key)
    # Rows from before any file have no stamp: they count where no file, or no good file, names their key.
    stamp, same_key = F.when(F.col("path").isNotNull(), F.struct("modified_at", "path")), Window.partitionBy(key)
    return rows.withColumn("_last", F.max(stamp).over(same_key)) \
        .withColumn("_last_good", F.max(F.when(~F.col("faulty"), stamp)).over(same_key)) \
        .withColumn("before", stamp.eqNullSafe(F.col("_last"))) \
        .withColumn("after", stamp.eqNullSafe(F.col("_last_good"))).where("before OR after") \
        .drop("_last", "_last_good", "modified_at", "path", "faulty")


def report_before_and_after(versions: DataFrame, enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Rows and attendance percentage of each report group in both states; null where it is absent."""
    rows = report_input_rows(versions, assume_distinct=True, keep=STATES)
    counts = rows.join(enrollment_course_map(enrollments, courses), "enrollment_id").groupBy(*REPORT_KEYS).agg(
        *(F.count_if(state).alias(f"rows_{state}") for state in STATES),
        *(F.count_if(F.col(state) & F.col("_present")).alias(f"_{state}") for state in STATES))
    return counts.select(*REPORT_KEYS, "rows_before", "rows_after", *(
        F.when(F.col(f"rows_{state}") > 0, rounded_percentage(f"_{state}", f"rows_{state}")).alias(f"pct_{state}")
        for state in STATES))
