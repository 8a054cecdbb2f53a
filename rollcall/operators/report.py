"""The attendance marts.

Every mart is defined over the "report input": distinct attendance rows joined to distinct
enrollments and then to distinct named courses, with missing labels read as 0. Materialising
that join is wasteful and fragile at scale: one enrollment may hold a large share of all
attendance rows, and repeated enrollment or course keys multiply rows. There are two ways round:

* Most marts join a narrow projection of distinct attendance to the enrollment -> course mapping
  and aggregate right after it; adaptive execution splits the partition of a hot enrollment.
* Marts with one row per enrollment fold distinct attendance into *cells* first - counts per
  (enrollment, label...) - and join those. Because a join multiplies rows, summing cell counts
  over it gives exactly the counts of the materialised rows.

Marts that repeats cannot change skip the deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.entities import REPORT_KEYS
from rollcall.functions import filled_label, percentage, rounded_percentage
from rollcall.operators.core import (broadcast_if_small, contract_columns, distinct_rows,
                                    presence_rule)

LABELS = ("semester_id", "week_id")


def attendance_cells(attendance: DataFrame, labels: Sequence[str] = LABELS,
                     keep_null_enrollment: bool = False, assume_distinct: bool = False) -> DataFrame:
    """Distinct attendance rows counted per enrollment and filled labels.

    Columns: enrollment_id, *labels, present_rows, absent_rows, total_rows. With
    ``assume_distinct`` the input is an ODS table, deduplicated before its flag was coerced,
    whose rows must all count even where coercion made two of them equal.
    """
    att = attendance if assume_distinct else distinct_rows(attendance)
    att = contract_columns(att, "attendance")
    if not keep_null_enrollment:
        att = att.where(F.col("enrollment_id").isNotNull())
    present, absent = presence_rule(att)
    return att.groupBy("enrollment_id", *[filled_label(c).alias(c) for c in labels]).agg(
        F.count_if(present).alias("present_rows"),
        F.count_if(absent).alias("absent_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def week_cells(attendance: DataFrame) -> DataFrame:
    """Distinct attendance rows with an enrollment id, counted per enrollment, semester and week.

    Equal rows share all three, so one shuffle by them serves both the deduplication and the count,
    and spreads a hot enrollment by week. Missing labels are read as 0 only afterwards: a cell
    may therefore come twice and is to be summed.
    """
    rows = distinct_rows(attendance.where(F.col("enrollment_id").isNotNull()), ("enrollment_id", *LABELS))
    present, absent = presence_rule(rows)
    cells = rows.groupBy("enrollment_id", *LABELS).agg(
        F.count_if(present).alias("present_rows"), F.count_if(absent).alias("absent_rows"),
        F.count(F.lit(1)).alias("total_rows"))
    return cells.select("enrollment_id", *[filled_label(c).alias(c) for c in LABELS],
                        "present_rows", "absent_rows", "total_rows")


def enrollment_course_map(enrollments: DataFrame, courses: DataFrame | None,
                          enrollment_columns: Sequence[str] = (),
                          named_only: bool = True, assume_distinct: bool = False) -> DataFrame:
    """One row per matching (distinct enrollment row, distinct course row) pair.

    Columns: enrollment_id, *enrollment_columns, and course_id/course_name when ``courses`` is
    given. Duplicated keys are kept on purpose: they multiply report rows.
    """
    dedup = (lambda df: df) if assume_distinct else distinct_rows
    enr = contract_columns(dedup(enrollments), "enrollments").where(
        F.col("enrollment_id").isNotNull())
    if courses is None:
        return enr.select("enrollment_id", *enrollment_columns)
    crs = contract_columns(dedup(courses), "courses")
    if named_only:
        crs = crs.where(F.col("course_name").isNotNull())
    crs = broadcast_if_small(crs)
    return enr.where(F.col("course_id").isNotNull()).join(crs, "course_id").select(
        "enrollment_id", *enrollment_columns, "course_id", "course_name")


def report_input_rows(attendance: DataFrame, labels: Sequence[str] = LABELS,
                      assume_distinct: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct attendance projected to what the marts need: enrollment, filled labels and the
    present/absent flags, with the further columns ``keep``. Rows with no enrollment id can never
    join and are dropped here, so the filter reaches the Parquet scan."""
    att = attendance if assume_distinct else distinct_rows(attendance)
    att = att.where(F.col("enrollment_id").isNotNull())
    present, absent = presence_rule(att)
    return att.select("enrollment_id", *keep, *[filled_label(c).alias(c) for c in labels],
                      present.alias("_present"), absent.alias("_absent"))


def report_input_counts(attendance: DataFrame, enrollments: DataFrame, courses: DataFrame | None,
                        by: Sequence[str], labels: Sequence[str] = LABELS,
                        enrollment_columns: Sequence[str] = (),
                        assume_distinct: bool = False, cluster_by: Sequence[str] = ()) -> DataFrame:
    """present_rows, absent_rows and total_rows of the report input grouped by ``by``.

    ``by`` may name filled labels, enrollment columns (``student_id``), ``course_id``,
    ``course_name`` and ``enrollment_id``. With ``courses=None`` the input stops after the
    enrollment join.

    Plan of the weekly report: deduplicate (one shuffle on all columns), join the narrow projection
    to the enrollment -> course mapping (one shuffle on enrollment_id; adaptive execution splits a
    hot enrollment's partition across tasks), then a partial aggregate right after the join shrinks
    the rows to one per group and task before the last, small shuffle.

    Without the week among the labels an enrollment has only a few cells. Where no deduplication has
    scattered its rows, these are summed as they are read and joined instead of the rows. The join
    then holds only the mapping in memory, so a hot enrollment's rows pass through unsorted.

    ``cluster_by`` names columns of ``by`` to lay the joined rows out by, for groups that are about
    as many as the weeks of all enrollments: those of one enrollment then stay together, which makes
    them small to shuffle and to store. A hot enrollment is summed up by week before.
    """
    by_cells = bool(cluster_by) or (assume_distinct and "week_id" not in labels)
    if cluster_by and not assume_distinct:
        rows = week_cells(attendance)
    else:
        rows = (attendance_cells if by_cells else report_input_rows)(attendance, labels, assume_distinct=assume_distinct)
    mapping = enrollment_course_map(enrollments, courses, enrollment_columns,
                                    assume_distinct=assume_distinct)
    joined = rows.join(mapping if "week_id" in labels else mapping.hint("shuffle_hash"), "enrollment_id")
    if cluster_by:
        joined = joined.repartition(*cluster_by)
    if by_cells:
        return joined.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("present_rows", "absent_rows", "total_rows")])
    return joined.groupBy(*by).agg(
        F.count_if("_present").alias("present_rows"),
        F.count_if("_absent").alias("absent_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def weekly_counts(attendance: DataFrame, enrollments: DataFrame, courses: DataFrame,
                  assume_distinct: bool = False) -> DataFrame:
    return report_input_counts(attendance, enrollments, courses, REPORT_KEYS,
                               assume_distinct=assume_distinct)


def weekly_attendance_report(attendance: DataFrame, enrollments: DataFrame,
                             courses: DataFrame, assume_distinct: bool = False) -> DataFrame:
    """Attendance percentage per (semester_id, week_id, course_name), rounded half to even.

    ``assume_distinct`` marks ODS inputs (already deduplicated, flag already boolean).
    """
    return weekly_counts(attendance, enrollments, courses, assume_distinct).select(
        *REPORT_KEYS, rounded_percentage("present_rows", "total_rows").alias("attendance_pct"))


def group_percentage(attendance: DataFrame, enrollments: DataFrame,
                     courses: DataFrame) -> DataFrame:
    """The report's unrounded percentage."""
    return weekly_counts(attendance, enrollments, courses).select(
        *REPORT_KEYS, percentage("present_rows", "total_rows").alias("attendance_pct"))


def attendance_counts_report(attendance: DataFrame, enrollments: DataFrame,
                             courses: DataFrame) -> DataFrame:
    """The report with its present, absent and total row counts."""
    return weekly_counts(attendance, enrollments, courses).select(
        *REPORT_KEYS, "present_rows", "absent_rows", "total_rows",
        rounded_percentage("present_rows", "total_rows").alias("attendance_pct"))


def course_semester_attendance(attendance: DataFrame, enrollments: DataFrame,
                               courses: DataFrame) -> DataFrame:
    """Term attendance per (semester_id, course_name) over all weeks."""
    counts = report_input_counts(attendance, enrollments, courses,
                                 ("semester_id", "course_name"), labels=("semester_id",))
    return counts.select(
        "semester_id", "course_name", F.col("total_rows").alias("rows"), "present_rows",
        rounded_percentage("present_rows", "total_rows").alias("attendance_pct"))


def attendance_rollup(attendance: DataFrame, enrollments: DataFrame,
                      courses: DataFrame) -> DataFrame:
    """Weekly counts with subtotals per (semester, course), per semester and a grand total.

    The rollup's row expansion runs over the small weekly aggregate, not the attendance rows.
    """
    weekly = weekly_counts(attendance, enrollments, courses)
    rolled = weekly.rollup("semester_id", "course_name", "week_id").agg(
        F.sum("present_rows").alias("present_rows"),
        F.sum("total_rows").alias("rows"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits mark the rolled-up columns: 0 -> all three kept, 1 -> week dropped,
    # 3 -> course and week dropped, 7 -> grand total.
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0).cast("int"))
    return rolled.select(
        level.alias("level"), "semester_id", "course_name", "week_id", "rows", "present_rows",
        rounded_percentage("present_rows", "rows").alias("attendance_pct"))


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of the weekly report that appeared, disappeared or changed between two loads.

    Both reports have one row per (semester_id, week_id, course_name), so a full outer join on
    that key pairs them; unchanged rows are left out.
    """
    joined = old.select(*REPORT_KEYS, F.col("attendance_pct").alias("old_pct")).join(
        new.select(*REPORT_KEYS, F.col("attendance_pct").alias("new_pct")), list(REPORT_KEYS), "full")
    change = (F.when(F.col("old_pct").isNull(), "added").when(F.col("new_pct").isNull(), "removed")
              .when(F.col("old_pct") != F.col("new_pct"), "changed"))
    return joined.select(*REPORT_KEYS, change.alias("change"), "old_pct", "new_pct",
                         (F.col("new_pct") - F.col("old_pct")).alias("delta")).where(
        F.col("change").isNotNull())


def attendance_pivot_by_week(report: DataFrame, weeks: Sequence[int] = range(1, 17)) -> DataFrame:
    """One row per (semester_id, course_name) with columns w1..w16 holding weekly percentages."""
    cells = [F.max(F.when(F.col("week_id") == w, F.col("attendance_pct"))).alias(f"w{w}")
             for w in weeks]
    return report.groupBy("semester_id", "course_name").agg(*cells)


def _course_weeks() -> Window:
    return Window.partitionBy("semester_id", "course_name").orderBy("week_id")


def weekly_attendance_change(report: DataFrame) -> DataFrame:
    """Change against the previous reported week of the same course (missing weeks skipped)."""
    w = _course_weeks()
    return report.select(
        "semester_id", "course_name", "week_id", "attendance_pct",
        F.lag("week_id").over(w).alias("prev_week"),
        F.lag("attendance_pct").over(w).alias("prev_pct"),
    ).withColumn("change", F.col("attendance_pct") - F.col("prev_pct"))


def moving_average_attendance(report: DataFrame, span_weeks: int = 3) -> DataFrame:
    """Mean of the reported percentages of the last ``span_weeks`` week numbers."""
    w = _course_weeks().rangeBetween(-(span_weeks - 1), 0)
    return report.select(
        "semester_id", "course_name", "week_id",
        F.avg("attendance_pct").over(w).alias("avg_3w"),
        F.count("attendance_pct").over(w).cast("int").alias("weeks_used"),
    )


def course_rank_in_semester(term: DataFrame) -> DataFrame:
    """Rank (with gaps) and dense rank of courses by term attendance within each semester."""
    w = Window.partitionBy("semester_id").orderBy(F.desc("attendance_pct"))
    return term.select(
        "semester_id", "course_name", "attendance_pct",
        F.rank().over(w).cast("int").alias("rank"),
        F.dense_rank().over(w).cast("int").alias("dense_rank"),
    )


def semester_comparison(term: DataFrame, first: int = 1, second: int = 2) -> DataFrame:
    """Term attendance of each course in two semesters side by side."""
    pct = (term.where(F.col("semester_id").isin(first, second))
           .groupBy("course_name").agg(
               F.max(F.when(F.col("semester_id") == first, F.col("attendance_pct"))).alias("pct_s1"),
               F.max(F.when(F.col("semester_id") == second, F.col("attendance_pct"))).alias("pct_s2")))
    return pct.withColumn("diff", F.col("pct_s2") - F.col("pct_s1"))


def student_names(students: DataFrame) -> DataFrame:
    """student_id -> its name when the id has exactly one distinct non-null name, else null."""
    names = students.select("student_id", "student_name").where(F.col("student_name").isNotNull()).distinct()
    return names.groupBy("student_id").agg(
        F.when(F.count(F.lit(1)) == 1, F.first("student_name")).alias("student_name"))


def student_attendance_rate(attendance: DataFrame, enrollments: DataFrame,
                            students: DataFrame) -> DataFrame:
    """Attendance rate of each student over all their enrollments in a semester."""
    counts = report_input_counts(attendance, enrollments, None, ("student_id", "semester_id"),
                                 labels=("semester_id",), enrollment_columns=("student_id",))
    counts = counts.where(F.col("student_id").isNotNull())
    return counts.join(student_names(students), "student_id", "left").select(
        "student_id", "semester_id", "student_name", F.col("total_rows").alias("rows"),
        "present_rows", rounded_percentage("present_rows", "total_rows").alias("attendance_pct"))


def student_semester_trend(rates: DataFrame, first: int = 1, second: int = 2) -> DataFrame:
    """Each student's attendance rate in two semesters side by side, and the change."""
    pct = (rates.where(F.col("semester_id").isin(first, second))
           .groupBy("student_id").agg(
               F.max(F.when(F.col("semester_id") == first, F.col("attendance_pct"))).alias("pct_s1"),
               F.max(F.when(F.col("semester_id") == second, F.col("attendance_pct"))).alias("pct_s2")))
    return pct.withColumn("change", F.col("pct_s2") - F.col("pct_s1"))


def top_absent_students(attendance: DataFrame, enrollments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` students with most absent rows; ties by ascending student id."""
    counts = report_input_counts(attendance, enrollments, None, ("student_id",), labels=(),
                                 enrollment_columns=("student_id",))
    top = (counts.where(F.col("student_id").isNotNull() & (F.col("absent_rows") > 0))
           .orderBy(F.desc("absent_rows"), F.asc("student_id")).limit(k))
    # The window below sees at most k rows: the limit is the report's purpose.
    w = Window.orderBy(F.desc("absent_rows"), F.asc("student_id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "student_id",
                      F.col("absent_rows").alias("absences"))


def at_risk_students(attendance: DataFrame, enrollments: DataFrame, courses: DataFrame,
                     threshold: float = 75.0) -> DataFrame:
    """(student, semester, course name) groups whose rounded percentage is below ``threshold``."""
    counts = report_input_counts(attendance, enrollments, courses,
                                 ("student_id", "semester_id", "course_name"),
                                 labels=("semester_id",), enrollment_columns=("student_id",))
    pct = rounded_percentage("present_rows", "total_rows")
    return counts.where(F.col("student_id").isNotNull()).select(
        "student_id", "semester_id", "course_name", F.col("total_rows").alias("rows"),
        pct.alias("attendance_pct")).where(F.col("attendance_pct") < F.lit(threshold))


def _student_course_presence(attendance: DataFrame, enrollments: DataFrame,
                             courses: DataFrame) -> DataFrame:
    # Repeated rows change no set of students, so nothing is made distinct first.
    counts = report_input_counts(attendance, enrollments, courses,
                                 ("semester_id", "course_name", "student_id"),
                                 labels=("semester_id",), enrollment_columns=("student_id",),
                                 assume_distinct=True)
    return counts.where(F.col("student_id").isNotNull())


def distinct_students_per_course(attendance: DataFrame, enrollments: DataFrame,
                                 courses: DataFrame) -> DataFrame:
    """Exact distinct students (and students with a present row) per semester and course name.

    Two-level aggregation: first per (semester, course, student), then a plain count, so no
    distinct aggregate has to expand rows.
    """
    per_student = _student_course_presence(attendance, enrollments, courses)
    return per_student.groupBy("semester_id", "course_name").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(F.col("present_rows") > 0).alias("present_students"))


def approx_distinct_students_per_course(attendance: DataFrame, enrollments: DataFrame,
                                        courses: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct students per semester and course name with a mergeable HLL sketch.

    Each task builds sketches for its rows and only the sketches are shuffled and merged, so no
    exact distinct set is ever held. ``lg_config_k=14`` gives about 0.8% standard error; small
    counts are kept exactly by the sketch's coupon list mode.
    """
    rows = report_input_rows(attendance, ("semester_id",), assume_distinct=True)
    mapping = enrollment_course_map(enrollments, courses, ("student_id",), assume_distinct=True).where(
        F.col("student_id").isNotNull())
    joined = rows.join(mapping, "enrollment_id")
    return joined.groupBy("semester_id", "course_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("student_id", lg_config_k)).alias("approx_students"))


def student_course_load(attendance: DataFrame, enrollments: DataFrame,
                        courses: DataFrame) -> DataFrame:
    """Distinct course ids and distinct course names each student attends per semester."""
    counts = report_input_counts(attendance, enrollments, courses,
                                 ("student_id", "semester_id", "course_id", "course_name"),
                                 labels=("semester_id",), enrollment_columns=("student_id",),
                                 assume_distinct=True)
    return counts.where(F.col("student_id").isNotNull()).groupBy("student_id", "semester_id").agg(
        F.countDistinct("course_id").alias("courses"),
        F.countDistinct("course_name").alias("course_names"))


def enrollment_rates_by_course(attendance: DataFrame, enrollments: DataFrame,
                               courses: DataFrame) -> DataFrame:
    """(course_name, enrollment_id, rate) over the report input."""
    # One row per enrollment before the join, so a hot enrollment is summed where it is read.
    cells = attendance_cells(attendance, labels=())
    counts = cells.join(enrollment_course_map(enrollments, courses), "enrollment_id") \
        .groupBy("course_name", "enrollment_id").agg(F.sum("present_rows").alias("present_rows"),
                                                     F.sum("total_rows").alias("total_rows"))
    return counts.select("course_name", "enrollment_id",
                         percentage("present_rows", "total_rows").alias("rate"))


def median_enrollment_rate_by_course(attendance: DataFrame, enrollments: DataFrame,
                                     courses: DataFrame) -> DataFrame:
    """Exact median of per-enrollment rates within each course name.

    Rates are first counted per (course, rate) - a partial aggregate that stays small because
    rates are ratios of small counts - and the middle positions are then located with a running
    sum over that histogram. No course's raw values are ever gathered in one place.
    """
    rates = enrollment_rates_by_course(attendance, enrollments, courses)
    hist = rates.groupBy("course_name", "rate").agg(F.count(F.lit(1)).alias("n"))
    by_course = Window.partitionBy("course_name")
    running = by_course.orderBy("rate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("upto", F.sum("n").over(running))
            .withColumn("total", F.sum("n").over(by_course)))
    lower = F.expr("(total + 1) div 2")   # 1-based middle positions
    upper = F.expr("total div 2 + 1")

    def covers(pos):
        return (F.col("upto") - F.col("n") < pos) & (pos <= F.col("upto"))

    return hist.groupBy("course_name").agg(
        F.first("total").alias("enrollments"),
        ((F.max(F.when(covers(lower), F.col("rate"))) + F.max(F.when(covers(upper), F.col("rate"))))
         / 2).alias("median_rate"))


def approx_rate_quantiles(attendance: DataFrame, enrollments: DataFrame, courses: DataFrame,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of per-enrollment rates per course name (mergeable sketch)."""
    rates = enrollment_rates_by_course(attendance, enrollments, courses)
    q = F.percentile_approx("rate", [0.25, 0.5, 0.75], accuracy)
    return rates.groupBy("course_name").agg(F.count(F.lit(1)).alias("enrollments"), q.alias("q")) \
        .select("course_name", "enrollments", F.col("q")[0].alias("q25"),
                F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def enrollment_rate_histogram(attendance: DataFrame, bucket_width: int = 10) -> DataFrame:
    """Enrollments per ten-point bucket of their own attendance rate (100 falls in bucket 90).

    The bucket is computed with integer division, so no floating-point edge moves a rate.
    """
    cells = attendance_cells(attendance, labels=(), keep_null_enrollment=True)
    steps = 100 // bucket_width
    bucket = (F.least(F.expr(f"(present_rows * {steps}) div total_rows"), F.lit(steps - 1))
              * F.lit(bucket_width)).cast("int")
    return cells.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("enrollments"))


def layer_row_counts(attendance: DataFrame, enrollments: DataFrame,
                     courses: DataFrame) -> DataFrame:
    """Row counts at each stage from raw attendance to the report.

    All stages after the first come from one left join of the cells: a joined row adds its cell
    count to every stage it belongs to. Marks on the mapping say which of the rows that a
    repeated key multiplies stands for the attendance row and which for the enrollment row.
    """
    crs = contract_columns(distinct_rows(courses), "courses").where(F.col("course_id").isNotNull())
    crs = broadcast_if_small(crs.withColumn(
        "_nth", F.row_number().over(Window.partitionBy("course_id").orderBy("course_name"))))
    enr = contract_columns(distinct_rows(enrollments), "enrollments").where(
        F.col("enrollment_id").isNotNull())
    mapping = enr.join(crs, "course_id", "left").select(
        "enrollment_id", "course_name", F.col("_nth").isNotNull().alias("_course"),
        (F.coalesce("_nth", F.lit(1)) == 1).alias("_enrollment"))
    mapping = mapping.withColumn("_row", F.row_number().over(
        Window.partitionBy("enrollment_id").orderBy("course_name")))
    joined = attendance_cells(attendance, keep_null_enrollment=True).join(
        mapping, "enrollment_id", "left")

    def rows_where(condition):
        return F.sum(F.when(condition, F.col("total_rows")).otherwise(0))

    groups = joined.groupBy(*REPORT_KEYS).agg(
        rows_where(F.coalesce("_row", F.lit(1)) == 1).alias("ods"),
        rows_where(F.col("_enrollment")).alias("joined_enrollments"),
        rows_where(F.col("_course")).alias("joined_courses"))
    named = F.col("course_name").isNotNull()
    totals = groups.agg(
        F.sum("ods").alias("ods"), F.sum("joined_enrollments").alias("joined_enrollments"),
        F.sum("joined_courses").alias("joined_courses"),
        F.sum(F.when(named, F.col("joined_courses"))).alias("named"), F.count_if(named).alias("report"))

    def stage(number, name):
        return F.struct(F.lit(number).alias("stage_no"), F.lit(name).alias("stage"),
                        F.coalesce(F.col(name), F.lit(0)).cast("long").alias("rows"))

    raw = attendance.agg(F.count(F.lit(1)).alias("raw")).select(F.inline(F.array(stage(1, "raw"))))
    return raw.unionByName(totals.select(F.inline(F.array(
        *[stage(number, name) for number, name in enumerate(totals.columns, start=2)]))))
