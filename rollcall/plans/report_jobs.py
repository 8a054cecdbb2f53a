"""Attendance marts over the snapshot tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.entities import read_table
from rollcall.operators import catalogue, core, disclosure, history, ordering, report, sampling
from rollcall.session import new_work_dir
from rollcall.sources.tables import TableStore


def _acs(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "attendance"), read_table(spark, tables_dir, "enrollments"),
            read_table(spark, tables_dir, "courses"))


def weekly_attendance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship mart: attendance percentage per semester, week and course name."""
    return report.weekly_attendance_report(*_acs(spark, tables_dir))


def group_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded percentage of present rows per semester, week and course name."""
    return report.group_percentage(*_acs(spark, tables_dir))


def attendance_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly report with its present, absent and total row counts."""
    return report.attendance_counts_report(*_acs(spark, tables_dir))


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with its published position (semester, week numerically, name by code point)."""
    rep = report.weekly_attendance_report(*_acs(spark, tables_dir))
    return ordering.with_position(rep, ["semester_id", "week_id", "course_name"]).select(
        "position", "semester_id", "week_id", "course_name", "attendance_pct")


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct enrollment rows (all columns equal, nulls equal)."""
    return core.distinct_rows(read_table(spark, tables_dir, "enrollments"))


def coerce_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ODS attendance: distinct rows with the presence flag as a boolean."""
    return core.coerce_flag(read_table(spark, tables_dir, "attendance"))


def fill_and_cast_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct attendance rows with missing week and semester labels read as 0."""
    return core.fill_and_cast_keys(read_table(spark, tables_dir, "attendance"))


def drop_null_group_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct course rows that carry a name."""
    return core.drop_null_group_keys(read_table(spark, tables_dir, "courses"))


def join_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct attendance rows joined to distinct enrollment rows on the enrollment id."""
    att, enr, _ = _acs(spark, tables_dir)
    return core.join_enrollments(att, enr)


def join_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance joined to enrollments and then to distinct course rows on the course id."""
    att, enr, crs = _acs(spark, tables_dir)
    return core.join_courses(core.join_enrollments(att, enr), crs)


def course_semester_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term attendance per semester and course name over all weeks."""
    return report.course_semester_attendance(*_acs(spark, tables_dir))


def attendance_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly counts with subtotals per semester and course, per semester and overall."""
    return report.attendance_rollup(*_acs(spark, tables_dir))


def attendance_pivot_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per semester and course name with the percentage of weeks 1 to 16."""
    return report.attendance_pivot_by_week(weekly_attendance_report(spark, tables_dir))


def weekly_attendance_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each course's percentage against its previous reported week."""
    return report.weekly_attendance_change(weekly_attendance_report(spark, tables_dir))


def moving_average_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weekly percentage over the last three week numbers of each course."""
    return report.moving_average_attendance(weekly_attendance_report(spark, tables_dir))


def course_rank_in_semester(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank and dense rank of courses by term attendance within each semester."""
    return report.course_rank_in_semester(course_semester_attendance(spark, tables_dir))


def semester_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course's term attendance in semester 1 and 2 and the difference."""
    return report.semester_comparison(course_semester_attendance(spark, tables_dir))


def student_attendance_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's attendance rate per semester over all enrollments, with the name."""
    att, enr, _ = _acs(spark, tables_dir)
    return report.student_attendance_rate(att, enr, read_table(spark, tables_dir, "students"))


def student_semester_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's rate in semester 1 and 2 and the change between them."""
    return report.student_semester_trend(student_attendance_rate(spark, tables_dir))


def top_absent_students(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The students with most recorded absences (top k, ties by id)."""
    att, enr, _ = _acs(spark, tables_dir)
    return report.top_absent_students(att, enr, k)


def at_risk_students(spark: SparkSession, tables_dir: str, threshold: float = 75.0) -> DataFrame:
    """Student, semester and course groups with attendance below the threshold."""
    return report.at_risk_students(*_acs(spark, tables_dir), threshold=threshold)


def distinct_students_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct students, and students ever present, per semester and course."""
    return report.distinct_students_per_course(*_acs(spark, tables_dir))


def approx_distinct_students_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct students per semester and course."""
    return report.approx_distinct_students_per_course(*_acs(spark, tables_dir))


def student_course_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct course ids and course names each student attends per semester."""
    return report.student_course_load(*_acs(spark, tables_dir))


def median_enrollment_rate_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of per-enrollment attendance rates within each course name."""
    return report.median_enrollment_rate_by_course(*_acs(spark, tables_dir))


def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch quartiles of per-enrollment attendance rates within each course name."""
    return report.approx_rate_quantiles(*_acs(spark, tables_dir))


def enrollment_rate_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollments per ten-point bucket of their own attendance rate."""
    return report.enrollment_rate_histogram(read_table(spark, tables_dir, "attendance"))


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance row counts from raw through the joins to the report."""
    return report.layer_row_counts(*_acs(spark, tables_dir))


def consecutive_absence_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive absent weeks per enrollment and semester."""
    return history.consecutive_absence_streaks(read_table(spark, tables_dir, "attendance"))


def cumulative_attendance_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running attendance of each enrollment and semester up to each week."""
    return history.cumulative_attendance_to_date(read_table(spark, tables_dir, "attendance"))


def week_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment-semester pairs with week numbers missing between first and last week."""
    return history.week_coverage_gaps(read_table(spark, tables_dir, "attendance"))


def first_absence_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First week with an absence per enrollment and semester, and weeks before it."""
    return history.first_absence_week(read_table(spark, tables_dir, "attendance"))


def hot_enrollments_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The enrollments holding most attendance rows and their share: skew ahead of joins."""
    return ordering.hot_keys_top_k(read_table(spark, tables_dir, "attendance"), "enrollment_id", k)


def stratified_attendance_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                                 seed: int = 17) -> DataFrame:
    """About ``fraction`` of the report's input rows within every course name.

    Rows of the joins are already distinct: each joins distinct rows of distinct tables, and
    two matches of one row differ in the joined columns. They are stored, because the sample reads
    them more than once.
    """
    att, enr, crs = _acs(spark, tables_dir)
    rows = core.join_courses(core.join_enrollments(att, enr), crs).where(
        F.col("course_name").isNotNull())
    store = TableStore(spark, new_work_dir(spark, "sample-input"))
    store.replace(rows, "rows")
    return sampling.stratified_sample(store.read("rows"), "course_name", fraction, seed)


def _stored_counts(spark: SparkSession, tables_dir: str, by: tuple[str, ...], labels: tuple[str, ...],
                   cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """Counts of the report input by ``by``, stored because several steps read them."""
    store = TableStore(spark, new_work_dir(spark, "counts"))
    store.replace(report.report_input_counts(*_acs(spark, tables_dir), by, labels, ("student_id",),
                                             cluster_by=cluster_by), "counts")
    return store.read("counts")


def public_attendance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and term attendance for publication, without figures about few students."""
    return disclosure.hide_small_groups(_stored_counts(
        spark, tables_dir, ("semester_id", "course_name", "week_id", "student_id"), report.LABELS,
        cluster_by=("semester_id", "course_name", "student_id")))


def fair_course_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance of each course after allowing for students who miss classes everywhere."""
    return catalogue.compare_fairly(_stored_counts(spark, tables_dir, ("student_id", "course_name"), ()))
