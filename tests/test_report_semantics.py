"""The weekly report on small hand-built batches: a clean batch, a dirty batch that
exercises every quirk of deduplication, joining, label fill and grouping, and rounding."""

from __future__ import annotations

from pyspark.sql import functions as F

from rollcall.functions import rounded_percentage
from rollcall.operators import report
from rollcall.operators.core import coerce_flag, join_courses, join_enrollments

ATT = "attendance_id string, enrollment_id string, week_id bigint, semester_id bigint, is_present bigint"
ENR = "enrollment_id string, student_id string, course_id string"
CRS = "course_id string, course_name string"

# A made-up batch: enrollment, student, course, course name, semester, presence per week.
SAMPLE = [
    ("E11", "S1", "C1", "Pottery", 1, "1101"),
    ("E12", "S2", "C1", "Pottery", 1, "1001"),
    ("E13", "S3", "C1", "Pottery", 1, "0001"),
    ("E21", "S1", "C2", "Botany", 1, "11"),
    ("E22", "S4", "C2", "Botany", 1, "01"),
    ("E31", "S2", "C1", "Pottery", 2, "10"),
    ("E41", "S5", "C3", "Latin", None, ""),
]
# Its report, worked out by hand.
SAMPLE_REPORT = [
    (1, 1, "Botany", 50.0), (1, 1, "Pottery", 66.67), (1, 2, "Botany", 100.0), (1, 2, "Pottery", 33.33),
    (1, 3, "Pottery", 0.0), (1, 4, "Pottery", 100.0), (2, 1, "Pottery", 100.0), (2, 2, "Pottery", 0.0),
]


def sample_frames(spark):
    att, n = [], 0
    for eid, _, _, _, sem, weeks in SAMPLE:
        for week, digit in enumerate(weeks, start=1):
            n += 1
            att.append((f"A{n:03d}", eid, week, sem, int(digit)))
    enr = [(e, s, c) for e, s, c, _, _, _ in SAMPLE]
    crs = sorted({(c, name) for _, _, c, name, _, _ in SAMPLE})
    return (spark.createDataFrame(att, ATT), spark.createDataFrame(enr, ENR),
            spark.createDataFrame(crs, CRS))


def test_sample_batch(spark):
    rows = report.weekly_attendance_report(*sample_frames(spark)).collect()
    assert sorted(map(tuple, rows)) == SAMPLE_REPORT


def dirty_frames(spark):
    courses = [("C1", "Math"), ("C2", None), ("C3", "Math"), ("C4", "Art"), ("C4", "art")]
    enrollments = [("E1", "S1", "C1"), ("E2", "S1", "C2"), ("E3", "S9", "C3"), ("E4", "S1", "C4"),
                   ("E5", "S1", None)]
    attendance = [
        ("A1", "E1", 1, 1, 1), ("A1", "E1", 1, 1, 1), ("A2", "E1", 1, 1, 0), ("A3", "E1", 1, 1, None),
        ("A4", "E1", None, None, 0), ("A5", "E9", 1, 1, 1), ("A6", "E2", 1, 1, 1),
        ("A7", "E3", 1, 1, 0), ("A8", "E1", 2, 1, 1), ("A8", "E1", 2, 1, 2), ("A9", "E1", 2, 1, 0),
        ("A10", "E4", 1, 1, 1), ("A11", "E5", 1, 1, 1),
    ]
    return (spark.createDataFrame(attendance, ATT), spark.createDataFrame(enrollments, ENR),
            spark.createDataFrame(courses, CRS))


def test_dirty_batch(spark):
    rows = report.weekly_attendance_report(*dirty_frames(spark)).collect()
    assert sorted(tuple(r) for r in rows) == [
        (0, 0, "Math", 0.0), (1, 1, "Art", 100.0), (1, 1, "Math", 50.0), (1, 1, "art", 100.0),
        (1, 2, "Math", 66.67)]


def test_counts_add_up(spark):
    rows = report.attendance_counts_report(*dirty_frames(spark)).collect()
    for r in rows:
        assert r.present_rows + r.absent_rows == r.total_rows


def test_joins_keep_repeated_keys_and_drop_orphans(spark):
    att, enr, crs = dirty_frames(spark)
    j1 = join_enrollments(att, enr)
    assert j1.where("attendance_id = 'A5'").count() == 0          # orphan
    j2 = join_courses(j1, crs)
    assert j2.where("attendance_id = 'A10'").count() == 2         # C4 has two names
    assert j2.where("attendance_id = 'A11'").count() == 0         # null course id
    assert j2.where("attendance_id = 'A6' AND course_name IS NULL").count() == 1


def test_coerce_flag_dedups_before_coercion(spark):
    att, _, _ = dirty_frames(spark)
    ods = coerce_flag(att)
    a8 = ods.where("attendance_id = 'A8'").collect()
    assert len(a8) == 2 and all(r.is_present for r in a8)
    assert ods.where("attendance_id = 'A3'").first().is_present is True
    assert ods.where("attendance_id = 'A2'").first().is_present is False


def test_report_from_ods_counts_coerced_equal_rows(spark):
    att, enr, crs = dirty_frames(spark)
    from_raw = report.weekly_attendance_report(att, enr, crs)
    ods = [coerce_flag(att), enr.dropDuplicates(), crs.dropDuplicates()]
    from_ods = report.weekly_attendance_report(*ods, assume_distinct=True)
    assert sorted(map(tuple, from_raw.collect())) == sorted(map(tuple, from_ods.collect()))


def test_rounding_is_half_to_even_on_the_scaled_value(spark):
    cases = [(1, 32, 3.12), (23, 4000, 0.57), (49, 4000, 1.23), (2, 3, 66.67), (1, 8, 12.5)]
    df = spark.createDataFrame([(p, t) for p, t, _ in cases], "p long, t long")
    got = [r[0] for r in df.select(rounded_percentage("p", "t")).collect()]
    assert got == [e for _, _, e in cases]


def test_text_flags_count_as_present(spark):
    att = spark.createDataFrame([("A1", "E1", 1, 1, "no"), ("A2", "E1", 1, 1, "0")],
                                "attendance_id string, enrollment_id string, week_id bigint, "
                                "semester_id bigint, is_present string")
    assert [r.is_present for r in coerce_flag(att).collect()] == [True, True]


def test_boolean_flags_keep_missing_as_present(spark):
    att = spark.createDataFrame([("A1", "E1", 1, 1, True), ("A2", "E1", 1, 1, False),
                                 ("A3", "E1", 1, 1, None)],
                                "attendance_id string, enrollment_id string, week_id bigint, "
                                "semester_id bigint, is_present boolean")
    got = {r.attendance_id: r.is_present for r in coerce_flag(att).collect()}
    assert got == {"A1": True, "A2": False, "A3": True}


def test_rollup_levels(spark):
    rows = report.attendance_rollup(*dirty_frames(spark)).collect()
    total = [r for r in rows if r.level == 0]
    assert len(total) == 1 and total[0].rows == 10 and total[0].present_rows == 6
    assert all(r.week_id is None for r in rows if r.level < 3)


def test_weekly_change_skips_missing_weeks(spark):
    rep = spark.createDataFrame([(1, "X", 1, 50.0), (1, "X", 3, 75.0)],
                                "semester_id long, course_name string, week_id long, attendance_pct double")
    rows = report.weekly_attendance_change(
        rep.select("semester_id", "week_id", "course_name", "attendance_pct")).orderBy("week_id").collect()
    assert rows[1].prev_week == 1 and rows[1].change == 25.0 and rows[0].prev_week is None


def test_median_even_count_averages_the_middle_pair(spark):
    att = spark.createDataFrame([("A1", "E1", 1, 1, 1), ("A2", "E2", 1, 1, 0), ("A3", "E2", 2, 1, 1),
                                 ("A4", "E3", 1, 1, 0), ("A5", "E4", 1, 1, 1)], ATT)
    enr = spark.createDataFrame([(f"E{i}", f"S{i}", "C1") for i in range(1, 5)], ENR)
    crs = spark.createDataFrame([("C1", "Math")], CRS)
    row = report.median_enrollment_rate_by_course(att, enr, crs).first()
    assert row.enrollments == 4 and row.median_rate == 75.0      # rates 0, 50, 100, 100


def test_input_order_and_repeats_do_not_change_the_report(spark):
    att, enr, crs = dirty_frames(spark)
    base = sorted(map(tuple, report.weekly_attendance_report(att, enr, crs).collect()))
    noisy = att.unionByName(att).repartition(3).orderBy(F.rand(5))
    again = sorted(map(tuple, report.weekly_attendance_report(noisy, enr.unionByName(enr), crs).collect()))
    assert base == again
