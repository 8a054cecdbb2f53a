"""Early warnings, erasure and month-end reports on small tables worked out by hand. All ids are made up."""

from __future__ import annotations

import math
import random
import re
from datetime import date, datetime

from rollcall.operators import backfill, early_warning, erasure, withdrawal
from rollcall.plans import quality_jobs
from rollcall.session import new_work_dir
from rollcall.sources.fs import glob_status
from rollcall.sources.tables import TableStore

ATTENDANCE = "attendance_id string, enrollment_id string, week_id long, semester_id long, is_present long"


def _semester(rnd, semester, enrollments):
    rows = []
    for e in range(enrollments):
        habit = rnd.betavariate(4, 1)
        rows += [(f"A{semester}-{e}-{w}", f"E{semester}-{e}", w, semester, int(rnd.random() < habit)) for w in range(1, 17)]
    return rows


def test_early_warning_reads_the_finished_semester_once(spark):
    rows = spark.createDataFrame(_semester(random.Random(5), 1, 40), ATTENDANCE).coalesce(1)
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    early_warning.fit_early_warning(early_warning.half_semester_counts(rows.mapInArrow(seen, ATTENDANCE), 1))
    assert read.value == 40 * 16


def test_early_warning_without_a_finished_semester(spark):
    nothing = early_warning.half_semester_counts(spark.createDataFrame([], ATTENDANCE), 1)
    now = early_warning.half_semester_counts(spark.createDataFrame([("a", "E", 1, 2, 1)], ATTENDANCE), 2)
    score = early_warning.early_warning_scores(now, early_warning.fit_early_warning(nothing)).first().predicted_share
    assert 0 <= score <= 1 and not math.isnan(score)


def test_erasure_keeps_attendance_of_an_enrollment_that_others_hold(spark):
    students = spark.createDataFrame([("S1", "a"), ("S1", "A"), ("S2", "b"), ("S3", None)], "student_id string, student_name string")
    enrollments = spark.createDataFrame(
        [("E1", "S1", "C"), ("E2", "S1", "C"), ("E2", "S2", "C"), ("E3", None, "C"), ("E4", "s1", "C"), (None, "S1", "C")],
        "enrollment_id string, student_id string, course_id string")
    attendance = spark.createDataFrame([(f"A{i}", e, 1, 1, 1) for i, e in enumerate(["E1", "E1", "E2", "E3", "E4", None, "E9"])], ATTENDANCE)
    asked = spark.createDataFrame([("S1",), ("S1",), (None,), ("S8",)], "student_id string")
    for _ in range(2):
        left = erasure.erase_students(students, enrollments, attendance, asked)
        students, enrollments, attendance = left["students"], left["enrollments"], left["attendance"]
        assert sorted(r.student_id for r in students.collect()) == ["S2", "S3"]
        assert sorted((r.enrollment_id, r.student_id) for r in enrollments.collect()) == [("E2", "S2"), ("E3", None), ("E4", "s1")]
        assert sorted(r.attendance_id for r in attendance.collect()) == ["A2", "A3", "A4", "A5", "A6"]
    assert attendance.columns == [c.split()[0] for c in ATTENDANCE.split(", ")]


def test_month_ends_show_each_record_as_the_last_file_until_then_had_it(spark):
    current = spark.createDataFrame([("a", "E", 1, 1, True), ("b", "E", 1, 1, True)], ATTENDANCE.replace("is_present long", "is_present boolean"))
    def row(day, path, *rest):
        return (path, datetime(2024, *day, 12), *rest)
    arrived = spark.createDataFrame([
        row((1, 5), "f1", "a", "E", 1, 1, 1), row((1, 9), "f2", "a", "E", 1, 1, 0),        # January: the later file counts
        row((3, 1), "f3", "b", "E", 2, 1, 1), row((3, 1), "f3", "c", "E", 1, 1, 1), row((3, 1), "f3", "c", "E", 1, 1, 1)],
        "path string, modified_at timestamp, " + ATTENDANCE)
    versions = backfill.month_end_versions(current, arrived, "attendance_id", date(2024, 1, 1))
    enrollments = spark.createDataFrame([("E", "S", "C")], "enrollment_id string, student_id string, course_id string")
    courses = spark.createDataFrame([("C", "Art")], "course_id string, course_name string")
    got = {(r.month.month, r.week_id): r.attendance_pct for r in
           backfill.month_end_reports(versions, enrollments, courses, date(2024, 4, 1)).collect()}
    # In March record b moves to week 2 and c arrives.
    assert got == {(1, 1): 50.0, (2, 1): 50.0, (3, 1): 50.0, (3, 2): 100.0, (4, 1): 50.0, (4, 2): 100.0}


def test_clean_and_quarantined_rows_are_two_tables(spark):
    store = TableStore(spark, new_work_dir(spark, "quarantine-test"))
    rows = spark.createDataFrame([("a", "E", 1, 1, 1), ("b", "E", None, 1, 1), ("c", "E9", 1, 1, 2)], ATTENDANCE)
    enrollments = spark.createDataFrame([("E", "S", "C")], "enrollment_id string, student_id string, course_id string")
    quality_jobs.split_attendance(store, rows, enrollments)
    assert [r.attendance_id for r in store.read(quality_jobs.CLEAN_TABLE).collect()] == ["a"]
    assert {r.attendance_id: r.reasons for r in store.read(quality_jobs.QUARANTINE_TABLE).collect()} == {
        "b": ["null_week"], "c": ["bad_flag", "orphan"]}
    clean, quarantined = quality_jobs.split_attendance(store, rows.limit(0), enrollments)
    assert clean.count() == quarantined.count() == 0


def test_withdrawn_records_get_back_what_counted_before(spark):
    stored = "attendance_id string, enrollment_id string, week_id long, semester_id long, is_present boolean"
    current = spark.createDataFrame([("a", "E", 1, 1, True), ("a", "E", 1, 1, True), ("b", "E", 1, 1, True), ("c", "E", 1, 1, True)], stored)
    # The second file is faulty: it overwrote b and c and brought d.
    early, late = datetime(2024, 1, 1), datetime(2024, 1, 2)
    arrived = spark.createDataFrame(
        [("f1", "c", "E", 2, 1, 1, early, False), ("f2", "b", "E", 1, 1, 0, late, True), ("f2", "b", "E", 1, 1, 0, late, True),
         ("f2", "c", "E", 1, 1, 0, late, True), ("f2", "d", "E", 1, 1, None, late, True)],
        f"path string, {ATTENDANCE}, modified_at timestamp, faulty boolean")
    versions = withdrawal.record_versions(current, arrived)
    # One layout by ranges serves all steps, so the rows stay small to shuffle and to store.
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"rangepartitioning\(attendance_id", plan)) == 1
    assert not re.findall(r"hashpartitioning\(attendance_id#\d+, \d+\)", plan)
    assert sorted((r.attendance_id, r.week_id, r.is_present, r.before, r.after) for r in versions.collect()) == [
        ("a", 1, True, True, True), ("a", 1, True, True, True), ("b", 1, False, True, False), ("b", 1, True, False, True),
        ("c", 1, False, True, False), ("c", 2, True, False, True), ("d", 1, True, True, False)]
