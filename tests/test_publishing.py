"""Withdrawn files, published figures, course comparisons, timetables and nightly runs. All ids are made up."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.operators import catalogue, disclosure, schedule
from rollcall.plans import report_jobs

ATTENDANCE = "attendance_id string, enrollment_id string, week_id long, semester_id long, is_present "
COUNTS = "student_id string, course_name string, present_rows long, total_rows long"


def test_no_few_students_can_be_worked_out_from_a_term(spark):
    rnd = random.Random(5)
    rows, held = [], {}
    for course in range(60):
        for week in range(1, 7):
            for student in rnd.sample(range(12), rnd.choice([0, 1, 2, 4, 5, 6, 9])):
                rows.append((1, f"K{course}", week, f"S{student}" if student else None, 1, 2))
                held.setdefault(f"K{course}", {}).setdefault(week, set()).update({f"S{student}"} if student else set())
    counts = spark.createDataFrame(rows, "semester_id long, course_name string, week_id long, student_id string, present_rows long, total_rows long")
    shown = {(r.course_name, r.week_id): r for r in disclosure.hide_small_groups(counts).collect()}
    assert len(shown) == len(held) + sum(map(len, held.values()))
    for course, weeks in held.items():
        hidden = [w for w in weeks if shown[course, w].hidden]
        small = [w for w in weeks if len(weeks[w]) < 5]
        if shown[course, None].hidden:
            assert len(set().union(*weeks.values())) < 5 and len(hidden) == len(weeks)
            continue
        left = set().union(*(weeks[w] for w in hidden))
        assert set(small) <= set(hidden) and (not hidden or len(left) >= 5)
        # Nothing is hidden without need.
        assert len(hidden) == len(small) or len(set().union(*(weeks[w] for w in small))) < 5
    assert all((r.rows is None) == (r.attendance_pct is None) == r.hidden for r in shown.values())
    assert disclosure.hide_small_groups(counts.limit(0)).count() == 0


def test_fair_comparison_is_the_least_squares_solution(spark):
    rnd = random.Random(6)
    cells = [(f"S{s}", f"K{c}", k, n) for s in range(40) for c in rnd.sample(range(7), 3) for n in [rnd.randint(1, 9)] for k in [rnd.randint(0, n)]]
    known = len(cells)
    cells += [(None, "K1", 0, 50), (None, "only unknown", 3, 5)]
    got = {r.course_name: r for r in catalogue.compare_fairly(spark.createDataFrame(cells, COUNTS)).collect()}
    # Every attendance row as an equation, and one for each penalty.
    rows = [(int(s[1:]), int(c[1:]), 100 * (i < k)) for s, c, k, n in cells[:known] for i in range(n)]
    mean = np.mean([y for *_, y in rows])
    left, right = np.zeros((len(rows) + 47, 47)), np.zeros(len(rows) + 47)
    for i, (s, c, y) in enumerate(rows):
        left[i, s] = left[i, 40 + c] = 1
        right[i] = y - mean
    left[len(rows):] = np.eye(47) * 10 ** 0.5
    solved = np.linalg.lstsq(left, right)[0]
    assert {c: r.adjusted_pct for c, r in got.items()} == pytest.approx({f"K{c}": mean + solved[40 + c] for c in range(7)})
    assert got["K1"].rows == sum(n for _, c, _, n in cells[:known] if c == "K1")
    assert catalogue.compare_fairly(spark.createDataFrame([], COUNTS)).count() == 0


def test_nights_load_skip_and_fail(spark):
    def file(entity, day, hour, size=1):
        return (entity, f"{entity}{day}-{hour}", datetime(2024, 1, day, hour), size)
    files = [file("a", 1, 1), file("b", 1, 2), file("a", 3, 5), file("b", 3, 6, 0), file("a", 5, 5), file("b", 5, 5), file("b", 5, 4)]
    listing = spark.createDataFrame(files, "entity string, path string, modified_at timestamp, size_bytes long")
    runs = schedule.replay_nights(listing, entities=("a", "b")).select(F.dayofmonth("run_at"), "outcome", "seen_files", "loaded_files", "lost_files")
    # A file written as the first run starts is seen by the next one.
    assert [tuple(r) for r in runs.orderBy("run_at").collect()] == [
        (1, "failed", 1, 0, 0), (2, "loaded", 2, 2, 0), (3, "skipped", 2, 2, 0), (4, "failed", 4, 2, 0),
        (5, "failed", 4, 2, 0), (6, "loaded", 7, 4, 3)]
    assert schedule.replay_nights(listing.limit(0)).count() == 0


def test_published_rows_do_not_depend_on_repeats(spark, odd_dir):
    names = [r.course_name for r in report_jobs.fair_course_comparison(spark, odd_dir).collect()]
    assert len(names) == len(set(names)) > 0
