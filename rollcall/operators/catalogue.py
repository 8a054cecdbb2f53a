"""Questions about all courses at once: a fair comparison, and a timetable for exams.

Spark reduces attendance and enrollments to one number for each pair of courses. The catalogue of
courses does not grow with attendance, so these numbers fit Spark's driver, which solves for the
courses; ``MAX_COURSES`` is checked first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import rounded_percentage

MAX_COURSES = 5_000
PENALTY = 10.0
SLOTS = 20


def _numbered(courses: DataFrame, column: str) -> dict[str, int]:
    names = sorted(r[0] for r in courses.select(column).limit(MAX_COURSES + 1).collect())
    if len(names) > MAX_COURSES:
        raise ValueError(f"more than {MAX_COURSES} courses")
    return {name: i for i, name in enumerate(names)}


def _matrix(pairs: DataFrame, number: dict[str, int]) -> np.ndarray:
    """A symmetric matrix from rows of (course, course, value)."""
    found = pairs.toPandas()
    a, b = (found.iloc[:, side].map(number).to_numpy(int) for side in (0, 1))
    out = np.zeros((len(number), len(number)))
    out[a, b] = out[b, a] = found.iloc[:, 2].to_numpy(float)
    return out


def compare_fairly(counts: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Attendance of each course name, as recorded and after allowing for who its students are.

    ``counts`` holds ``present_rows`` and ``total_rows`` per student_id and course_name; it is read
    several times, so pass a stored table. A row's attendance is modelled as the mean plus a number
    for the student and one for the course, by least squares with ``penalty`` on the squares of
    both. The students' numbers are eliminated in Spark, which leaves one equation for each course.
    """
    known = counts.where("student_id IS NOT NULL")
    students = known.groupBy("student_id").agg((F.sum("total_rows") + penalty).alias("size"), F.sum("present_rows").alias("attended"))
    cells = known.join(students, "student_id")
    courses = cells.groupBy("course_name").agg(
        F.sum("total_rows").alias("rows"), F.sum("present_rows").alias("present"),
        F.sum(F.col("total_rows") * F.col("attended") / F.col("size")).alias("expected"))
    number = _numbered(courses, "course_name")
    other = known.select("student_id", F.col("course_name").alias("other"), F.col("total_rows").alias("other_rows"))
    shared = _matrix(cells.join(other, "student_id").where("course_name <= other").groupBy("course_name", "other").agg(
        F.sum(F.col("total_rows") * F.col("other_rows") / F.col("size"))), number)
    sides = courses.toPandas().sort_values("course_name", key=lambda names: names.map(number))
    rows, present, expected = (sides[c].to_numpy(float) for c in ("rows", "present", "expected"))
    mean = 100 * present.sum() / max(1.0, rows.sum())
    effect = np.linalg.solve(np.diag(rows + penalty) - shared,
                             100 * (present - expected) - mean * (rows - shared.sum(1)))
    adjusted = counts.sparkSession.createDataFrame(
        [(name, float(mean + effect[i])) for name, i in number.items()], "course_name string, adjusted_pct double")
    return courses.join(F.broadcast(adjusted), "course_name").select(
        "course_name", "rows", rounded_percentage("present", "rows").alias("attendance_pct"), "adjusted_pct")


def deal_out(weights: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """A slot for each course, such that no single move lowers its clashes, and those clashes."""
    every = np.arange(len(weights))
    slot, load = np.zeros(len(weights), int), np.zeros((len(weights), slots))
    for course in np.argsort(-weights.sum(1), kind="stable"):
        slot[course] = load[course].argmin()
        load[:, slot[course]] += weights[:, course]
    while len(every):
        gain = load[every, slot] - load.min(1)
        course = gain.argmax()
        if gain[course] <= 0:
            break
        load[:, slot[course]] -= weights[:, course]
        slot[course] = load[course].argmin()
        load[:, slot[course]] += weights[:, course]
    return slot, load[every, slot]


def exam_timetable(enrollments: DataFrame, shared: DataFrame, slots: int = SLOTS) -> DataFrame:
    """An exam ``slot`` (from 1) for each course, with the students it shares with others there.

    ``shared`` holds course_a, course_b and shared_students for each pair that has any.
    """
    courses = enrollments.select("course_id").where("course_id IS NOT NULL").distinct()
    number = _numbered(courses, "course_id")
    slot, clashes = deal_out(_matrix(shared.select("course_a", "course_b", "shared_students"), number), slots)
    return enrollments.sparkSession.createDataFrame(
        [(name, int(slot[i]) + 1, int(clashes[i])) for name, i in number.items()],
        "course_id string, slot int, clashes bigint")
