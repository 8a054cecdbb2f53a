"""Erase persons from stored layers, following their keys from table to table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollcall.operators.core import broadcast_if_small


def erase_students(students: DataFrame, enrollments: DataFrame, attendance: DataFrame,
                   requests: DataFrame) -> dict[str, DataFrame]:
    """The rows of one layer that stay when the ``student_id`` values of ``requests`` are erased.

    Students and enrollments go by their student id. Attendance goes if its enrollment id stood on
    an erased enrollment and stands on none that remains. Ids match exactly and null matches
    nothing, so orphans, repeats and rows without an id stay.
    """
    asked = broadcast_if_small(requests.select("student_id").distinct())
    remaining = enrollments.join(asked, "student_id", "left_anti").select(*enrollments.columns)
    erased = enrollments.join(asked, "student_id", "left_semi").select("enrollment_id").distinct()
    lost = broadcast_if_small(erased.join(remaining, "enrollment_id", "left_anti"))
    return {"students": students.join(asked, "student_id", "left_anti").select(*students.columns),
            "enrollments": remaining,
            "attendance": attendance.join(lost, "enrollment_id", "left_anti").select(*attendance.columns)}
