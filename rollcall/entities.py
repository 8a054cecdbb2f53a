"""The four snapshot entities: required columns, keys and declared raw-table layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Entities in the order every check and every batch decision examines them.
ENTITIES = ("students", "courses", "enrollments", "attendance")

# Columns each snapshot must carry (names are case-sensitive; extra columns are allowed).
REQUIRED_COLUMNS = {
    "students": ("student_id", "student_name"),
    "courses": ("course_id", "course_name"),
    "enrollments": ("enrollment_id", "student_id", "course_id"),
    "attendance": ("attendance_id", "enrollment_id", "week_id", "semester_id", "is_present"),
}

# The column that identifies a row of each entity; it must never be null.
KEY_COLUMNS = {
    "students": "student_id",
    "courses": "course_id",
    "enrollments": "enrollment_id",
    "attendance": "attendance_id",
}

# Identifier and name columns: always read as text, never typed by content.
TEXT_COLUMNS = frozenset(
    {"student_id", "student_name", "course_id", "course_name", "enrollment_id", "attendance_id"})

# Declared layout of the raw tables before the first load replaces them. Note the declared
# order has semester before week, while attendance files carry week before semester.
DECLARED_RAW_DDL = {
    "students": "student_id string, student_name string",
    "courses": "course_id string, course_name string",
    "enrollments": "enrollment_id string, student_id string, course_id string",
    "attendance": ("attendance_id string, enrollment_id string, semester_id int, week_id int, "
                   "is_present boolean"),
}

# The layout of attendance once parsed from its file, in file order.
ATTENDANCE_SCHEMA = T.StructType([
    T.StructField("attendance_id", T.StringType()),
    T.StructField("enrollment_id", T.StringType()),
    T.StructField("week_id", T.LongType()),
    T.StructField("semester_id", T.LongType()),
    T.StructField("is_present", T.LongType()),
])

REPORT_KEYS = ("semester_id", "week_id", "course_name")


def declared_columns(entity: str) -> list[str]:
    """Column names of the declared raw table, in declared order."""
    return [part.strip().split(" ")[0] for part in DECLARED_RAW_DDL[entity].split(",")]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_entities(spark: SparkSession, tables_dir: str,
                  names: tuple[str, ...] = ENTITIES) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}
