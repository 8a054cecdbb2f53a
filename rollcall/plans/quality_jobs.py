"""Contract checks and data-quality profiles over the snapshot tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.entities import read_entities, read_table
from rollcall.operators import quality
from rollcall.session import new_work_dir
from rollcall.sources.tables import TableStore


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per entity and whether the snapshot has any row."""
    return quality.check_not_empty(read_entities(spark, tables_dir))


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each entity carries each required column, by exact (case-sensitive) name."""
    return quality.check_required_columns(spark, read_entities(spark, tables_dir))


def check_key_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null key values per entity; any is a violation."""
    return quality.check_key_not_null(read_entities(spark, tables_dir))


def validate_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check table; raises on the first failing entity and check."""
    return quality.assert_contracts(read_entities(spark, tables_dir))


def schema_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, extra and reordered columns of each snapshot against its declared table."""
    return quality.schema_drift_check(spark, read_entities(spark, tables_dir))


def students_never_enrolled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered students that no enrollment names, with their row counts."""
    return quality.students_never_enrolled(read_table(spark, tables_dir, "students"),
                                           read_table(spark, tables_dir, "enrollments"))


def course_enrollment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names, enrollments and students per course id, zero for courses nobody takes."""
    return quality.course_enrollment_counts(read_table(spark, tables_dir, "courses"),
                                            read_table(spark, tables_dir, "enrollments"))


def orphan_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphaned attendance rows, stored in a quarantine table and returned read back."""
    store = TableStore(spark, new_work_dir(spark, "orphan-attendance"))
    orphans = quality.orphan_attendance(read_table(spark, tables_dir, "attendance"),
                                        read_table(spark, tables_dir, "enrollments"))
    store.replace(orphans, "quarantine_orphan_attendance")
    return store.read("quarantine_orphan_attendance")


def orphan_enrollment_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollments whose student or course id is null or unknown."""
    return quality.orphan_enrollment_refs(read_table(spark, tables_dir, "enrollments"),
                                          read_table(spark, tables_dir, "students"),
                                          read_table(spark, tables_dir, "courses"))


def enrollments_without_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollments with no attendance row at all, which the report never sees."""
    return quality.enrollments_without_attendance(read_table(spark, tables_dir, "enrollments"),
                                                  read_table(spark, tables_dir, "attendance"))


def conflicting_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys carried by two or more distinct rows after deduplication, per entity."""
    return quality.conflicting_key_rows(read_entities(spark, tables_dir))


def course_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course ids with several names, and names shared by several ids."""
    return quality.course_name_conflicts(read_table(spark, tables_dir, "courses"))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and blank strings per entity and column of the raw snapshots."""
    return quality.null_profile(read_entities(spark, tables_dir))


def duplicate_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, distinct rows, removed repeats and distinct keys per entity."""
    return quality.duplicate_row_counts(read_entities(spark, tables_dir))


def duplicate_student_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised names held by several student ids: likely duplicate registrations."""
    return quality.duplicate_student_names(read_table(spark, tables_dir, "students"))


def strict_flag_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag values the lenient rule counts as present although they are not 1.

    This lists them; :func:`rollcall.operators.quality.assert_strict_flags` is the failing
    form used by a run in strict mode.
    """
    return quality.strict_flag_check(read_table(spark, tables_dir, "attendance"))


def faulty_flag_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollments whose rows carry presence flags other than 0 and 1, or none."""
    return quality.faulty_flag_enrollments(read_table(spark, tables_dir, "attendance"))


# The two tables of checked attendance. One write fills both, as partitions of one folder.
CLEAN_TABLE = "checked_attendance/quarantined=false"
QUARANTINE_TABLE = "checked_attendance/quarantined=true"


def split_attendance(store: TableStore, attendance: DataFrame, enrollments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store distinct attendance rows in ``CLEAN_TABLE`` and, with reasons, ``QUARANTINE_TABLE``; return both."""
    flagged = quality.quarantine_reasons(attendance, enrollments)
    store.replace(flagged.withColumn("quarantined", F.size("reasons") > 0), "checked_attendance", partition_by=("quarantined",))
    clean, quarantined = (store.read(name, flagged.schema) if store.exists(name) else flagged.limit(0)
                          for name in (CLEAN_TABLE, QUARANTINE_TABLE))
    return clean, quarantined


def quarantine_invalid_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct attendance rows with the reasons each fails, from the two tables they were split into."""
    store = TableStore(spark, new_work_dir(spark, "quarantine"))
    clean, quarantined = split_attendance(store, read_table(spark, tables_dir, "attendance"),
                                          read_table(spark, tables_dir, "enrollments"))
    return clean.union(quarantined)
