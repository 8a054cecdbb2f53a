"""Row-level building blocks: whole-row deduplication, the presence flag, label fill and the
two report joins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.entities import REQUIRED_COLUMNS
from rollcall.functions import filled_label, is_present

# Largest row count for which a side is broadcast. Beyond it the join falls back to a shuffle
# join, which adaptive execution may still turn into a broadcast from runtime statistics.
BROADCAST_MAX_ROWS = 200_000


def distinct_rows(df: DataFrame, cluster_by: Iterable[str] | None = None, by_range: bool = False) -> DataFrame:
    """Rows equal in every column (nulls equal) kept once.

    Rows are hash-partitioned on all columns and deduplicated after the shuffle. Snapshots
    hold few exact repeats, so a map-side partial deduplication would build a hash table of
    every row for almost no reduction; skipping it halves the hashing work and keeps the scan
    stage light. Hashing every column also spreads a hot key evenly over the partitions.

    With ``cluster_by`` the rows are partitioned on those columns instead, so a later window or
    aggregate on the same columns needs no second shuffle; use it only for columns without
    heavy hitters.

    ``by_range`` partitions by ranges over all columns: rows with close ids stay together, which
    makes them smaller to shuffle and to store. The input is read twice, so use it for stored tables.
    """
    columns = cluster_by or [F.col(f"`{c}`") for c in df.columns]
    df = df.repartitionByRange(*columns) if by_range else df.repartition(*columns)
    return df.dropDuplicates()


def contract_columns(df: DataFrame, entity: str) -> DataFrame:
    """Project to the entity's required columns, after deduplication has seen every column."""
    return df.select(*REQUIRED_COLUMNS[entity])


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after proving the side holds at most ``max_rows`` rows.

    The proof is a bounded count (``limit(max_rows + 1)``), so it never scans more than needed
    to decide; a side above the bound is left to the shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def presence_rule(df: DataFrame, flag: str = "is_present") -> tuple[Column, Column]:
    """(present, absent) predicates for the flag, following its type as typed from the file.

    Numeric: 0 is absent, anything else (missing included) present. Boolean: false is absent,
    missing is present. Text (any other content): every row is present, 'no' and '0'
    included - the lenient rule taken over unchanged; use strict mode to reject such input.
    """
    kind = dict(df.dtypes).get(flag)
    c = F.col(flag)
    if kind == "boolean":
        return F.coalesce(c, F.lit(True)), F.coalesce(~c, F.lit(False))
    if kind == "string":
        return F.lit(True), F.lit(False)
    return is_present(flag), F.coalesce(c == 0, F.lit(False))


def coerce_flag(attendance: DataFrame, flag: str = "is_present",
                cluster_by: Iterable[str] | None = None, by_range: bool = False) -> DataFrame:
    """ODS attendance: distinct rows, then the flag as a boolean by :func:`presence_rule`.

    Deduplication comes first, so rows differing only in 1 and 2 both survive and become equal.
    ``cluster_by`` and ``by_range`` are those of :func:`distinct_rows`.
    """
    distinct = distinct_rows(attendance, cluster_by, by_range)
    present, _ = presence_rule(distinct, flag)
    return distinct.withColumn(flag, present)


def fill_and_cast_keys(attendance: DataFrame, labels: tuple[str, ...] = ("week_id", "semester_id")
                       ) -> DataFrame:
    """Distinct attendance rows with missing labels turned into 0 (indistinguishable from a real
    label 0 afterwards)."""
    df = distinct_rows(attendance)
    for label in labels:
        df = df.withColumn(label, filled_label(label))
    return df


def drop_null_group_keys(courses: DataFrame, name: str = "course_name") -> DataFrame:
    """Distinct course rows that carry a name; empty or blank names are kept."""
    return distinct_rows(courses).where(F.col(name).isNotNull())


def join_enrollments(attendance: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Distinct attendance joined to distinct enrollments on the exact enrollment id.

    Unmatched attendance rows vanish and an id on several enrollment rows multiplies rows.
    Only the enrollments are held in memory, so a hot enrollment's rows pass through unsorted;
    adaptive execution also splits them across tasks.
    """
    att = contract_columns(distinct_rows(attendance), "attendance")
    enr = contract_columns(distinct_rows(enrollments), "enrollments")
    return att.join(enr.hint("shuffle_hash"), "enrollment_id").select(
        *REQUIRED_COLUMNS["attendance"], "student_id", "course_id")


def join_courses(joined: DataFrame, courses: DataFrame) -> DataFrame:
    """Rows of :func:`join_enrollments` joined to distinct courses on the exact course id."""
    crs = broadcast_if_small(contract_columns(distinct_rows(courses), "courses"))
    return joined.join(crs, "course_id").select(
        *REQUIRED_COLUMNS["attendance"], "student_id", "course_id", "course_name")
