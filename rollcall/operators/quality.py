"""Snapshot contracts and data-quality profiles.

The contract checks (non-empty, required columns, non-null key) run before anything is
stored; they need one aggregate per entity, and only their handful of result rows reach the
driver. The profiles expose what the report silently drops or pools: orphans, repeated keys,
conflicting names, null and blank values, exact repeats.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.entities import ENTITIES, KEY_COLUMNS, REQUIRED_COLUMNS, declared_columns
from rollcall.functions import blank, name_key
from rollcall.operators.core import broadcast_if_small, contract_columns, distinct_rows


class ContractViolation(ValueError):
    """A snapshot failed a contract check; nothing may be stored."""


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _entity_counts(entity: str, df: DataFrame) -> DataFrame:
    key = KEY_COLUMNS[entity]
    nulls = F.count_if(F.col(key).isNull()) if key in df.columns else F.lit(None).cast("long")
    return df.agg(F.count(F.lit(1)).alias("rows"), nulls.alias("null_keys")).select(
        F.lit(entity).alias("entity"), "rows", "null_keys")


def missing_required(entity: str, df: DataFrame) -> list[str]:
    """Required columns the frame lacks; names compare case-sensitively."""
    present = set(df.columns)
    return [c for c in REQUIRED_COLUMNS[entity] if c not in present]


def check_not_empty(frames: Mapping[str, DataFrame]) -> DataFrame:
    parts = [_entity_counts(e, frames[e]).select("entity", "rows", (F.col("rows") > 0).alias("passed"))
             for e in ENTITIES if e in frames]
    return _union_all(parts)


def check_required_columns(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    rows = [(e, c, c in set(frames[e].columns)) for e in ENTITIES if e in frames
            for c in REQUIRED_COLUMNS[e]]
    return spark.createDataFrame(rows, "entity string, column_name string, present boolean")


def check_key_not_null(frames: Mapping[str, DataFrame]) -> DataFrame:
    parts = [_entity_counts(e, frames[e]).select(
        "entity", F.lit(KEY_COLUMNS[e]).alias("key_column"), "null_keys",
        (F.col("null_keys") == 0).alias("passed")) for e in ENTITIES if e in frames]
    return _union_all(parts)


def validate_contracts(frames: Mapping[str, DataFrame],
                       known_counts: Mapping[str, tuple[int, int | None]] | None = None) -> DataFrame:
    """(entity, check_no, check, violations) for every entity and check, in check order.

    ``known_counts`` maps an entity to (rows, null keys) already counted while reading it, so
    that entity is not scanned again.
    """
    parts = []
    for e in ENTITIES:
        if e not in frames:
            continue
        missing = len(missing_required(e, frames[e]))
        if known_counts and e in known_counts:
            rows, nulls = known_counts[e]
            counts = frames[e].sparkSession.createDataFrame(
                [(e, rows, nulls)], "entity string, rows bigint, null_keys bigint")
        else:
            counts = _entity_counts(e, frames[e])
        checks = F.array(
            F.struct(F.lit(1).alias("check_no"), F.lit("not_empty").alias("check"),
                     F.when(F.col("rows") == 0, 1).otherwise(0).cast("long").alias("violations")),
            F.struct(F.lit(2).alias("check_no"), F.lit("required_columns").alias("check"),
                     F.lit(missing).cast("long").alias("violations")),
            F.struct(F.lit(3).alias("check_no"), F.lit("key_not_null").alias("check"),
                     F.col("null_keys").cast("long").alias("violations")))
        parts.append(counts.select("entity", F.inline(checks)))
    return _union_all(parts)


def first_violation(checks: DataFrame) -> tuple[str, str, int] | None:
    """The first failing (entity, check, violations) in entity then check order, if any."""
    order = {e: i for i, e in enumerate(ENTITIES)}
    rows = sorted(checks.collect(), key=lambda r: (order[r["entity"]], r["check_no"]))
    for r in rows:
        if r["violations"] is not None and r["violations"] > 0:
            return r["entity"], r["check"], int(r["violations"])
    return None


def assert_contracts(frames: Mapping[str, DataFrame],
                     known_counts: Mapping[str, tuple[int, int | None]] | None = None) -> DataFrame:
    """Run :func:`validate_contracts` and raise on the first failure; return the check table."""
    checks = validate_contracts(frames, known_counts)
    failure = first_violation(checks)
    if failure:
        entity, check, n = failure
        detail = ""
        if check == "required_columns":
            detail = f": missing {missing_required(entity, frames[entity])}"
        raise ContractViolation(f"{entity}: {check} failed with {n} violation(s){detail}")
    return checks


def schema_drift_check(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Missing, extra and reordered columns of each snapshot against the declared raw table."""
    rows = []
    for e in ENTITIES:
        if e not in frames:
            continue
        declared, actual = declared_columns(e), list(frames[e].columns)
        shared_declared = [c for c in declared if c in actual]
        shared_actual = [c for c in actual if c in declared]
        rows.append((e, sorted(c for c in declared if c not in actual),
                     sorted(c for c in actual if c not in declared), shared_declared != shared_actual))
    return spark.createDataFrame(
        rows, "entity string, missing_columns array<string>, extra_columns array<string>, "
              "order_differs boolean")


def students_never_enrolled(students: DataFrame, enrollments: DataFrame) -> DataFrame:
    enrolled = enrollments.select("student_id").where(F.col("student_id").isNotNull()).distinct()
    counts = students.groupBy("student_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(enrolled, "student_id", "left_anti")


def course_enrollment_counts(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    names = courses.groupBy("course_id").agg(F.countDistinct("course_name").alias("names"))
    per_course = enrollments.where(F.col("course_id").isNotNull()).groupBy("course_id").agg(
        F.countDistinct("enrollment_id").alias("enrollments"),
        F.countDistinct("student_id").alias("students"))
    return names.join(per_course, "course_id", "left").select(
        "course_id", "names", F.coalesce("enrollments", F.lit(0)).alias("enrollments"),
        F.coalesce("students", F.lit(0)).alias("students"))


def orphan_attendance(attendance: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Distinct attendance rows whose enrollment id matches no enrollment (null included).

    Orphans are few, so only they are made distinct. The known ids may repeat: made distinct, they
    would keep Spark from splitting the rows of a hot enrollment among tasks.
    """
    known = enrollments.select("enrollment_id")
    orphans = attendance.join(known, "enrollment_id", "left_anti")
    return contract_columns(distinct_rows(orphans), "attendance")


def orphan_enrollment_refs(enrollments: DataFrame, students: DataFrame,
                           courses: DataFrame) -> DataFrame:
    enr = contract_columns(distinct_rows(enrollments), "enrollments")
    known_students = students.select("student_id").distinct().withColumn("_s", F.lit(True))
    known_courses = broadcast_if_small(
        courses.select("course_id").distinct().withColumn("_c", F.lit(True)))
    flagged = enr.join(known_students, "student_id", "left").join(known_courses, "course_id", "left")

    def problem(column: str, flag: str):
        return (F.when(F.col(column).isNull(), "null")
                .when(F.col(flag).isNull(), "unknown"))

    out = flagged.select(*REQUIRED_COLUMNS["enrollments"],
                         problem("student_id", "_s").alias("student_problem"),
                         problem("course_id", "_c").alias("course_problem"))
    return out.where(F.col("student_problem").isNotNull() | F.col("course_problem").isNotNull())


def enrollments_without_attendance(enrollments: DataFrame, attendance: DataFrame) -> DataFrame:
    attended = attendance.select("enrollment_id").where(F.col("enrollment_id").isNotNull()).distinct()
    return contract_columns(distinct_rows(enrollments), "enrollments").join(
        attended, "enrollment_id", "left_anti")


def conflicting_key_rows(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Keys carried by two or more distinct rows, with the raw row count behind them."""
    parts = []
    for e in ENTITIES:
        key = KEY_COLUMNS[e]
        versions = frames[e].groupBy(*frames[e].columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = versions.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("raw_rows"))
        parts.append(per_key.where(F.col("versions") >= 2).select(
            F.lit(e).alias("entity"), F.col(key).cast("string").alias("key_value"),
            "versions", "raw_rows"))
    return _union_all(parts)


def course_name_conflicts(courses: DataFrame) -> DataFrame:
    named = contract_columns(distinct_rows(courses), "courses").where(F.col("course_name").isNotNull())
    ids = named.groupBy("course_id").agg(F.array_sort(F.collect_set("course_name")).alias("members"))
    names = named.groupBy("course_name").agg(F.array_sort(F.collect_set("course_id")).alias("members"))
    return ids.where(F.size("members") >= 2).select(
        F.lit("id_with_names").alias("kind"), F.col("course_id").alias("value"), "members"
    ).unionByName(names.where(F.size("members") >= 2).select(
        F.lit("name_with_ids").alias("kind"), F.col("course_name").alias("value"), "members"))


def null_profile(frames: Mapping[str, DataFrame]) -> DataFrame:
    """rows, nulls and blank strings per entity and column, over raw rows with repeats."""
    parts = []
    for e in ENTITIES:
        df = frames[e]
        stats = []
        for field in df.schema.fields:
            c = F.col(field.name)
            blanks = (F.count_if(blank(c)) if isinstance(field.dataType, T.StringType)
                      else F.lit(0).cast("long"))
            stats.append(F.struct(F.lit(field.name).alias("column_name"),
                                  F.count_if(c.isNull()).alias("nulls"), blanks.alias("blank")))
        agg = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*stats).alias("cols"))
        parts.append(agg.select(F.lit(e).alias("entity"), "rows", F.explode("cols").alias("c"))
                     .select("entity", "c.column_name", "rows", "c.nulls", "c.blank"))
    return _union_all(parts)


def duplicate_row_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for e in ENTITIES:
        df, key = frames[e], KEY_COLUMNS[e]
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = versions.groupBy(key).agg(F.sum("_copies").alias("_copies"),
                                            F.count(F.lit(1)).alias("_versions"))
        totals = per_key.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("raw_rows"),
                             F.coalesce(F.sum("_versions"), F.lit(0)).alias("distinct_rows"),
                             F.count(key).alias("distinct_keys"))
        parts.append(totals.select(
            F.lit(e).alias("entity"), "raw_rows", "distinct_rows",
            (F.col("raw_rows") - F.col("distinct_rows")).alias("removed"), "distinct_keys"))
    return _union_all(parts)


def duplicate_student_names(students: DataFrame) -> DataFrame:
    """Normal-form names held by two or more distinct student ids."""
    keyed = (students.select("student_id", "student_name").where(F.col("student_name").isNotNull())
             .distinct().select("student_id", name_key("student_name").alias("name_key"))
             .distinct())
    groups = keyed.groupBy("name_key").agg(F.array_sort(F.collect_set("student_id")).alias("student_ids"))
    return groups.select("name_key", "student_ids", F.size("student_ids").cast("long").alias("ids")) \
        .where(F.col("ids") >= 2)


def strict_flag_check(attendance: DataFrame) -> DataFrame:
    """Raw flag values other than 0 and 1 (null included) with their row counts.

    A column read as boolean holds only true and false, which are as good as 1 and 0.
    """
    flag, kind = F.col("is_present"), dict(attendance.dtypes)["is_present"]
    good = flag.isNotNull() if kind == "boolean" else flag.isin("0", "1") if kind == "string" else flag.isin(0, 1)
    odd = attendance.where(~F.coalesce(good, F.lit(False)))
    return odd.groupBy("is_present").agg(F.count(F.lit(1)).alias("rows"))


def faulty_flag_enrollments(attendance: DataFrame) -> DataFrame:
    """Enrollments whose distinct attendance rows carry presence flags other than 0 and 1.

    Such values come from faulty recording devices; the lenient rule counts them as present.
    Grouping by enrollment shows where they come from. A partial aggregate collapses a hot
    enrollment before the shuffle.
    """
    att = contract_columns(distinct_rows(attendance), "attendance")
    flag = F.col("is_present")
    per = att.groupBy("enrollment_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flag.isNotNull() & ~flag.isin(0, 1)).alias("bad_flags"),
        F.count_if(flag.isNull()).alias("null_flags"))
    return per.where((F.col("bad_flags") > 0) | (F.col("null_flags") > 0)).withColumn(
        "share", (F.col("bad_flags") + F.col("null_flags")) / F.col("rows"))


def assert_strict_flags(attendance: DataFrame) -> None:
    bad = strict_flag_check(attendance).limit(5).collect()
    if bad:
        values = ", ".join(f"{r['is_present']} ({r['rows']} rows)" for r in bad)
        raise ContractViolation(f"attendance: presence flags other than 0 or 1: {values}")


QUARANTINE_REASONS = ("null_week", "null_semester", "null_flag", "bad_flag", "orphan",
                      "conflicting_id")


def quarantine_reasons(attendance: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Distinct attendance rows with the list of reasons each fails (empty when clean).

    Deduplication hash-partitions on attendance_id, so counting the versions of an id is a
    window over the same partitioning with no second shuffle.
    """
    att = contract_columns(distinct_rows(attendance, cluster_by=["attendance_id"]), "attendance")
    att = att.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("attendance_id")))
    # Dealt out anew, the ids are shuffled for the join itself; only then can Spark split the rows
    # of a hot enrollment among tasks.
    known = enrollments.select("enrollment_id").distinct().withColumn("_known", F.lit(True)).hint("rebalance")
    flagged = att.join(known, "enrollment_id", "left")
    reasons = F.array(
        F.when(F.col("week_id").isNull(), F.lit("null_week")),
        F.when(F.col("semester_id").isNull(), F.lit("null_semester")),
        F.when(F.col("is_present").isNull(), F.lit("null_flag")),
        F.when(~F.col("is_present").isin(0, 1), F.lit("bad_flag")),
        F.when(F.col("_known").isNull(), F.lit("orphan")),
        F.when(F.col("_versions") > 1, F.lit("conflicting_id")))
    return flagged.select(*REQUIRED_COLUMNS["attendance"],
                          F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))
