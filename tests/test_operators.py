"""Operators without a SQL statement of their result: checked against brute force, exact
round trips or stated bounds, on small inputs built here."""

from __future__ import annotations

import contextlib
import io
import math
import re
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rollcall.entities import read_table
from rollcall.operators import core, landing, quality, report, sampling
from rollcall.operators.ordering import with_position
from rollcall.plans import report_jobs

ATT = "attendance_id string, enrollment_id string, week_id bigint, semester_id bigint, is_present bigint"


def test_duplicate_student_names_ignore_case_spacing_and_accent_form(spark):
    # Made-up names: one composed and one decomposed accent, case and blank variants.
    composed = unicodedata.normalize("NFC", "José Lima")
    decomposed = unicodedata.normalize("NFD", composed)
    rows = [("S1", composed), ("S2", decomposed), ("S3", "  JOSÉ   lima "), ("S4", "Ana Ruiz"),
            ("S5", None), ("S4", "ana ruiz"), ("S6", "Ana  Ruiz")]
    df = spark.createDataFrame(rows, "student_id string, student_name string")
    got = {r.name_key: (r.student_ids, r.ids) for r in quality.duplicate_student_names(df).collect()}
    assert got == {"josé lima": (["S1", "S2", "S3"], 3), "ana ruiz": (["S4", "S6"], 2)}


def test_schema_drift_sees_reordered_and_extra_columns(spark):
    frames = {
        "students": spark.createDataFrame([], "student_id string, student_name string"),
        "courses": spark.createDataFrame([], "course_id string, course_name string, extra string"),
        "enrollments": spark.createDataFrame([], "enrollment_id string, course_id string"),
        "attendance": spark.createDataFrame([], ATT),
    }
    rows = {r.entity: r for r in quality.schema_drift_check(spark, frames).collect()}
    assert rows["students"].order_differs is False and rows["students"].missing_columns == []
    assert rows["courses"].extra_columns == ["extra"]
    assert rows["enrollments"].missing_columns == ["student_id"]
    assert rows["attendance"].order_differs is True


def test_required_columns_are_case_sensitive(spark):
    frames = {"attendance": spark.createDataFrame(
        [], "attendance_id string, enrollment_id string, Week_id bigint, semester_id bigint, is_present bigint")}
    rows = {r.column_name: r.present for r in quality.check_required_columns(spark, frames).collect()}
    assert rows["week_id"] is False and rows["attendance_id"] is True


def test_with_position_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 200_000, numPartitions=9).select((F.col("id") * 7919 % 200_000).alias("k"), F.uuid().alias("other"))
        wrong = with_position(df, ["k"]).where("position <> k + 1").count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert wrong == 0


def test_unreadable_label_fails_and_missing_is_zero(spark):
    from rollcall.functions import filled_label
    labels = spark.createDataFrame([("3",), (None,), ("2.0",)], "week string")
    assert [r[0] for r in labels.select(filled_label("week")).collect()] == [3, 0, 2]
    with pytest.raises(Exception, match="not a week or semester number: W3"):
        spark.createDataFrame([("W3",)], "week string").select(filled_label("week")).collect()


def test_strict_flags_follow_the_column_type(spark):
    from rollcall.operators.quality import ContractViolation, assert_strict_flags
    assert_strict_flags(spark.createDataFrame([(True,), (False,)], "is_present boolean"))
    assert_strict_flags(spark.createDataFrame([(1,), (0,)], "is_present long"))
    with pytest.raises(ContractViolation, match="yes"):
        assert_strict_flags(spark.createDataFrame([("yes",)], "is_present string"))


def test_with_position_numbers_a_global_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    rows = with_position(df, ["k"]).collect()
    assert sorted((r.position, r.k) for r in rows) == [(i + 1, i) for i in range(5000)]


def test_stratified_sample_bounds_and_determinism(spark, sf_mid):
    first = report_jobs.stratified_attendance_sample(spark, sf_mid, fraction=0.01, seed=7)
    second = report_jobs.stratified_attendance_sample(spark, sf_mid, fraction=0.01, seed=7)
    a = sorted(map(tuple, first.collect()))
    assert a == sorted(map(tuple, second.collect()))
    assert len(a) == len(set(a))
    from rollcall.operators import core
    att, enr, crs = (read_table(spark, sf_mid, n) for n in ("attendance", "enrollments", "courses"))
    base = core.distinct_rows(core.join_courses(core.join_enrollments(att, enr), crs)).where(
        F.col("course_name").isNotNull())
    sizes = {r.course_name: r["count"] for r in base.groupBy("course_name").count().collect()}
    got = {r.course_name: r["count"] for r in first.groupBy("course_name").count().collect()}
    for name, n in sizes.items():
        k = got.get(name, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * 0.99 * n) + 1, (name, n, k)
    assert first.subtract(base).count() == 0


def test_stratified_sample_of_a_hot_stratum_is_exact(spark):
    df = spark.range(0, 200_000).select(F.when(F.col("id") < 150_000, "hot").otherwise("cold").alias("s"),
                                        "id")
    got = {r.s: r["count"] for r in sampling.stratified_sample(df, "s", 0.01, 3).groupBy("s").count().collect()}
    assert got == {"hot": 1500, "cold": 500}


def test_approx_distinct_is_close_and_exact_for_small_groups(spark, sf_mid):
    exact = {(r.semester_id, r.course_name): r.students
             for r in report_jobs.distinct_students_per_course(spark, sf_mid).collect()}
    approx = {(r.semester_id, r.course_name): r.approx_students
              for r in report_jobs.approx_distinct_students_per_course(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n, (key, n, approx[key])
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_approx_quantiles_hit_ranks_near_the_exact_ones(spark, sf_mid):
    att, enr, crs = (read_table(spark, sf_mid, n) for n in ("attendance", "enrollments", "courses"))
    rates = {}
    for r in report.enrollment_rates_by_course(att, enr, crs).collect():
        rates.setdefault(r.course_name, []).append(r.rate)
    for r in report.approx_rate_quantiles(att, enr, crs).collect():
        values = sorted(rates[r.course_name])
        n = len(values)
        assert r.enrollments == n
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.course_name, got)
            target = q * n
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n) + 1


def test_stratified_sample_stays_exact_when_the_cutoff_is_too_low(spark):
    df = spark.range(0, 20_000).select((F.col("id") % 3).alias("s"), "id")
    usual = sampling.stratified_sample(df, "s", 0.05, 3)
    tight = sampling.stratified_sample(df, "s", 0.05, 3, margin=-0.2)
    assert sorted(map(tuple, tight.collect())) == sorted(map(tuple, usual.collect()))


def test_batch_decision_rules(spark):
    listing = spark.createDataFrame(
        [("/landing/students_20250101_000000.csv", datetime(2025, 1, 1), 10),
         ("/landing/courses_20250101_000000.csv", datetime(2025, 1, 1), 10),
         ("/landing/enrollments_20250101_000000.csv", datetime(2025, 1, 1), 10),
         ("/landing/attendance_20250101_000000.csv", datetime(2025, 1, 1), 0),
         ("/landing/archive/attendance_20250201_000000.csv", datetime(2025, 2, 1), 10),
         ("/landing/Attendance_20250201_000000.csv", datetime(2025, 2, 1), 10),
         ("/landing/attendance_20250201_000000.csv.tmp", datetime(2025, 2, 1), 10)],
        "path string, modified_at timestamp, size_bytes bigint")
    ledger = spark.createDataFrame([("file:/landing/courses_20250101_000000.csv",)], "filename string")
    found = landing.discover_files(listing)
    assert found.count() == 4
    decision = landing.decide_batch(landing.entity_batch_status(spark, found, ledger))
    assert decision.decision == "run" and decision.empty == ("attendance",)
    seen = spark.createDataFrame([("/landing/enrollments_20250101_000000.csv",)], "filename string")
    assert landing.decide_batch(landing.entity_batch_status(spark, found, seen)).decision == "skip"
    assert landing.decide_batch(landing.entity_batch_status(spark, found, seen), "all").decision == "run"


def test_impossible_stamps_are_ignored(spark):
    listing = spark.createDataFrame(
        [("/landing/students_20250101_250000.csv", datetime(2025, 1, 1), 10),
         ("/landing/students_20250230_100000.csv", datetime(2025, 1, 1), 10),
         ("/landing/students_20250101_100000.csv", datetime(2025, 1, 1, 10, 30), 10),
         ("/landing/students_20250101_100000_rerun.csv", datetime(2025, 1, 9), 10)],
        "path string, modified_at timestamp, size_bytes bigint")
    rows = landing.latest_file_by_name_stamp(landing.discover_files(listing)).collect()
    assert [(r.path, r.stamp) for r in rows] == [
        ("/landing/students_20250101_100000.csv", datetime(2025, 1, 1, 10, 0))]


def explained(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_plan_stays_in_the_jvm_and_has_no_cartesian_product(spark, sf_small):
    df = report_jobs.weekly_attendance_report(spark, sf_small)
    df.collect()
    plan = explained(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert "codegen id" in plan
    # Null names and null join keys are filtered in the scans, before any shuffle.
    assert "IsNotNull(course_name)" in plan and "IsNotNull(enrollment_id)" in plan


def test_declared_tables_are_created_once_and_replaced_with_new_schema(spark, tmp_path):
    from rollcall.entities import DECLARED_RAW_DDL, declared_columns
    from rollcall.sources.tables import TableStore
    store = TableStore(spark, str(tmp_path / "tables"))
    assert store.declare("raw_attendance", DECLARED_RAW_DDL["attendance"]) is True
    assert store.read("raw_attendance").columns == declared_columns("attendance")
    assert store.read("raw_attendance").count() == 0
    assert store.declare("raw_attendance", DECLARED_RAW_DDL["attendance"]) is False
    rows = spark.createDataFrame([("A1", "E1", 1, 1, 1), ("A1", "E1", 1, 1, 1)], ATT)
    store.replace(rows, "raw_attendance")
    back = store.read("raw_attendance")
    assert back.columns == ["attendance_id", "enrollment_id", "week_id", "semester_id", "is_present"]
    assert dict(back.dtypes)["is_present"] == "bigint" and back.count() == 2


def test_scale_conf_sizes_partitions_from_input():
    from rollcall.session import scale_conf
    conf = scale_conf(100 * 10**12)
    assert int(conf["spark.sql.shuffle.partitions"]) > 300_000
    assert scale_conf(10**6)["spark.sql.shuffle.partitions"] == "200"


def test_hot_enrollment_partition_is_split_in_the_report_join(spark, sf_mid):
    """With skew thresholds scaled down to the test data, the report's enrollment join is
    planned as a skew join: the hot enrollment's partition is read in several pieces."""
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.shuffle.partitions": "32",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = report_jobs.weekly_attendance_report(spark, sf_mid)
        df.collect()
        plan = explained(df)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan


@pytest.mark.parametrize("check", [quality.orphan_attendance, quality.quarantine_reasons])
def test_rows_of_a_hot_enrollment_are_split_when_its_id_is_looked_up(spark, check):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "16",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        attendance = spark.range(0, 40_000, 1, 8).selectExpr(
            "concat('A', id) attendance_id", "concat('E', if(id % 2 = 0, 0, id % 900)) enrollment_id",
            "id % 16 week_id", "1L semester_id", "id % 2 is_present")
        enrollments = spark.range(0, 800, 1, 2).selectExpr(
            "concat('E', id) enrollment_id", "concat('S', id) student_id", "'C1' course_id")
        df = check(attendance, enrollments)
        rows = df.collect()
        plan = explained(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
    orphans = [r for r in rows if "reasons" not in r or "orphan" in r["reasons"]]
    assert len(orphans) == sum(i % 2 == 1 and i % 900 >= 800 for i in range(40_000))


def test_students_are_counted_from_one_cell_for_each_enrollment_and_semester(spark):
    attendance = spark.createDataFrame([(f"A{i}", "E1", i, 1, i % 2) for i in range(6)] + [("A9", "E2", 1, 1, 0)],
                                       "attendance_id string, enrollment_id string, week_id long, semester_id long, is_present long")
    enrollments = spark.createDataFrame([("E1", "S1", "C1"), ("E1", "S1", "C1"), ("E2", "S2", "C1")],
                                        "enrollment_id string, student_id string, course_id string")
    courses = spark.createDataFrame([("C1", "Art")], "course_id string, course_name string")
    df = report.distinct_students_per_course(attendance, enrollments, courses)
    assert [tuple(r) for r in df.collect()] == [(1, "Art", 2, 1)]
    assert re.search(r"hashpartitioning\(enrollment_id#\d+, ", explained(df))


def _one_class(spark):
    """Made-up rows: one enrollment with a repeated row, missing labels, and one of another student."""
    attendance = spark.createDataFrame(
        [("A1", "E1", 1, 1, 1), ("A1", "E1", 1, 1, 1), ("A2", "E1", None, 1, 0), ("A3", "E1", 0, 1, 1), ("A4", "E2", 1, 1, None)], ATT)
    enrollments = spark.createDataFrame([("E1", "S1", "C1"), ("E2", "S2", "C1")],
                                        "enrollment_id string, student_id string, course_id string")
    return attendance, enrollments, spark.createDataFrame([("C1", "Art")], "course_id string, course_name string")


def test_rows_of_an_enrollment_are_joined_to_their_course_unsorted(spark):
    attendance, enrollments, courses = _one_class(spark)
    df = core.join_courses(core.join_enrollments(attendance, enrollments), courses)
    assert df.count() == 4
    assert "ShuffledHashJoin" in explained(df) and "SortMergeJoin" not in explained(df)


@pytest.mark.parametrize("mart, expected", [
    (report.course_semester_attendance, [(1, "Art", 4, 3, 75.0)]),
    (report.student_course_load, [("S1", 1, 1, 1), ("S2", 1, 1, 1)])])
def test_term_marts_join_rows_unsorted(spark, mart, expected):
    df = mart(*_one_class(spark))
    assert sorted(tuple(r) for r in df.collect()) == expected
    assert "ShuffledHashJoin" in explained(df) and "SortMergeJoin" not in explained(df)


def test_weeks_of_a_student_stay_together_when_counted(spark):
    by = ("semester_id", "course_name", "week_id", "student_id")
    df = report.report_input_counts(*_one_class(spark), by, report.LABELS, ("student_id",),
                                    cluster_by=("semester_id", "course_name", "student_id"))
    assert sorted(tuple(r) for r in df.collect()) == [
        (1, "Art", 0, "S1", 1, 1, 2), (1, "Art", 1, "S1", 1, 0, 1), (1, "Art", 1, "S2", 1, 0, 1)]
    assert re.search(r"hashpartitioning\(semester_id#\d+L?, course_name#\d+, student_id#\d+,", explained(df))
    assert not re.search(r"hashpartitioning\(semester_id#\d+L?, course_name#\d+, week_id", explained(df))


def test_report_changes_pairs_rows_by_key(spark):
    schema = "semester_id long, week_id long, course_name string, attendance_pct double"
    old = spark.createDataFrame([(1, 1, "Art", 50.0), (1, 2, "Art", 75.0), (1, 1, "Math", 10.0)], schema)
    new = spark.createDataFrame([(1, 1, "Art", 50.0), (1, 2, "Art", 80.0), (1, 3, "Art", 90.0)], schema)
    got = sorted(tuple(r) for r in report.report_changes(old, new).collect())
    assert got == [(1, 1, "Math", "removed", 10.0, None, None), (1, 2, "Art", "changed", 75.0, 80.0, 5.0),
                   (1, 3, "Art", "added", None, 90.0, None)]
