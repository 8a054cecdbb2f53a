"""Structured Streaming jobs on small hand-built inputs: exact deduplication across triggers and
restarts, the live report against the batch report, and file pick-up with saved progress."""

from __future__ import annotations

import re
import tempfile
from datetime import datetime

from rollcall.operators.report import weekly_attendance_report
from rollcall.sources.tables import TableStore
from rollcall.streaming import corrections, drain

from test_report_semantics import ATT


def drop_files(spark, rows, folder, schema):
    """Append each group of rows as its own file (one file per future trigger)."""
    for group in rows:
        spark.createDataFrame(group, schema).coalesce(1).write.mode("append").parquet(folder)


LISTING = "path string, modified_at timestamp, size_bytes bigint"


def day(d):
    return datetime(2025, 1, d)


def test_corrections_count_by_file_time_in_any_reading_order(spark):
    # Made-up records: f2 is the later file, and a third file is not in the listing.
    root = tempfile.mkdtemp(prefix="run-")
    files = spark.createDataFrame([("f1", datetime(2024, 1, 1)), ("f2", datetime(2024, 1, 2))], "path string, modified_at timestamp")
    course_map = spark.createDataFrame([("E", "Art"), ("F", "Law")], "enrollment_id string, course_name string")
    stored = spark.createDataFrame([("a", "E", 1, 1, 1), ("a", "E", 1, 1, 1), ("b", "E", 1, 1, 0), ("c", "F", 1, 1, 1)], ATT)
    arriving = "path string, " + ATT
    state = corrections.AttendanceCorrections(TableStore(spark, f"{root}/tables"), files, course_map, f"{root}/ledger")

    def report():
        return {(r.semester_id, r.week_id, r.course_name): r.attendance_pct for r in state.report().collect()}

    def run(*groups):
        drop_files(spark, groups, f"{root}/in", arriving)
        stream = spark.readStream.schema(arriving).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        drain(state.start(stream, f"{root}/ckpt"))

    state.begin(stored)
    assert report() == {(1, 1, "Art"): 50.0, (1, 1, "Law"): 100.0}
    # Record c moves to another course; the older file's word on it comes too late.
    run([("f2", "c", "E", 1, 1, 0)], [("f1", "c", "F", 1, 1, 1), ("f1", "b", "E", 1, 1, 1)])
    assert report() == {(1, 1, "Art"): 66.67}
    state.merge()
    state.begin(stored)  # a restart keeps what is stored
    # A file's rows may come in several triggers, repeated, and differ only in the flag.
    run([("f2", "c", "E", 1, 1, 0), ("f2", "c", "E", 1, 1, 2), ("f3", "a", "E", 1, 1, 0)], [("f3", "z", "E", 1, 1, 0)])
    assert report() == {(1, 1, "Art"): 75.0}
    before = report()
    last = spark.createDataFrame([("f3", "z", "E", 1, 1, 0)], arriving)
    state.take_in(last, 3)  # a failed trigger is repeated
    assert report() == before
    merged = sorted((r.attendance_id, r.enrollment_id, r.is_present) for r in state.merge().collect())
    assert merged == [("a", "E", True), ("b", "E", True), ("c", "E", False), ("c", "E", True)]
    assert sorted(r.filename for r in spark.read.parquet(f"{root}/ledger").collect()) == ["f1", "f2"]


def test_stored_records_are_laid_out_once(spark, monkeypatch):
    # Made-up records. A second layout would work out all steps before it twice.
    root, plans, replace = tempfile.mkdtemp(prefix="run-"), {}, TableStore.replace

    def seen(store, df, name, *rest):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        replace(store, df, name, *rest)

    monkeypatch.setattr(TableStore, "replace", seen)
    files = spark.createDataFrame([("f1", datetime(2024, 1, 1))], "path string, modified_at timestamp")
    course_map = spark.createDataFrame([("E", "Art")], "enrollment_id string, course_name string")
    state = corrections.AttendanceCorrections(TableStore(spark, f"{root}/tables"), files, course_map, f"{root}/ledger")
    state.begin(spark.createDataFrame([("a", "E", 1, 1, 1), ("b", "E", 1, 1, 0)], ATT))
    state.take_in(spark.createDataFrame([("f1", "b", "E", 1, 1, 1)], "path string, " + ATT), 0)
    assert sorted((r.attendance_id, r.is_present) for r in state.merge().collect()) == [("a", True), ("b", True)]
    for name in ("merged_0", "merged_1"):
        assert re.findall(r"Exchange (\w+)\(", plans[name]) == ["rangepartitioning"]
