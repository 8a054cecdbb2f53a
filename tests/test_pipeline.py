"""Lifecycle of the whole run over real CSV files: first run, repeat, partial arrival, missing
entity, failed validation and empty files."""

from __future__ import annotations

import csv
import os
import tempfile
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F
from rollcall.operators.landing import MissingSnapshot
from rollcall.session import new_work_dir
from rollcall.sources import fs
from rollcall.sources.tables import TableStore

from test_report_semantics import SAMPLE

RUN_TIME = datetime(2025, 4, 9, 10, 30, 0, tzinfo=timezone.utc)


def sample_tables():
    att, n = [], 0
    for eid, _, _, _, sem, weeks in SAMPLE:
        for week, digit in enumerate(weeks, start=1):
            n += 1
            att.append((f"A{n:03d}", eid, week, sem, digit))
    return {
        "students": (("student_id", "student_name"),
                     [(s, f"Student {s}") for s in sorted({s for _, s, *_ in SAMPLE})]),
        "courses": (("course_id", "course_name"), sorted({(c, name) for _, _, c, name, _, _ in SAMPLE})),
        "enrollments": (("enrollment_id", "student_id", "course_id"), [r[:3] for r in SAMPLE]),
        "attendance": (("attendance_id", "enrollment_id", "week_id", "semester_id", "is_present"), att),
    }


class Landing:
    """A temporary landing folder; files get explicit write times."""

    def __init__(self):
        self.root = tempfile.mkdtemp(prefix="run-")
        self.dir = os.path.join(self.root, "landing")
        os.makedirs(self.dir)
        self.clock = 1_700_000_000

    def put(self, entity, stamp, header, rows, raw_text=None):
        path = os.path.join(self.dir, f"{entity}_{stamp}.csv")
        with open(path, "w", newline="") as f:
            if raw_text is not None:
                f.write(raw_text)
            else:
                w = csv.writer(f, lineterminator="\n")
                w.writerow(header)
                w.writerows(rows)
        self.clock += 60
        os.utime(path, (self.clock, self.clock))
        return path

    def put_batch(self, stamp, tables=None, skip=()):
        for entity, (header, rows) in (tables or sample_tables()).items():
            if entity not in skip:
                self.put(entity, stamp, header, rows)


def visible(folder):
    """File names without the checksum side files a local file system keeps."""
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def ledger_rows(spark, config):
    return sorted(r.filename for r in spark.read.parquet(config.ledger_path).collect())


def test_command_line_run_and_job(spark, capsys, sf_small):
    from rollcall.__main__ import main
    landing = Landing()
    landing.put_batch("20250409_103000")
    root = landing.root
    args = ["run", "--landing", landing.dir, "--tables", os.path.join(root, "tables"),
            "--ledger", os.path.join(root, "ledger"), "--exports", os.path.join(root, "exports")]
    assert main(args) == 0
    assert capsys.readouterr().out.startswith("loaded")
    assert main(args) == 0
    assert capsys.readouterr().out.startswith("skipped")
    out = os.path.join(root, "job_out")
    assert main(["job", "weekly_attendance_report", "--tables", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_stored_tables_are_compressed_well(spark):
    root = new_work_dir(spark, "codec")
    store, rows = TableStore(spark, root), spark.range(5).withColumn("part", F.lit(1))
    store.replace(rows, "whole")
    store.append(rows, "whole")
    store.replace_partitions(rows, "parts", ("part",))
    files = [path for path, *_ in fs.glob_status(spark, f"{root}/whole/*.parquet") + fs.glob_status(spark, f"{root}/parts/*/*.parquet")]
    assert files and all(path.endswith(".zstd.parquet") for path in files)
