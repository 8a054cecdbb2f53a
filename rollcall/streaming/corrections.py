"""Stored attendance and its weekly report, kept right while files bring new and corrected records.

A record counts as the last file that names it has it, by the file's time and then its path, in
whatever order and in however many triggers the rows are read. Each trigger looks up only the
records that it names, and stores what it changes in each report group. The report is the sum of
these changes, so it is never worked out again from all attendance.

A trigger writes only tables of its own number, or ones that follow from those. If it fails it is
repeated with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.entities import REPORT_KEYS, REQUIRED_COLUMNS
from rollcall.functions import rounded_percentage
from rollcall.operators.core import broadcast_if_small, coerce_flag
from rollcall.operators.landing import record_files
from rollcall.operators.report import report_input_rows
from rollcall.sources.fs import glob_status
from rollcall.sources.tables import TableStore

KEY = "attendance_id"
COLUMNS = REQUIRED_COLUMNS["attendance"]
REPORT_TABLE = "weekly_report"


class AttendanceCorrections:
    """The stored state of one stream; ``store`` and the stream's checkpoint belong together.

    Tables: ``merged_<n>`` holds all records as they stood before trigger ``n``, sorted by id;
    ``arrived`` the rows of each trigger since, ``report_changes`` their effect on the report,
    and ``weekly_report`` the report itself.

    ``files`` gives the ``path`` and ``modified_at`` of the files that count, and ``course_map`` the
    ``course_name`` of each ``enrollment_id``. Rows of other files are passed over.
    """

    def __init__(self, store: TableStore, files: DataFrame, course_map: DataFrame, ledger_path: str):
        self.store, self.files, self.course_map, self.ledger_path = store, files, course_map, ledger_path

    def begin(self, attendance: DataFrame) -> None:
        """Store the attendance from before any file, unless an earlier run did."""
        if self.store.exists("report_changes/trigger=-1/_SUCCESS"):
            return
        rows = self._distinct(attendance.repartitionByRange(KEY)).select(
            *COLUMNS, F.lit(None).cast("timestamp").alias("modified_at"), F.lit(None).cast("string").alias("path"))
        self._store_merged(rows, 0)
        first = self._records(0).withColumn("change", F.lit(1))
        self.store.replace(self._effect(first), "report_changes/trigger=-1")
        self._publish()

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        """Take in all rows (``path`` and attendance columns) that are waiting, then stop."""
        return stream.writeStream.foreachBatch(self.take_in).option("checkpointLocation", checkpoint) \
            .trigger(availableNow=True).start()

    def take_in(self, rows: DataFrame, trigger: int) -> None:
        """Store the rows of one trigger and bring the report up to date."""
        arrived = rows.select("path", *COLUMNS).distinct().join(broadcast_if_small(self.files), "path")
        self.store.replace(arrived.select(*COLUMNS, "modified_at", "path"), f"arrived/trigger={trigger}")
        new = self.store.read(f"arrived/trigger={trigger}")
        # Records of recent files have ids close together: the bounds let the scan skip the rest.
        low, high = new.agg(F.min(KEY), F.max(KEY)).first()
        old = self._records(trigger).where(F.col(KEY).between(low, high)).join(new.select(KEY).distinct(), KEY, "left_semi")
        self.store.replace(self._effect(self._changes(old, new)), f"report_changes/trigger={trigger}")
        self._publish()
        record_files(self.store.spark, self.ledger_path, new)

    def merge(self) -> DataFrame:
        """Fold what arrived into the stored table; call it between two runs of the stream.

        Returns the attendance as it stands, with the presence flag as a boolean.
        """
        triggers = [int(path.split("trigger=")[1].split("/")[0])
                    for path, *_ in glob_status(self.store.spark, f"{self.store.path('arrived')}/*/_SUCCESS")]
        upto = max(triggers, default=-1) + 1
        if upto > self._merged():
            self._store_merged(self._last_file(self._records(upto).repartitionByRange(KEY)), upto)
        # Rows that differ only in the raw flag become equal and all stay.
        return coerce_flag(self._records(upto)).select(*COLUMNS)

    def report(self) -> DataFrame:
        return self.store.read(REPORT_TABLE)

    def _merged(self) -> int:
        """Number of the newest merged table whose write was finished."""
        found = glob_status(self.store.spark, f"{self.store.root}/merged_*/_SUCCESS")
        return max(int(path.split("merged_")[-1].split("/")[0]) for path, *_ in found)

    def _store_merged(self, rows: DataFrame, upto: int) -> None:
        """Store rows that lie in ranges of ids. The ranges are made before any other step, because
        finding their bounds works out all that comes before them once more."""
        self.store.replace(rows.sortWithinPartitions(KEY), f"merged_{upto}")

    def _records(self, upto: int) -> DataFrame:
        """All stored rows from before a trigger, those of replaced records included."""
        merged = max(n for n in (0, self._merged()) if n <= upto)
        rows = self.store.read(f"merged_{merged}")
        if upto > merged:
            arrived = self.store.read("arrived").where(F.col("trigger").between(merged, upto - 1))
            rows = rows.unionByName(arrived.drop("trigger"))
        return rows

    @staticmethod
    def _distinct(rows: DataFrame) -> DataFrame:
        """Equal rows once, in order of their ids. That sort serves the steps after it as well, so a
        task needs no hash table of all its rows."""
        equal = Window.partitionBy(KEY, *(F.col(f"`{c}`") for c in rows.columns if c != KEY)).orderBy(KEY)
        return rows.withColumn("_nth", F.row_number().over(equal)).where("_nth = 1").drop("_nth")

    def _last_file(self, rows: DataFrame) -> DataFrame:
        stamp = F.struct("modified_at", "path")
        return self._distinct(rows).withColumn("_last", F.max(stamp).over(Window.partitionBy(KEY))) \
            .where(stamp.eqNullSafe(F.col("_last"))).drop("_last")

    @staticmethod
    def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
        """Rows that begin (``change`` 1) or cease (-1) to count once ``new`` ones join the ``old``."""
        stamp, same_key = F.struct("modified_at", "path"), Window.partitionBy(KEY)
        rows = old.withColumn("_old", F.lit(True)).unionByName(new.withColumn("_old", F.lit(False))) \
            .groupBy(*new.columns).agg(F.bool_or("_old").alias("_old")) \
            .withColumn("_before", F.max(F.when(F.col("_old"), stamp)).over(same_key)) \
            .withColumn("_after", F.max(stamp).over(same_key))
        before = F.col("_old") & stamp.eqNullSafe(F.col("_before"))
        change = stamp.eqNullSafe(F.col("_after")).cast("int") - before.cast("int")
        return rows.withColumn("change", change).where("change != 0")

    def _effect(self, changes: DataFrame) -> DataFrame:
        """What the changed rows add to the counts of each report group."""
        rows = report_input_rows(changes, assume_distinct=True, keep=("change",))
        return rows.join(self.course_map, "enrollment_id").groupBy(*REPORT_KEYS).agg(
            F.sum(F.when(F.col("_present"), F.col("change")).otherwise(0)).alias("present_rows"),
            F.sum("change").alias("total_rows"))

    def _publish(self) -> None:
        counts = self.store.read("report_changes").groupBy(*REPORT_KEYS).agg(
            F.sum("present_rows").alias("present_rows"), F.sum("total_rows").alias("total_rows"))
        self.store.replace(counts.where("total_rows > 0").select(
            *REPORT_KEYS, rounded_percentage("present_rows", "total_rows").alias("attendance_pct")), REPORT_TABLE)
