"""Replay nightly runs over a landing folder, to see which load and which files are lost.

A run reads only the newest file of each entity and is skipped if any of those was loaded before,
so files between two loads may never be read. Spark reduces the listing to one row for each night;
only those rows, which the calendar bounds, are walked through in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.entities import ENTITIES

_DAY, _HOUR = 86_400_000_000, 3_600_000_000


def replay_nights(discovered: DataFrame, hour: int = 2, entities: Sequence[str] = ENTITIES) -> DataFrame:
    """One row for each nightly run at ``hour`` UTC, from an empty ledger on.

    A run sees the files written before it starts. It has ``failed`` if an entity has no file or a
    chosen file is empty, and was ``skipped`` if a chosen file was loaded before. Lost files are
    seen, not loaded, and no longer the newest of their entity.
    """
    night = F.floor((F.unix_micros("modified_at") - hour * _HOUR) / F.lit(_DAY)) + 1
    file = F.struct("modified_at", "path", "size_bytes")
    arrivals = {r.night: r for r in discovered.groupBy(night.alias("night")).agg(
        F.count("*").alias("files"), *(F.max(F.when(F.col("entity") == e, file)).alias(e) for e in entities)).collect()}
    newest, loaded, seen, in_ledger, runs = {}, {}, 0, 0, []
    for number in range(min(arrivals, default=0), max(arrivals, default=-1) + 1):
        if number in arrivals:
            seen += arrivals[number].files
            for e in entities:
                # A later night's files are newer than all before.
                newest[e] = arrivals[number][e] or newest.get(e)
        paths = {e: f.path for e, f in newest.items() if f}
        if len(paths) < len(entities):
            outcome = "failed"
        elif any(loaded.get(e) == path for e, path in paths.items()):
            outcome = "skipped"
        elif any(f.size_bytes == 0 for f in newest.values()):
            outcome = "failed"
        else:
            outcome, loaded, in_ledger = "loaded", paths, in_ledger + len(paths)
        waiting = sum(loaded.get(e) != path for e, path in paths.items())
        runs.append((number * _DAY + hour * _HOUR, outcome, seen, in_ledger, seen - in_ledger - waiting))
    return discovered.sparkSession.createDataFrame(
        runs, "run_at bigint, outcome string, seen_files bigint, loaded_files bigint, lost_files bigint") \
        .withColumn("run_at", F.timestamp_micros("run_at"))
