"""Landing-folder manifest logic and the ledger of processed files.

A *listing* is a DataFrame of (path, modified_at, size_bytes), one row per file found under the
landing folder (see :mod:`rollcall.sources.listing`). The *ledger* is a table with one string
column, ``filename``, naming files already loaded. Only the chosen batch (one path per entity)
is ever collected to the driver, to decide between run, skip and failure.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.entities import ENTITIES
from rollcall.sources import fs

LEDGER_DDL = "filename string"
LEDGER_COLUMN = "filename"


def _quoted(folder: str) -> str:
    return r"\Q" + folder.rstrip("/") + r"\E"


def snapshot_pattern(landing_dir: str = "/landing", entities: Sequence[str] = ENTITIES) -> str:
    """Regex for ``<landing_dir>/<entity>_*.csv`` directly in the folder, case-sensitive."""
    return rf"^{_quoted(landing_dir)}/({'|'.join(entities)})_[^/]*\.csv$"


def stamped_pattern(landing_dir: str = "/landing", entities: Sequence[str] = ENTITIES) -> str:
    """Regex for exactly ``<landing_dir>/<entity>_<yyyyMMdd>_<HHmmss>.csv``."""
    return rf"^{_quoted(landing_dir)}/({'|'.join(entities)})_([0-9]{{8}}_[0-9]{{6}})\.csv$"


def discover_files(listing: DataFrame, landing_dir: str = "/landing",
                   entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Snapshot files of the entities directly in the landing folder.

    Zero-byte files and odd stamps or suffixes before ``.csv`` are kept; subfolders, other
    suffixes (``.csv.tmp``, ``.CSV``) and other prefixes are not.
    """
    pattern = snapshot_pattern(landing_dir, entities)
    return listing.where(F.col("path").rlike(pattern)).select(
        F.regexp_extract("path", pattern, 1).alias("entity"), "path", "modified_at", "size_bytes")


def latest_file_per_entity(discovered: DataFrame) -> DataFrame:
    """Newest file of each entity by write time; ties go to the greatest path."""
    best = F.max_by(F.struct("path", "modified_at", "size_bytes"), F.struct("modified_at", "path"))
    return discovered.groupBy("entity").agg(best.alias("f")).select(
        "entity", "f.path", "f.modified_at", "f.size_bytes")


def stamp_of(path: str | F.Column, landing_dir: str = "/landing",
             entities: Sequence[str] = ENTITIES) -> F.Column:
    """The UTC time written in a snapshot file name, or null for another shape or an
    impossible date or time."""
    text = F.regexp_extract(path, stamped_pattern(landing_dir, entities), 2)
    return F.when(text != "", F.try_to_timestamp(F.concat(text, F.lit("+0000")),
                                                 F.lit("yyyyMMdd_HHmmssZ")))


def stamped_files(discovered: DataFrame, landing_dir: str = "/landing") -> DataFrame:
    return (discovered.withColumn("stamp", stamp_of("path", landing_dir))
            .where(F.col("stamp").isNotNull()))


def latest_file_by_name_stamp(discovered: DataFrame, landing_dir: str = "/landing") -> DataFrame:
    """Newest file of each entity by the stamp in its name; ties by write time, then path."""
    best = F.max_by(F.struct("path", "stamp", "modified_at"), F.struct("stamp", "modified_at", "path"))
    return stamped_files(discovered, landing_dir).groupBy("entity").agg(best.alias("f")).select(
        "entity", "f.path", "f.stamp", "f.modified_at")


def late_arriving_files(discovered: DataFrame, landing_dir: str = "/landing",
                        max_delay_seconds: int = 86_400) -> DataFrame:
    """Files written more than a day after their stamp, or before it."""
    micros = F.unix_micros("modified_at") - F.unix_micros("stamp")
    delay = F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(
        -F.floor(-micros / 1_000_000)).cast("long")
    out = stamped_files(discovered, landing_dir).select(
        "path", "entity", "stamp", "modified_at", delay.alias("delay_seconds"))
    return out.where((F.col("delay_seconds") > max_delay_seconds) | (F.col("delay_seconds") < 0))


def batch_completeness(discovered: DataFrame, landing_dir: str = "/landing",
                       entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Per export batch (the ``yyyyMMdd_HHmmss`` stamp after the entity prefix; suffixed reruns
    join their batch): which entities arrived, which are missing, empty files, and how far
    apart the first and last arrivals were. A batch is complete with every entity present and
    no empty file. Explains why a run fails or skips while files are still arriving."""
    pattern = rf"^{_quoted(landing_dir)}/({'|'.join(entities)})_([0-9]{{8}}_[0-9]{{6}})"
    stamped = discovered.where(F.col("path").rlike(pattern)).withColumn(
        "batch_stamp", F.regexp_extract("path", pattern, 2))
    per_batch = stamped.groupBy("batch_stamp").agg(
        F.count(F.lit(1)).alias("files"),
        F.array_sort(F.collect_set("entity")).alias("entities"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.min("modified_at").alias("first_arrival"),
        F.max("modified_at").alias("last_arrival"))
    expected = F.array_sort(F.array(*[F.lit(e) for e in entities]))
    return per_batch.select(
        "batch_stamp", "files", "entities",
        F.array_except(expected, F.col("entities")).alias("missing"), "empty_files",
        "first_arrival", "last_arrival",
        (F.unix_seconds("last_arrival") - F.unix_seconds("first_arrival")).alias("spread_seconds"),
        ((F.size("entities") == len(entities)) & (F.col("empty_files") == 0)).alias("complete"))


def landing_inventory_by_entity(listing: DataFrame, landing_dir: str = "/landing",
                                entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Files, empty files, bytes and time range per entity, plus 'other' for the rest."""
    pattern = snapshot_pattern(landing_dir, entities)
    entity = F.when(F.col("path").rlike(pattern), F.regexp_extract("path", pattern, 1)).otherwise("other")
    return listing.groupBy(entity.alias("entity")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"))


def ledger_paths(ledger: DataFrame) -> DataFrame:
    return ledger.select(F.col(LEDGER_COLUMN).alias("path"))


def new_files_not_in_ledger(discovered: DataFrame, ledger: DataFrame) -> DataFrame:
    """Discovered files whose exact path the ledger does not name."""
    return discovered.join(ledger_paths(ledger).distinct(), "path", "left_anti").select(
        "entity", "path", "modified_at", "size_bytes")


def ledger_reconciliation(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every path named by the listing or the ledger (one leading 'file:' removed from ledger
    entries), with where it appears and how many ledger rows name it."""
    led = (ledger.select(F.regexp_replace(LEDGER_COLUMN, "^file:", "").alias("path"))
           .groupBy("path").agg(F.count(F.lit(1)).alias("ledger_rows")))
    land = listing.select("path").distinct().withColumn("in_landing", F.lit(True))
    both = land.join(led, "path", "full")
    return both.select(
        "path", F.coalesce("in_landing", F.lit(False)).alias("in_landing"),
        F.col("ledger_rows").isNotNull().alias("in_ledger"),
        F.coalesce("ledger_rows", F.lit(0).cast("long")).alias("ledger_rows"))


def entity_batch_status(spark: SparkSession, discovered: DataFrame, ledger: DataFrame,
                        entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Per entity: its newest file, whether it is new, seen or missing, and whether it is empty."""
    order = spark.createDataFrame(list(enumerate(entities)), "entity_no int, entity string")
    latest = latest_file_per_entity(discovered)
    seen = ledger_paths(ledger).distinct().withColumn("_seen", F.lit(True))
    joined = F.broadcast(order).join(latest, "entity", "left").join(seen, "path", "left")
    status = (F.when(F.col("path").isNull(), "missing").when(F.col("_seen"), "seen")
              .otherwise("new"))
    return joined.select("entity_no", "entity", "path", status.alias("status"),
                         F.when(F.col("path").isNotNull(), F.col("size_bytes") == 0).alias("empty"))


@dataclass(frozen=True)
class BatchDecision:
    """The outcome of examining the newest file of every entity."""

    decision: str                 # "run" or "skip"
    chosen: dict[str, str]        # entity -> chosen path, for entities that have one
    chosen_in_ledger: int
    empty: tuple[str, ...]        # entities whose chosen file has zero bytes


class MissingSnapshot(FileNotFoundError):
    """An entity has no snapshot file in the landing folder."""


def decide_batch(status: DataFrame, skip_when: str = "any") -> BatchDecision:
    """Turn :func:`entity_batch_status` into run / skip, or raise when an entity is missing.

    ``skip_when="any"``: entities are examined in order and the first that is missing (error)
    or already processed (skip) decides, so one known file skips the whole batch.
    ``skip_when="all"``: skip only when every chosen file is already processed.
    """
    rows = sorted(status.collect(), key=lambda r: r["entity_no"])
    chosen = {r["entity"]: r["path"] for r in rows if r["path"] is not None}
    seen = sum(1 for r in rows if r["status"] == "seen")
    empty = tuple(r["entity"] for r in rows if r["empty"])
    if skip_when == "any":
        for r in rows:
            if r["status"] == "missing":
                raise MissingSnapshot(f"No {r['entity']} file found")
            if r["status"] == "seen":
                return BatchDecision("skip", chosen, seen, empty)
        return BatchDecision("run", chosen, seen, empty)
    if skip_when == "all":
        missing = [r["entity"] for r in rows if r["status"] == "missing"]
        if missing:
            raise MissingSnapshot(f"No {missing[0]} file found")
        return BatchDecision("skip" if seen == len(rows) else "run", chosen, seen, empty)
    raise ValueError(f"skip_when must be 'any' or 'all', not {skip_when!r}")


def open_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger at ``path``, creating an empty one first when none exists."""
    if not fs.exists(spark, path):
        spark.createDataFrame([], LEDGER_DDL).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def record_processed(spark: SparkSession, ledger_path: str, paths: Sequence[str]) -> int:
    """Append each path the ledger does not yet name, once; return how many were added.

    Called only after every output of a run is written. Repeating it adds nothing.
    """
    ledger = open_ledger(spark, ledger_path)
    candidates = spark.createDataFrame([(p,) for p in dict.fromkeys(paths)], LEDGER_DDL)
    new = [r[LEDGER_COLUMN] for r in candidates.join(ledger, LEDGER_COLUMN, "left_anti").collect()]
    if new:
        spark.createDataFrame([(p,) for p in new], LEDGER_DDL).write.mode("append").parquet(ledger_path)
    return len(new)


def record_files(spark: SparkSession, ledger_path: str, files: DataFrame) -> None:
    """Append every ``path`` of ``files`` that the ledger does not name; for any number of files."""
    paths = files.select(F.col("path").alias(LEDGER_COLUMN)).distinct()
    paths.join(open_ledger(spark, ledger_path), LEDGER_COLUMN, "left_anti").write.mode("append").parquet(ledger_path)
