"""Landing-folder and ledger jobs over a listing table and a ledger table of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.entities import read_table
from rollcall.operators import landing, schedule
from rollcall.session import new_work_dir


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "processed_files")


def _discovered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.discover_files(_listing(spark, tables_dir))


def discover_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot files of the four entities directly in the landing folder, by name pattern."""
    return _discovered(spark, tables_dir)


def latest_file_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest snapshot file of each entity by write time (ties: greatest path)."""
    return landing.latest_file_per_entity(_discovered(spark, tables_dir))


def latest_file_by_name_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest snapshot file of each entity by the valid UTC stamp in its name."""
    return landing.latest_file_by_name_stamp(_discovered(spark, tables_dir))


def late_arriving_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files written over a day after the stamp in their name, or before it."""
    return landing.late_arriving_files(_discovered(spark, tables_dir))


def batch_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which entities each export batch delivered, and how spread out its arrivals were."""
    return landing.batch_completeness(_discovered(spark, tables_dir))


def landing_inventory_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File counts, empty files, bytes and write-time range per entity, plus 'other'."""
    return landing.landing_inventory_by_entity(_listing(spark, tables_dir))


def new_files_not_in_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovered files that the ledger does not name: the work still waiting."""
    return landing.new_files_not_in_ledger(_discovered(spark, tables_dir), _ledger(spark, tables_dir))


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path in the listing or the ledger, with where it appears and how often."""
    return landing.ledger_reconciliation(_listing(spark, tables_dir), _ledger(spark, tables_dir))


def entity_batch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity: its newest file and whether it is new, already processed or missing."""
    status = landing.entity_batch_status(spark, _discovered(spark, tables_dir),
                                         _ledger(spark, tables_dir))
    return status.select("entity", "path", "status", "empty")


def require_complete_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four chosen paths; raises naming the first entity without a file."""
    status = landing.entity_batch_status(spark, _discovered(spark, tables_dir),
                                         _ledger(spark, tables_dir))
    missing = [r["entity"] for r in sorted(status.where("status = 'missing'").collect(),
                                           key=lambda r: r["entity_no"])]
    if missing:
        raise landing.MissingSnapshot(f"No {missing[0]} file found")
    return status.select("entity", "path")


def _gate(spark: SparkSession, tables_dir: str, skip_when: str) -> DataFrame:
    status = landing.entity_batch_status(spark, _discovered(spark, tables_dir),
                                         _ledger(spark, tables_dir))
    decision = landing.decide_batch(status, skip_when)
    return spark.createDataFrame([(decision.decision, decision.chosen_in_ledger)],
                                 "decision string, chosen_in_ledger int")


def skip_processed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'skip' when any chosen file is already in the ledger, else 'run'."""
    return _gate(spark, tables_dir, "any")


def skip_when_all_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'skip' only when every chosen file is already in the ledger."""
    return _gate(spark, tables_dir, "all")


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger as stored; an absent ledger would be created empty."""
    return landing.open_ledger(spark, f"{tables_dir.rstrip('/')}/processed_files.parquet")


def mark_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A working copy of the ledger after recording the chosen batch (idempotent)."""
    ledger_path = f"{new_work_dir(spark, 'ledger')}/processed_files"
    _ledger(spark, tables_dir).write.mode("errorifexists").parquet(ledger_path)
    chosen = require_complete_batch(spark, tables_dir)
    paths = [r["path"] for r in chosen.collect()]
    landing.record_processed(spark, ledger_path, paths)
    return spark.read.parquet(ledger_path)


def nightly_schedule_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which nightly runs would load, skip or fail, and how many files are lost for good."""
    return schedule.replay_nights(_discovered(spark, tables_dir))
