"""Intermediate tables of one run, kept in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import new_work_dir
from rollcall.sources.fs import delete_own_folder

# Texts are long, and Spark's Python workers and its own tasks each hold whole batches of them.
BATCH_BYTES = "8m"
_BATCH_SETTING, _DEFAULT_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's limit for batches sent to Python workers, unless one was chosen."""
    if spark.conf.get(_BATCH_SETTING) == _DEFAULT_BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


class Workspace:
    """Writes intermediate results under ``spark.checkpoint.dir`` and reads them back.

    A stored table cuts lineage: executors lost later cost a reread, not a recomputation. The
    shuffle files of a finished write are deleted at once, so a run of many steps needs disk for
    one step at a time.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        bound_batches(spark)
        self.spark, self.root = spark, new_work_dir(spark, purpose)
        self._paths: dict[int, str] = {}
        self._kept: list[DataFrame] = []

    def store(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        path = f"{self.root}/{len(self._paths)}-{uuid.uuid4().hex[:8]}"
        before = self.spark.conf.get(_CLEANUP, None)
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.select("*").write.partitionBy(*partition_by).parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(_CLEANUP)
            else:
                self.spark.conf.set(_CLEANUP, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        self._kept.append(table)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this workspace stored and that no later step reads."""
        for table in tables:
            delete_own_folder(self.spark, self._paths[id(table)])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_bytes(name: str = "text"):
    """The UTF-8 bytes of a text column, as tasks take them."""
    return F.col(name).cast("string").cast("binary")


def fold(id_column: str, folds: int):
    """A stable fold number of each id: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
