"""Named Parquet tables under one root folder.

``replace`` overwrites rows *and* schema, as a snapshot load must. Tables can also be
registered in the session catalog as external tables when a database name is given.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.sources import fs

# Deduplication scatters ids, which Spark's usual codec then hardly makes smaller.
COMPRESSION = "zstd"


class TableStore:
    """Parquet tables stored at ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return fs.exists(self.spark, self.path(name))

    def replace(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Replace the table's rows and schema; write errors propagate."""
        writer = df.write.mode("overwrite").format("parquet").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.database:
            writer.option("path", self.path(name)).saveAsTable(f"`{self.database}`.`{name}`")
        else:
            writer.save(self.path(name))

    def replace_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
        """Replace the partitions that ``df`` has rows for; the files of all others stay untouched."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by) \
            .parquet(self.path(name), compression=COMPRESSION)

    def replace_many(self, frames: dict[str, DataFrame],
                     on_written: Callable[[str], None] | None = None) -> None:
        """Replace several independent tables with concurrently submitted Spark jobs.

        Small tables no longer wait behind a large one, and the cluster's slots are shared
        among the writes. ``on_written`` is called with each name, in the given order, once
        its write has finished; any failure propagates after the other writes end.
        """
        with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
            futures = {name: pool.submit(self.replace, frame, name) for name, frame in frames.items()}
            for name, future in futures.items():
                future.result()
                if on_written:
                    on_written(name)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name), compression=COMPRESSION)

    def declare(self, name: str, ddl: str) -> bool:
        """Create an empty table with the DDL schema unless one exists; True when created."""
        if self.exists(name):
            return False
        self.replace(self.spark.createDataFrame([], ddl), name)
        return True

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The stored table; ``schema`` restores types and order of partition columns."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0
