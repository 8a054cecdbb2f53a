"""Deal records out to shards through a fixed number of virtual slots.

A record's slot depends on its id alone. Bytes are added up per slot, and a small table maps each
slot to a shard so that the shards hold nearly equal bytes. The map is stored in versions: when
sizes or the number of shards change, a new version moves as few slots as the balance needs, and
readers of an older version are not disturbed.

Only per-slot sums reach Spark's driver: ``SLOTS`` rows, whatever the table holds. Missing ids are
spread by their text. Repeated ids share a slot. A missing text counts as one byte, like an empty
one. An empty table gives a map of empty slots.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.session import new_work_dir

from .tables import Workspace, read_table

SLOTS = 8192
SHARDS = 16
# A shard may hold this much more than the mean before a slot is moved away.
TOLERANCE = 0.001


def record_slot(id_column: str, text_column: str, slots: int = SLOTS) -> Column:
    by_text = F.when(F.col(id_column).isNull(), F.xxhash64(text_column))
    return F.pmod(F.xxhash64(F.col(id_column), by_text), F.lit(slots)).cast("int")


def balance(sizes: dict[int, int], shards: int, before: dict[int, int] | None = None,
            slots: int = SLOTS, tolerance: float = TOLERANCE) -> dict[int, int]:
    """Shard of every slot. With the map ``before``, slots leave only shards that are too full."""
    load = [0] * shards
    placed: dict[int, int] = {}
    free: list[int] = []
    target = sum(sizes.values()) / shards * (1 + tolerance)
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        home = (before or {}).get(slot, shards)
        if home < shards and load[home] + sizes.get(slot, 0) <= target:
            placed[slot] = home
            load[home] += sizes.get(slot, 0)
        else:
            free.append(slot)
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(heap)
    for slot in free:  # largest first, each to the emptiest shard
        size, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (size + sizes.get(slot, 0), shard))
    return placed


class SlotMap:
    """The versions of a slot-to-shard map, one stored table each."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, version: int, placed: dict[int, int]) -> None:
        rows = self.spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
        rows.coalesce(1).write.parquet(f"{self.path}/version={version}")

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema("virtual_slot int, shard int").parquet(f"{self.path}/version={version}")

    def rebalance(self, version: int, sizes: dict[int, int], shards: int) -> int:
        """Store and number the map that follows ``version`` for new sizes or more shards."""
        before = {r.virtual_slot: r.shard for r in self.read(version).collect()}
        self.write(version + 1, balance(sizes, shards, before, len(before)))
        return version + 1


def slot_sizes(records: DataFrame) -> dict[int, int]:
    """Bytes of each slot, from the columns ``virtual_slot`` and ``size``."""
    return {r.virtual_slot: r.bytes for r in
            records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def shard_records(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS, path: str | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per record: id, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``position``.

    ``position`` numbers the records of a shard from 0 without gaps. The map is stored under
    ``path``, or in the shared work folder, as version 1.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column).cast("string").cast("binary"), F.lit(b""))
    work = Workspace(spark, "slots")
    records = work.store(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), record_slot(id_column, text_column, slots).alias("virtual_slot")))
    versions = SlotMap(spark, path or new_work_dir(spark, "slot-map"))
    versions.write(1, balance(slot_sizes(records), shards, slots=slots))
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    # Bounded: one row per virtual slot.
    homes = versions.read(1).join(F.broadcast(counts), "virtual_slot") \
        .withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    inside = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size")
    return records.join(F.broadcast(homes), "virtual_slot").select(
        F.col("id").alias(id_column), "size", "text_crc32", "virtual_slot", "shard",
        (F.col("base") + F.row_number().over(inside) - 1).alias("position"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard of nearly equal bytes, and a place in it, for every document."""
    dealt = shard_records(read_table(spark, tables_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
