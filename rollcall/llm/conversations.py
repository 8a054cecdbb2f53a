"""Collapse logged snapshots of growing conversations, then render what is left as chat text.

Services often log a conversation anew after every turn. A snapshot is a prefix of a longer log:
its turns, in order, are the first turns of the other. Every turn gets a rolling hash of all turns
up to it. A conversation whose last hash is an inner hash of another one is such a snapshot, and
an anti-join removes it. Of equal conversations the smallest id stays, with their number.

Turns are handled in parts of ``PART_TURNS`` turn numbers, so that a conversation of any length is
spread over tasks and comes out as several rows of text. Rows without a conversation id are
ignored and exact repeats of a turn count once. A missing turn number sorts first, a missing role
is written ``unknown`` and a missing text is empty. A control token inside a role or text gets a
space after its first character, so that no logged text can forge a turn. Only DataFrame functions
are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import Workspace, read_table

PART_TURNS = 1024
TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"
CONTROL_TOKENS = r"<(\|im_start\||\|im_end\|)>"


def _hashed_turns(turns: DataFrame, work: Workspace, part_turns: int) -> DataFrame:
    """Turns numbered from 1 in each conversation, with ``x`` and ``y``: the hash of all turns so far."""
    part = Window.partitionBy("conv", "part")
    in_part = part.orderBy("turn", "role", "text")
    so_far = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rows = turns.select(
        "conv", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-(1 << 62))).alias("part")).dropDuplicates()
    rows = work.store(rows.withColumn("place", F.row_number().over(in_part)))
    counts = rows.groupBy("conv", "part").agg(F.count("*").alias("n")) \
        .withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0))) \
        .withColumn("turns", F.sum("n").over(Window.partitionBy("conv"))).drop("n")
    rows = rows.join(counts, ["conv", "part"]).withColumn("place", F.col("place") + F.col("base")).drop("base") \
        .withColumn("a", F.xxhash64("place", "role", "text")).withColumn("b", F.xxhash64("text", "place", "role"))
    rows = work.store(rows.withColumn("x", F.bit_xor("a").over(so_far)).withColumn("y", F.bit_xor("b").over(so_far)))
    bases = rows.groupBy("conv", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv", "part", F.coalesce(F.bit_xor("a").over(earlier), F.lit(0)).alias("base_x"),
        F.coalesce(F.bit_xor("b").over(earlier), F.lit(0)).alias("base_y"))
    return rows.drop("a", "b").join(bases, ["conv", "part"]) \
        .withColumn("x", F.col("x").bitwiseXOR(F.col("base_x"))) \
        .withColumn("y", F.col("y").bitwiseXOR(F.col("base_y"))).drop("base_x", "base_y")


def maximal_conversations(turns: DataFrame, turn_format: str = TURN_FORMAT, part_turns: int = PART_TURNS,
                          id_column: str = "conv_id") -> DataFrame:
    """Rendered text of each conversation that no longer one begins with.

    Columns: the id, ``part`` (from 0), ``n_turns`` of the whole conversation, ``n_copies`` (equal
    conversations, itself included) and ``text``.
    """
    work = Workspace(turns.sparkSession, "conversations")
    source = turns.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("conv"), "turn", "role", "text")
    hashed = work.store(_hashed_turns(source, work, part_turns))
    complete = hashed.where("place = turns").groupBy("place", "x", "y") \
        .agg(F.min("conv").alias("conv"), F.count("*").alias("n_copies"))
    begun = hashed.where("place < turns").select("place", "x", "y").distinct()
    kept = complete.join(begun, ["place", "x", "y"], "left_anti").select("conv", "n_copies")
    line = F.format_string(turn_format, *(F.regexp_replace(c, CONTROL_TOKENS, "< $1>") for c in ("role", "text")))
    parts = hashed.join(kept, "conv").groupBy("conv", "part", "turns", "n_copies") \
        .agg(F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
    number = F.row_number().over(Window.partitionBy("conv").orderBy("part")) - 1
    return parts.select(F.col("conv").alias(id_column), number.alias("part"), F.col("turns").alias("n_turns"), "n_copies",
                        F.array_join("lines.line", "").alias("text"))


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat text of every logged conversation, without the snapshots taken on the way."""
    return maximal_conversations(read_table(spark, tables_dir, "conversations"))
