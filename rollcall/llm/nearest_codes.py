"""Exact nearest neighbours of binary codes by Hamming distance, with several hash indexes.

A 64-bit code is cut into ``SEGMENTS`` segments, each with an index of its own. Two codes within
distance d agree in some segment up to d / SEGMENTS bits, so looking up all segment values within
radius r finds every code at a distance below SEGMENTS * (r + 1). The search starts at radius 0 and
grows it only for queries whose k-th verified distance is not yet covered in that way. The answer
is exact, and most queries end after a few small radii.

Equal codes are stored once with their k smallest ids, so a code that a third of all rows share is
no larger than any other. Ties in distance go to the smaller id. Each repeat of an id is a row of
its own. Rows without an id or an embedding are neither asked nor found. With fewer than k rows,
all are returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import Workspace, read_table

NEIGHBOURS = 10
SEGMENTS = 4
SEGMENT_BITS = 16


def sign_code(embedding: str) -> Column:
    """64 bits: the signs of the components; those 64 apart are added up first."""
    def bits(values: Column) -> Column:
        return F.aggregate(F.transform(values, lambda v, i: F.when(
            v > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), i)).otherwise(F.lit(0).cast("bigint"))),
                           F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))
    vector = F.col(embedding)
    folded = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda j: F.aggregate(
        F.filter(vector, lambda _, i: i % 64 == j), F.lit(0.0), lambda a, v: a + F.coalesce(v.cast("double"), F.lit(0.0))))
    return F.when(F.size(vector) <= 64, bits(F.transform(vector, lambda v: v.cast("double")))) \
        .when(F.size(vector) > 64, bits(folded))


def _segments(code: Column) -> Column:
    """(segment number, value) of each segment of a code."""
    mask = F.lit((1 << SEGMENT_BITS) - 1).cast("bigint")
    return F.array(*(F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned(code, SEGMENT_BITS * s).bitwiseAND(mask)
                              .cast("int").alias("value")) for s in range(SEGMENTS)))


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``neighbour_id`` and ``distance``; both inputs have ``id``, ``code``."""
    work = Workspace(rows.sparkSession, "nearest-codes")
    rows = rows.where("id IS NOT NULL AND code IS NOT NULL")
    by_code = Window.partitionBy("code").orderBy("id")
    index = work.store(rows.select("id", "code").withColumn("n", F.row_number().over(by_code)).where(F.col("n") <= k)
                       .groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    wanted = min(k, rows.limit(k).count())
    places = work.store(index.select("code", F.explode(_segments(F.col("code"))).alias("s")).select("code", "s.*"))
    asked = work.store(queries.where("id IS NOT NULL AND code IS NOT NULL").select("id", "code"))
    pending = work.store(asked.select(F.col("code").alias("q")).distinct())
    closest = Window.partitionBy("q").orderBy("distance", "id")
    best, answers = None, []
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    for radius in range(SEGMENT_BITS + 1):
        # A text that Spark turns into one constant array.
        masks = ",".join(str(m) for m in range(1 << SEGMENT_BITS) if m.bit_count() == radius)
        flips = F.split(F.lit(masks), ",").cast("array<int>")
        # Few queries make many probes, so they are dealt out first.
        probes = pending.repartition(tasks, "q").select("q", F.explode(_segments(F.col("q"))).alias("s")) \
            .select("q", "s.segment", "s.value", F.explode(flips).alias("flip")) \
            .select("q", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        # Spark takes the probes for as few as the queries and would broadcast them.
        met = probes.join(places.hint("merge"), ["segment", "value"]).select("q", "code").distinct() \
            .withColumn("distance", F.bit_count(F.col("q").bitwiseXOR(F.col("code"))))
        # Every code has an id, so one with k closer codes is out. Equal distances stay until ids decide.
        met = met.withColumn("n", F.rank().over(Window.partitionBy("q").orderBy("distance"))).where(F.col("n") <= k).drop("n")
        found = met.join(index, "code").select("q", "distance", "code", F.posexplode("ids").alias("copy", "id"))
        if best is not None:
            found = found.union(best.join(pending, "q", "left_semi")).distinct()
        best = work.store(found.withColumn("n", F.row_number().over(closest)).where(F.col("n") <= k).drop("n"))
        # Any code that has not turned up yet is at least this far away.
        covered = SEGMENTS * (radius + 1)
        done = best.groupBy("q").agg(F.count("*").alias("n"), F.max("distance").alias("far")) \
            .where((F.col("n") >= wanted) & (F.col("far") < covered)).select("q")
        answers.append(best.join(done, "q", "left_semi"))
        pending = work.store(pending.join(done, "q", "left_anti"))
        if pending.isEmpty():
            break
    together = answers[0]
    for part in answers[1:]:
        together = together.union(part)
    ranked = together.withColumn("rank", F.row_number().over(closest))
    return asked.withColumnRenamed("id", "query_id").join(ranked, F.col("q") == asked["code"]) \
        .select("query_id", "rank", F.col("id").alias("neighbour_id"), "distance")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by sign code, of every vector whose id is divisible by 100."""
    codes = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % 100 == 0))
