"""Stratified sampling with an exact per-stratum size, robust to a stratum holding most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.core import broadcast_if_small
from rollcall.session import reliable_checkpoint

_UNIT = 1 << 53


def uniform_score(df: DataFrame, seed: int) -> F.Column:
    """A deterministic value in [0, 1) from the row's content and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(_UNIT)).cast("double") / float(_UNIT)


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int,
                      bins: int = 1 << 20, margin: float = 1.0) -> DataFrame:
    """Keep the round(fraction x n) rows with the smallest score in every stratum of n rows.

    Selecting the k smallest scores per stratum would normally sort each stratum in one task.
    Instead: (1) a stratum only considers rows below a generous score cutoff (fraction plus six
    standard deviations, times ``margin``); should fewer than k rows lie below it, the stratum
    considers all its rows, (2) candidate scores are counted per fine score bin, (3) a running
    sum over those bin counts finds the bin where the k-th row lies, and (4) only rows of that
    one boundary bin are ranked. Every step is an aggregate or a window over at most a few
    thousand rows per stratum. Same seed and input, same sample; each row at most once.
    """
    cols = df.columns
    sizes = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    sizes = broadcast_if_small(reliable_checkpoint(sizes.select(
        stratum,
        F.floor(F.col("_n") * fraction + 0.5).cast("long").alias("_k"),
        F.least(F.lit(1.0), F.lit(fraction) + margin * (
            6 * F.sqrt(F.lit(fraction * (1 - fraction)) / F.col("_n")) + 10 / F.col("_n"))).alias("_cut"))))
    scored = (df.withColumn("_u", uniform_score(df, seed)).join(sizes, stratum)
              .withColumn("_bin", F.floor(F.col("_u") * bins).cast("long")))
    # Only candidates are stored; the input itself is read again rather than copied.
    cand = reliable_checkpoint(scored.where(F.col("_u") < F.col("_cut")))
    found = cand.groupBy(stratum).agg(F.count(F.lit(1)).alias("_found"))
    short = reliable_checkpoint(sizes.join(found, stratum, "left").where(
        F.coalesce("_found", F.lit(0)) < F.col("_k")).select(stratum))
    if not short.isEmpty():
        short = broadcast_if_small(short)
        cand = reliable_checkpoint(cand.join(short, stratum, "left_anti").unionByName(
            scored.join(short, stratum, "left_semi")))
    hist = cand.groupBy(stratum, "_bin", "_k").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(stratum).orderBy("_bin").rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    hist = hist.withColumn("_upto", F.sum("_c").over(running))
    boundary = (hist.where((F.col("_upto") - F.col("_c") < F.col("_k")) & (F.col("_upto") >= F.col("_k")))
                .select(stratum, F.col("_bin").alias("_edge"),
                        (F.col("_k") - (F.col("_upto") - F.col("_c"))).alias("_need")))
    # A stratum with k = 0 has no boundary bin and drops out of the join.
    marked = cand.join(broadcast_if_small(boundary), stratum)
    below = marked.where(F.col("_bin") < F.col("_edge"))
    edge_rows = marked.where(F.col("_bin") == F.col("_edge"))
    ranked = edge_rows.withColumn(
        "_r", F.row_number().over(Window.partitionBy(stratum, "_edge").orderBy("_u", *cols)))
    chosen = ranked.where(F.col("_r") <= F.col("_need"))
    return below.select(*cols).unionByName(chosen.select(*cols))
