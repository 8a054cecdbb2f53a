"""Positions in a global order and top-k lists, without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import reliable_checkpoint


def with_position(df: DataFrame, order_by: Sequence[str], name: str = "position") -> DataFrame:
    """Number rows 1..n in ascending ``order_by`` order (nulls first), distributed.

    Rows are range-partitioned and sorted; each partition numbers its own rows, and a prefix
    sum over the per-partition counts (one row per partition) turns local numbers into global
    positions. The numbered rows are stored first, because evaluating the range partitioning
    again may cut it elsewhere. ``order_by`` should identify rows uniquely for a deterministic
    result.
    """
    ranged = df.repartitionByRange(*order_by).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_by)))
    local = reliable_checkpoint(local)
    sizes = local.groupBy("_part").agg(F.max("_local").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # offsets has one row per partition, so it is always safe to broadcast.
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def hot_keys_top_k(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` keys holding most rows (a null key is one group), with their share of all rows.

    Counting uses a partial aggregate, so a hot key is pre-summed in every task; the top-k step
    keeps only ``k`` rows per partition before merging.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.desc("rows"), F.col(key).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    total = df.agg(F.count(F.lit(1)).alias("_all")).withColumn("_one", F.lit(1))
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        key, "rows", F.lit(1).alias("_one"))
    return (ranked.join(F.broadcast(total), "_one")
            .select("rank", key, "rows", (F.col("rows") / F.col("_all")).alias("share")))
