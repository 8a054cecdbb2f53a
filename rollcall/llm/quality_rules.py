"""Reject documents of poor quality: fixed rules first, then outliers among what is left.

Two rules reject texts that are too short or that mostly repeat themselves. Every other document is
described by a vector of transformed statistics: the length of its words, its symbols, its repeated
lines and its repeated words. The documents of one language and source are compared with each other
by the minimum covariance determinant: the mean and covariance of those three quarters of the
documents that lie closest together, so that bad documents cannot hide by being many. A document
is rejected if its Mahalanobis distance from that centre is larger than ``TAIL`` of normally
distributed documents would have.

The closest documents are found by concentration steps: measure all distances, keep the closest
share, estimate again. A step is one aggregate by group and distance band, whose running sums give
the new estimate; a group of any size is summed up before the shuffle and never sorted. Equal
distances fall into one band and count together.

Groups below ``MIN_GROUP`` documents are judged together as one group; if that is still too small,
its documents are kept. A missing language or source is a value of its own. Missing and empty texts
have no words and fail the first rule; very long texts are read whole. Repeated rows count each.
Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators.core import broadcast_if_small

from .tables import Workspace, read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
CORE_SHARE = 0.75
TAIL = 1e-6
MIN_GROUP = 50
MAX_STEPS = 12
# Transformed statistics, each with the deviation that it has at least. Where nearly all documents of
# a group have no symbol or repeated line, a document with one such line is still an ordinary one.
LEAST_DEVIATIONS = {"word_length": 0.05, "symbols": 0.1, "dup_lines": 0.25, "repeat_words": 0.25}
_SPACE = r"[\t-\r ]+"


def with_text_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    ``n_repeat_words`` counts words inside windows of ``REPEAT_WINDOW`` words that the text holds
    twice or more. All five are long. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\t-\r ]")))
    kept = F.struct(*docs.columns).alias("row")
    read = docs.select(kept, F.filter(F.split(text, _SPACE), lambda w: w != "").alias("words"), lines.alias("lines"),
                       F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"))
    read = read.select(
        "row", F.size("words").cast("bigint").alias("n_words"), "n_symbols",
        F.aggregate("words", F.lit(0).cast("bigint"), lambda n, w: n + F.length(w)).alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    size = F.lit(REPEAT_WINDOW)
    windows = F.when(F.size("hashes") > size, F.transform(
        F.sequence(F.lit(1), F.size("hashes") - size + 1), lambda at: F.xxhash64(F.slice("hashes", at, size))))
    counts = ["row", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    read = read.select(*counts, windows.alias("windows"))
    # Sorted by hash, equal windows are neighbours. Few texts have any, so few are sorted.
    in_order = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                      F.array_sort(F.transform("windows", lambda h, at: F.struct(h.alias("h"), at.alias("at")))))
    read = read.select(*counts, in_order.alias("windows"))
    twice = F.filter("windows", lambda w, at: (F.get("windows", at - 1)["h"] == w["h"]) | (F.get("windows", at + 1)["h"] == w["h"]))
    starts = F.array_sort(F.transform(twice, lambda w: w["at"]))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), (-size).alias("last")), lambda done, at: F.struct(
        (done["n"] + F.least(size, at - done["last"])).alias("n"), at.alias("last")))["n"]
    read = read.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("windows")
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return read.select(*(F.col(f"row.`{c}`") for c in docs.columns if c not in new), *new)


def base_failed(min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT) -> Column:
    """The two fixed rules, over the columns of ``with_text_counts``."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


def _vector() -> dict[str, Column]:
    """Transformed statistics. A few added words keep those of short texts from straying."""
    words = F.col("n_words") + 50
    return {"word_length": F.log((F.col("word_chars") + 5 * 50) / words),
            "symbols": F.log1p(20 * F.col("n_symbols") / words),
            "dup_lines": F.log1p(20 * F.col("n_dup_lines") / words),
            "repeat_words": F.log1p(5 * F.col("n_repeat_words") / words)}


def chi_square_tail(x: float, dimensions: int) -> float:
    """How often a chi-square variable with an even number of dimensions is larger than ``x``."""
    terms = [1.0]
    for k in range(1, dimensions // 2):
        terms.append(terms[-1] * x / 2 / k)
    return exp(-x / 2) * sum(terms)


def chi_square_bound(tail: float, dimensions: int) -> float:
    low, high = 0.0, 1e4
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, dimensions) > tail else (low, middle)
    return high


def _moments(names: list[str]) -> list[Column]:
    pairs = [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for i, a in enumerate(names) for b in names[:i + 1]]
    return [F.count("*").alias("n"), *(F.sum(a).alias(f"sum_{a}") for a in names), *pairs]


def _estimate(moments: DataFrame, names: list[str], keys: list[str], share: float) -> DataFrame:
    """Centre, Cholesky factor of the covariance and its log determinant, from sums over documents.

    The covariance is scaled up by as much as the closest ``share`` of a normal sample lies too
    close together.
    """
    d = len(names)
    scale = share / (1 - chi_square_tail(chi_square_bound(1 - share, d), d + 2))
    out = moments.select(*keys, *((F.col(f"sum_{a}") / F.col("n")).alias(f"mean_{a}") for a in names), *(
        (F.col(f"`{a}*{b}`") / F.col("n") - F.col(f"sum_{a}") * F.col(f"sum_{b}") / F.col("n") / F.col("n")).alias(f"cov_{i}_{j}")
        for i, a in enumerate(names) for j, b in enumerate(names[:i + 1])))
    for i, a in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}") * scale + (LEAST_DEVIATIONS[a] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
            out = out.withColumn(f"root_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"root_{j}_{j}"))
    size = reduce(lambda x, y: x + y, (F.log(F.col(f"root_{i}_{i}")) for i in range(d)))
    return out.withColumn("size", size).drop(*(f"cov_{i}_{j}" for i in range(d) for j in range(i + 1)))


def _with_distance(rows: DataFrame, names: list[str]) -> DataFrame:
    """The squared Mahalanobis distance of each row from the estimate joined to it."""
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"mean_{a}")
        for k in range(i):
            rest = rest - F.col(f"root_{i}_{k}") * F.col(f"away_{k}")
        rows = rows.withColumn(f"away_{i}", rest / F.col(f"root_{i}_{i}"))
    return rows.withColumn("distance", reduce(lambda x, y: x + y, (F.col(f"away_{i}") ** 2 for i in range(len(names)))))


def robust_estimates(vectors: DataFrame, names: list[str], work: Workspace, share: float = CORE_SHARE) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``group``.

    The steps start both from the mean of all documents and from the medians with the median
    deviations; the smaller determinant wins.
    """
    middle = vectors.groupBy("group").agg(*(F.percentile_approx(a, 0.5, 1000).alias(f"mean_{a}") for a in names))
    spread = vectors.join(broadcast_if_small(middle), "group").groupBy("group").agg(
        *(F.first(f"mean_{a}").alias(f"mean_{a}") for a in names),
        *(F.percentile_approx(F.abs(F.col(a) - F.col(f"mean_{a}")), 0.5, 1000).alias(f"dev_{a}") for a in names))
    roots = {f"root_{i}_{j}": F.greatest(1.4826 * F.col(f"dev_{a}"), F.lit(LEAST_DEVIATIONS[a])) if i == j else F.lit(0.0)
             for i, a in enumerate(names) for j in range(i + 1)}
    medians = spread.withColumns(roots).withColumns({"start": F.lit(0), "size": F.lit(float("inf"))})
    means = _estimate(vectors.groupBy("group").agg(*_moments(names)), names, ["group"], 1 - 1e-9).withColumn("start", F.lit(1))
    now = work.store(means.withColumn("size", F.lit(float("inf"))).unionByName(medians.select(*means.columns)))
    columns = [c for c in now.columns if c not in ("group", "start")]
    running = Window.partitionBy("group", "start").orderBy("band")
    of_all = Window.partitionBy("group", "start")
    for _ in range(MAX_STEPS):
        placed = _with_distance(vectors.join(broadcast_if_small(now), "group"), names)
        bands = placed.groupBy("group", "start", F.floor(20 * F.log(F.col("distance") + 1e-6)).alias("band")).agg(*_moments(names))
        sums = [c for c in bands.columns if c not in ("group", "start", "band")]
        closest = bands.select("group", "start", "band", F.sum("n").over(of_all).alias("all"),
                               *(F.sum(f"`{c}`").over(running).alias(c) for c in sums)) \
            .where(F.col("n") >= share * F.col("all")) \
            .withColumn("place", F.row_number().over(running)).where("place = 1")
        new = _estimate(closest, names, ["group", "start"], share)
        before = now.select("group", "start", *(F.col(c).alias(f"old_{c}") for c in columns))
        # An estimate is replaced only by a smaller one.
        better = F.col("size") < F.col("old_size") - 1e-3
        step = work.store(new.join(before, ["group", "start"]).select(
            "group", "start", *(F.when(better, F.col(c)).otherwise(F.col(f"old_{c}")).alias(c) for c in columns),
            better.alias("moved")))
        now = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    best = Window.partitionBy("group").orderBy("size", "start")
    return now.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place", "start", "size")


def judge_quality(docs: DataFrame, tail: float = TAIL, min_group: int = MIN_GROUP, text_column: str = "text",
                  group_columns: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``doc`` (all columns of the document) with its counts, ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is the squared Mahalanobis distance, null where none was measured.
    """
    work = Workspace(docs.sparkSession, "quality-rules")
    packed = docs.select(F.struct(*(c for c in docs.columns if c != text_column)).alias("doc"),
                         F.struct(*group_columns).alias("group"), F.col(text_column).alias("text"))
    counted = with_text_counts(packed).drop("text").withColumn("base_failed", base_failed())
    counted = work.store(counted.withColumns(_vector()))
    names = list(LEAST_DEVIATIONS)
    judged = counted.where("NOT base_failed")
    large = judged.groupBy("group").count().where(F.col("count") >= min_group).select("group", F.lit(True).alias("large"))
    own = F.when(F.col("large"), F.col("group"))
    grouped = counted.join(broadcast_if_small(large), "group", "left").withColumn("group", F.struct(own.alias("own")))
    vectors = work.store(grouped.where("NOT base_failed").select("group", *names))
    enough = vectors.groupBy("group").count().where(F.col("count") >= min_group).select("group")
    estimates = robust_estimates(vectors, names, work).join(enough, "group")
    placed = _with_distance(grouped.join(broadcast_if_small(estimates), "group", "left"), names)
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    bound = chi_square_bound(tail, len(names))
    return placed.select("doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         distance.alias("distance"),
                         (~F.col("base_failed") & F.coalesce(distance <= bound, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the rules and the outlier test."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept", "distance")
