"""Drop lines that many documents share, with an index of lines kept as levelled sorted runs.

Documents arrive in batches. A batch's line hashes are merge-joined with the runs that earlier
batches left: lines that no run holds become a run of their own, so a line stands in one run only,
and the others are noted as seen again. Two runs of a level are merged into one of the next, so any
number of batches leaves few runs to read. Runs are tables with the same buckets, each sorted by
line: neither joining nor merging them needs a shuffle.

With all batches in the index, a line held by ``min_documents`` or more documents goes from every
document but the one with the largest id.

Lines are compared without the ASCII white space around them and with A-Z as a-z, by a 64-bit
hash; lines below ``min_length`` characters always stay. A missing or empty text is one empty
line, and a table without rows gives none. Texts are read whole, however long. Rows that share an
id count as one document. Rows without an id are neither counted nor cut. Only DataFrame functions
are used.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.fs import delete_own_folder

from .tables import Workspace, read_table

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
BATCHES = 4
# A line that very many documents hold is looked up in so many tasks.
SPLITS = 8
_ORDERED = "spark.sql.legacy.bucketedTableScan.outputOrdering"
_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: str | Column) -> Column:
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n")


def _line_hash(line: Column, min_length: int) -> Column:
    """Hash of a line's key; null for a line too short to be dropped."""
    key = F.btrim(line, F.lit(_SPACE))
    # lower() is the faster way to the same result where all characters are ASCII.
    lower = F.when(F.octet_length(key) == F.length(key), F.lower(key)) \
        .otherwise(F.translate(key, _UPPER, _UPPER.lower()))
    return F.when(F.length(key) >= min_length, F.xxhash64(lower))


@contextmanager
def _trust_sorted_buckets(spark: SparkSession) -> Iterator[None]:
    """Let Spark use the order of buckets that are one sorted file each, instead of sorting again."""
    before = spark.conf.get(_ORDERED)
    spark.conf.set(_ORDERED, "true")
    try:
        yield
    finally:
        spark.conf.set(_ORDERED, before)


class LineRuns:
    """An index of ``line``, the number of ``documents`` that hold it and ``last``, their largest id.

    ``levels`` names the runs of lines as first seen, ``again`` those of what later batches added to
    them: one run or none for each level. Runs are tables of the session's catalog with their files
    in the workspace; ``close`` removes them. ``buckets`` defaults to the session's shuffle
    partitions and stays fixed for the life of the index.
    """

    def __init__(self, work: Workspace, buckets: int | None = None):
        self.work, self.spark = work, work.spark
        self.buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[str | None] = []
        self.again: list[str | None] = []

    def _store(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        with _trust_sorted_buckets(self.spark):
            run.write.bucketBy(self.buckets, "line").sortBy("line") \
                .option("path", f"{self.work.root}/{name}").saveAsTable(name)
        return name

    def _remove(self, *names: str | None) -> None:
        for name in filter(None, names):
            self.spark.sql(f"DROP TABLE {name}")
            delete_own_folder(self.spark, f"{self.work.root}/{name}")

    def _joined(self, run: DataFrame, name: str, how: str) -> DataFrame:
        """Counts of a run and of a stored one added up, by a merge join."""
        other = self.spark.table(name).select("line", F.col("documents").alias("more"), F.col("last").alias("later"))
        return run.join(other.hint("merge"), "line", how).select(
            "line", (F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("documents"),
            F.greatest("last", "later").alias("last"))

    def _without(self, run: DataFrame, names: list[str | None]) -> DataFrame:
        for name in filter(None, names):
            run = run.join(self.spark.table(name).select("line").hint("merge"), "line", "left_anti")
        return run

    def _push(self, levels: list[str | None], run: str) -> None:
        """Put a run on the first free level, merged with those of the full levels before it."""
        for level, other in enumerate(levels):
            if other is None:
                levels[level] = run
                return
            merged = self._store(self._joined(self.spark.table(run), other, "full"))
            levels[level] = None
            self._remove(run, other)
            run = merged
        levels.append(run)

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row for each of its lines, from documents that no earlier batch held."""
        batch = self._store(lines.select("line", "documents", "last"))
        if not any(self.levels):
            self._push(self.levels, batch)
            return
        new = self._store(self._without(self.spark.table(batch), self.levels))
        self._push(self.again, self._store(self._without(self.spark.table(batch), [new])))
        self._push(self.levels, new)
        self._remove(batch)

    def shared_by(self, documents: int) -> DataFrame:
        """Lines that at least so many documents hold, as a stored table of the workspace."""
        parts = []
        for name in filter(None, self.levels):
            run = self.spark.table(name)
            for more in filter(None, self.again):
                run = self._joined(run, more, "left")
            parts.append(run.where(F.col("documents") >= documents))
        with _trust_sorted_buckets(self.spark):
            return self.work.store(reduce(DataFrame.union, parts))

    def close(self) -> None:
        """Remove the index; tables that ``shared_by`` returned stay."""
        self._remove(*self.levels, *self.again)
        self.levels, self.again = [], []


def drop_shared_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS,
                      batches: int = BATCHES, id_column: str = "doc_id", text_column: str = "text",
                      index: LineRuns | None = None) -> DataFrame:
    """``doc`` (all columns of the document), ``n_lines`` before dropping and the ``kept`` text.

    Pass the same ``index`` again when new documents arrive: they are added to it and cut by all
    that it holds. Documents of earlier calls are not revisited, so a line that they kept stays
    there even if a new document with a larger id keeps it too.
    """
    work = Workspace(docs.sparkSession, "line-runs")
    # A document's lines are all in one batch, so runs can be added up.
    held = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.explode(F.array_distinct(F.transform(
            _lines(text_column), lambda line: _line_hash(line, min_length)))).alias("line")).where("line IS NOT NULL")
    held = work.store(held.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")),
                      partition_by=("batch",))
    runs = index or LineRuns(work)
    for batch in range(batches):
        runs.add(held.where(F.col("batch") == batch).groupBy("line").agg(
            F.count_distinct("id").alias("documents"), F.max("id").alias("last")))
    shared = runs.shared_by(min_documents)
    if index is None:
        runs.close()
    split = F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))).alias("split")
    gone = held.withColumn("split", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(SPLITS)).cast("int")) \
        .join(shared.select("line", "last", split), ["line", "split"]).where("id < last") \
        .groupBy("id").agg(F.collect_set("line").alias("gone"))
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lines = _lines("text")
    stay = F.filter(lines, lambda line: ~F.coalesce(
        F.array_contains("gone", _line_hash(line, min_length)), F.lit(False)))
    return packed.join(gone, "id", "left").select(
        "doc", F.size(lines).cast("bigint").alias("n_lines"),
        F.when(F.col("gone").isNull(), lines).otherwise(stay).alias("stay")) \
        .select("doc", "n_lines", F.size("stay").cast("bigint").alias("n_kept"), F.array_join("stay", "\n").alias("kept"))


def without_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, with their texts cut by ``drop_shared_lines``."""
    cut = drop_shared_lines(docs, id_column=id_column, text_column=text_column)
    return cut.select(*(F.col("kept").alias(c) if c == text_column else F.col(f"doc.`{c}`") for c in docs.columns))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines that each document loses to the index, and a digest of what stays."""
    cut = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc.doc_id", "n_lines", (F.col("n_lines") - F.col("n_kept")).alias("n_dropped"),
                      F.sha2("kept", 256).alias("kept_sha256"))
