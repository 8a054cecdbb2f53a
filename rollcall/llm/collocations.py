"""Find phrases whose words occur together more than apart, in each language.

Phrases are runs of words inside a piece of text between punctuation marks. A phrase is scored by
its weakest cut: its count over the counts of the parts before and after the cut.

1. Passes over the texts find which words, pairs and longer runs can be frequent, one word more each
   time: 32-bit hashes are counted, and those that reach the minimum set bits in a filter of fixed
   size. A frequent phrase always passes, because all of its parts are at least as frequent.
2. A last pass counts the phrases that pass, by their text. Rare ones that slipped through go.
3. The counts are kept as a sorted stream. In prefix order (by first word, then second, ...) the
   beginnings of a phrase stand right before it, so the last counts met of one, two and three words
   are those of its left parts. In suffix order (by last word, then the one before, ...) the same
   holds for its right parts. Two scans give all counts, without a table to look them up in; the
   stream is cut by range, and a cut passes on the last counts before it. Finally, each phrase tells
   the two that it extends by one word its count, and the sorted streams are merged.

A phrase that mostly occurs inside a longer one is dropped. Missing texts are empty, a missing
language is ``und``; repeated rows count each. An empty table gives no phrase. The filter loses its
effect, not its correctness, when more pairs are frequent than it has bits; give it more for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import Workspace, read_table, text_bytes
from .text_blocks import COUNTING_BLOCK_BYTES, Block, blocks, byte_class, mix

MOST_WORDS = 4
MIN_COUNT = 30
INSIDE_PERCENT = 80
TOP = 2_000
FILTER_BITS = 26
MARKS = byte_class(b".,;:!?\n\x0b\x0c\r")
BLANKS = byte_class(b" \t")


class _Words:
    """The words of a block, hashed with their language, and where each run of words ends."""

    def __init__(self, block: Block, lang: np.ndarray):
        self.data, self.starts, self.ends, self.text = block.joined(~(MARKS | BLANKS))
        first, _ = block.words(~(MARKS | BLANKS))
        piece = np.cumsum(MARKS[block.data])[first] if len(first) else first
        same = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        self.follows = np.append(same, False)[:len(first)]  # the next word is in the same piece
        plain = Block(self.data, np.array([0, len(self.data)]))
        self.word = plain.hashes(self.starts, self.ends)
        self.keys = {1: mix(self.word + lang[self.text])}

    def phrases(self, n: int) -> np.ndarray:
        """Hash of the phrase of ``n`` words that starts at each word."""
        if n not in self.keys:
            after = np.append(self.word[n - 1:], np.zeros(n - 1, np.uint64))[:len(self.word)]
            self.keys[n] = mix(self.phrases(n - 1) * np.uint64(3) + after)
        return self.keys[n]

    def candidates(self, n: int, held: np.ndarray | None) -> np.ndarray:
        """Whether a phrase of ``n`` words starts at each word and both of its parts pass the filter."""
        if n == 1:
            return np.ones(len(self.word), bool)
        parts = self.candidates(n - 1, held)
        if held is not None:
            parts = parts & _passes(held, self.phrases(n - 1))
        return parts & np.append(parts[1:], False)[:len(parts)] & self.follows


def _passes(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - int(64 * len(held) - 1).bit_length())
    return (held[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _with_frequent(held: np.ndarray | None, source: DataFrame, sizes: tuple[int, ...], min_count: int, bits: int) -> np.ndarray:
    """The filter with the hashes of phrases of these sizes that have ``min_count`` occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column(2).to_numpy().view(np.uint64)
            for low, high, block in blocks(batch.column(1), COUNTING_BLOCK_BYTES):
                words = _Words(block, lang[low:high])
                found = np.concatenate([words.phrases(n)[words.candidates(n, held)] for n in sizes]) >> np.uint64(32)
                found, n = np.unique(found.astype(np.uint32), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int32)), pa.array(n, pa.int32())], ["key", "n"])

    frequent = source.mapInArrow(run, "key int, n int").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    bit = F.shiftrightunsigned(F.col("key").cast("bigint").bitwiseAND(0xFFFFFFFF), 32 - bits)
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.bitwiseAND(63).cast("int"))
    # Bounded: one row for each 64 bits of the filter.
    cells = frequent.groupBy(F.shiftright(bit, 6).cast("int").alias("cell")).agg(F.bit_or(one).alias("bits")).toPandas()
    new = np.zeros(1 << (bits - 6), np.uint64) if held is None else held.copy()
    new[cells["cell"].to_numpy(np.int64)] |= cells["bits"].to_numpy(np.int64).view(np.uint64)
    return new


def phrase_counts(docs: DataFrame, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT, filter_bits: int = FILTER_BITS,
                  text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``lang``, ``phrase``, ``size`` (words) and ``n`` of all phrases with ``min_count`` occurrences.

    The phrase of no words has the number of all words of the language.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    source = docs.select(lang.alias("lang"), text_bytes(text_column).alias("text"), F.xxhash64(lang).alias("lang_hash"))
    held = _with_frequent(None, source, (1, 2), min_count, filter_bits)
    for n in range(3, most_words):
        held = _with_frequent(held, source, (n,), min_count, filter_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column(2).to_numpy().view(np.uint64)
            for low, high, block in blocks(batch.column(1), COUNTING_BLOCK_BYTES):
                words = _Words(block, lang[low:high])
                names = batch.column(0).slice(low, high - low)
                total = np.bincount(words.text, minlength=high - low)
                yield pa.RecordBatch.from_arrays([names, pa.array([b""] * len(names)), pa.array(np.zeros(len(names)), pa.int32()),
                                                  pa.array(total)], ["lang", "phrase", "size", "n"])
                for n in range(1, most_words + 1):
                    wanted = words.candidates(n, held)
                    at = np.flatnonzero(wanted if n == most_words else wanted & _passes(held, words.phrases(n)))
                    _, first, count = np.unique(words.phrases(n)[at], return_index=True, return_counts=True)
                    at = at[first]
                    text = [words.data[a:b].tobytes() for a, b in zip(words.starts[at], words.ends[at + n - 1])]
                    yield pa.RecordBatch.from_arrays(
                        [names.take(pa.array(words.text[at])), pa.array(text, pa.binary()), pa.array(np.full(len(at), n), pa.int32()),
                         pa.array(count)], ["lang", "phrase", "size", "n"])

    counted = source.mapInArrow(run, "lang string, phrase binary, size int, n bigint")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")) \
        .where((F.col("n") >= min_count) | (F.col("size") == 0)) \
        .select("lang", F.col("phrase").cast("string").alias("phrase"), "size", "n")


def with_part_counts(stream: DataFrame, work: Workspace, order: str, name: str, most_words: int = MOST_WORDS) -> DataFrame:
    """The counts with an array ``name``: those of the phrase's first 1, 2, ... words in this order.

    ``order`` is a column of the phrase's words as an array. A part comes before all phrases that
    begin with it, so it is the last phrase of its length.
    """
    cut = work.store(stream.repartitionByRange("lang", order).withColumn("cut", F.spark_partition_id()))
    scan = Window.partitionBy("cut").orderBy("lang", order)
    sizes = range(1, most_words)
    last = {f"last_{k}": F.when(F.col("size") == k, F.col("n")) for k in sizes}
    scanned = cut.withColumns({c: F.last(n, ignorenulls=True).over(scan) for c, n in last.items()})
    # One row for each cut: the counts that the scan of the next one starts with.
    ends = cut.groupBy("cut").agg(*(F.max_by("n", F.when(F.col("size") == k, F.struct("lang", order))).alias(f"end_{k}") for k in sizes))
    before = Window.orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("cut", *(F.last(f"end_{k}", ignorenulls=True).over(before).alias(f"end_{k}") for k in sizes))
    return scanned.join(F.broadcast(ends), "cut").select(
        *stream.columns, F.array(*(F.coalesce(f"last_{k}", f"end_{k}") for k in sizes)).alias(name))


def mine_collocations(docs: DataFrame, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT,
                      inside_percent: int = INSIDE_PERCENT, top: int = TOP, text_column: str = "text",
                      lang_column: str = "lang", filter_bits: int = FILTER_BITS) -> DataFrame:
    """Each language's best phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut, ``n`` all words of the
    language. The score is two million times ``a`` over ``l + r``, rounded down. Equal scores are
    ranked by ``a``, then by the phrase's bytes.
    """
    work = Workspace(docs.sparkSession, "collocations")
    counts = work.store(phrase_counts(docs, most_words, min_count, filter_bits, text_column, lang_column))
    words = F.split("phrase", " ")
    stream = counts.where("size > 0").withColumns({"forward": words, "backward": F.reverse(words)})
    stream = with_part_counts(stream, work, "forward", "left", most_words)
    stream = work.store(with_part_counts(stream, work, "backward", "right", most_words))
    phrases = stream.where("size > 1")
    shorter = F.array(F.array_join(F.slice("forward", F.lit(1), F.col("size") - 1), " "),
                      F.array_join(F.slice("forward", F.lit(2), F.col("size") - 1), " "))
    longer = phrases.select("lang", F.explode(shorter).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    # Decimals keep the product exact where it passes 64 bits.
    each = [F.when(F.col("size") > k, F.struct(
        F.expr(f"cast(n as decimal(20, 0)) * 2000000 div (left[{k - 1}] + right[size - {k} - 1])").alias("score"),
        F.lit(k).alias("k"), F.col("left")[k - 1].alias("l"), F.get("right", F.col("size") - k - 1).alias("r")))
        for k in range(1, most_words)]
    weakest = F.array_min(F.array(*each)) if len(each) > 1 else each[0]
    scored = phrases.join(longer.hint("merge"), ["lang", "phrase"], "left") \
        .where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("n"), F.lit(True))) \
        .select("lang", "phrase", F.col("n").alias("a"), weakest.alias("cut")).select("lang", "phrase", "a", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most cohesive phrases of each language of the documents."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
