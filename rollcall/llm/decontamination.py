"""Find and remove training documents that repeat benchmark items word for word.

Every task builds a suffix array over its shard of training texts: the positions where a text
could begin a passage, sorted by the words that follow. All suffixes of all benchmark items are
then binary-searched in it at once, which gives the verbatim matches and where they stand. Texts
never leave their task, so the only data that moves is the benchmark. It is sent in blocks of bounded
size, one pass over the texts for each, and no worker holds more than one.

Words are runs of letters and digits (any byte above 127 counts as a letter); A-Z equals a-z. An
item counts as found where ``window`` of its words in a row occur; an item with fewer words must
occur whole. A missing text has no words, and an item without words is never found. Repeated
items and repeated documents are each reported. An empty benchmark leaves all documents clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Workspace, read_table, text_bytes
from .text_blocks import LETTERS_AND_DIGITS, Block, as_arrays, blocks, lists, ranges

WINDOW = 10
# Benchmark text that is sent to every task at a time.
BENCHMARK_BLOCK_BYTES = 16 << 20


def _suffix_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """The next ``depth`` words from each start as one sortable key, cut off at ``ends``."""
    keys = np.zeros((len(starts), depth), ">u8")
    for step in range(depth):
        at = starts + step
        live = at < ends
        keys[live, step] = words[at[live]]
    return keys.view(f"V{8 * depth}").ravel()


class Passages:
    """The distinct windows of a block of benchmark items, with the items that hold each."""

    def __init__(self, item_ids: np.ndarray, texts: pa.Array, window: int):
        self.window = window
        data, offsets = as_arrays(texts)
        block = Block(data, offsets)
        starts, ends = block.words(LETTERS_AND_DIGITS)
        words, item = block.hashes(starts, ends), block.text_of(starts)
        size = np.bincount(item, minlength=len(block))
        last = np.cumsum(size)[item]
        place = np.arange(len(words))
        length = np.minimum(window, size[item])
        begins = place + length <= last
        keys = _suffix_keys(words, place[begins], (place + length)[begins], window)
        self.keys, which = np.unique(keys.view(f"S{8 * window}"), return_inverse=True)
        pairs = np.unique(np.stack([which, item[begins]], 1), axis=0) if len(keys) else np.zeros((0, 2), int)
        self.items = item_ids[pairs[:, 1]]
        self.first_item = np.searchsorted(pairs[:, 0], np.arange(len(self.keys) + 1))
        self.lengths = np.zeros(len(self.keys), np.int64)
        self.lengths[which] = length[begins]
        # The first words of the windows: only a text position at one of them can begin a match.
        self.openings = np.unique(words[begins])

    def find(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(words per text, first word, length and window number of each match in the block)."""
        starts, ends = block.words(LETTERS_AND_DIGITS)
        text = block.text_of(starts)
        sizes = np.bincount(text, minlength=len(block))
        nothing = np.zeros(0, np.int64)
        if not len(self.keys) or not len(starts):
            return sizes, nothing, nothing, nothing
        words = block.hashes(starts, ends)
        slot = np.minimum(np.searchsorted(self.openings, words), len(self.openings) - 1)
        suffixes = np.flatnonzero(self.openings[slot] == words)
        text_end = np.cumsum(sizes)[text[suffixes]]
        found = []
        for length in np.unique(self.lengths):
            # The shard's suffix array to the depth of these windows, and their ranges in it.
            keys = _suffix_keys(words, suffixes, text_end, int(length)).view(f"S{8 * length}")
            order = np.argsort(keys, kind="stable")
            wanted = np.flatnonzero(self.lengths == length)
            tests = self.keys[wanted].astype(f"S{8 * length}")
            low = np.searchsorted(keys, tests, "left", sorter=order)
            high = np.searchsorted(keys, tests, "right", sorter=order)
            count = high - low
            place = ranges(low, count)
            found.append((suffixes[order[place]], np.full(len(place), length), np.repeat(wanted, count)))
        first, length, window = (np.concatenate(x).astype(np.int64) for x in zip(*found))
        return sizes, first, length, window


def _matches(passages: Passages, block: Block, known: list | None) -> tuple[np.ndarray, list]:
    """Words per text, and for each text its merged spans and item ids, with those ``known``."""
    sizes, first, length, window = passages.find(block)
    base = np.cumsum(sizes) - sizes
    text = np.searchsorted(np.cumsum(sizes), first, "right")
    out: list = known or [None] * len(block)
    order = np.lexsort((first, text))
    cuts = np.flatnonzero(np.diff(text[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        t = int(text[rows[0]])
        begin, end = first[rows] - base[t], first[rows] + length[rows] - base[t]
        items = np.concatenate([passages.items[passages.first_item[w]:passages.first_item[w + 1]]
                                for w in np.unique(window[rows])])
        if out[t]:
            spans, before = out[t]
            begin, end = np.concatenate([begin, spans[:, 0]]), np.concatenate([end, spans[:, 1]])
            items = np.concatenate([items, before])
        by_start = np.argsort(begin, kind="stable")
        begin, reach = begin[by_start], np.maximum.accumulate(end[by_start])
        new = np.concatenate([[True], begin[1:] > reach[:-1]])
        stop = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(begin) - 1]])
        out[t] = np.stack([begin[new], reach[stop]], 1), np.unique(items)
    return sizes, out


def _benchmark_blocks(benchmark: DataFrame, window: int, id_column: str, text_column: str,
                      block_bytes: int) -> Iterator[tuple[Broadcast, bool]]:
    """Broadcast windows of the benchmark, a bounded part of its text at a time, and whether it is the last.

    A part is released when the next one is asked for.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(id_column).alias("item"), text_bytes(text_column).alias("text")) \
        .where("item IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // block_bytes
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        texts = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.binary())
        ids = rows["item"].combine_chunks().to_numpy(zero_copy_only=False)
        shared = spark.sparkContext.broadcast(Passages(ids, texts, window))
        yield shared, part == parts - 1
        shared.destroy()


def _known(spans: pa.Array, items: pa.Array) -> list:
    """What earlier parts of the benchmark left in the result columns, as ``_matches`` takes it."""
    return [(np.array([(s["start"], s["end"]) for s in row]), np.array(ids)) if row else None
            for row, ids in zip(spans.to_pylist(), items.to_pylist())]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            id_column: str = "doc_id", text_column: str = "text",
                            item_column: str = "item_id", block_bytes: int = BENCHMARK_BLOCK_BYTES) -> DataFrame:
    """One row per document: its id, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the stretches of words (first, after the last) that stand in the benchmark,
    merged where they touch; ``items`` are the ids of the items found. Both are empty lists for a
    clean document. The other columns of ``docs`` are not read.
    """
    arrow_item = benchmark.select(item_column).limit(0).toArrow().schema.field(0).type
    item_type = benchmark.schema[item_column].dataType.simpleString()
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, text binary, n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<{item_type}>"
    work = Workspace(docs.sparkSession, "decontamination")

    def search(part: Broadcast, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, high, block in blocks(batch.column(1)):
                    rows = batch.slice(low, high - low)
                    known = _known(rows.column(3), rows.column(4)) if batch.num_columns > 2 else None
                    sizes, found = _matches(part.value, block, known)
                    spans = [x[0] if x else np.zeros((0, 2), np.int64) for x in found]
                    items = [x[1] if x else [] for x in found]
                    joined = np.concatenate(spans)
                    pairs = pa.StructArray.from_arrays(
                        [pa.array(joined[:, 0], pa.int64()), pa.array(joined[:, 1], pa.int64())], ["start", "end"])
                    bounds = np.concatenate([[0], np.cumsum([len(x) for x in spans])]).astype(np.int32)
                    flat = np.concatenate(items) if any(len(x) for x in items) else []
                    ids = lists(pa.array(flat).cast(arrow_item) if len(flat) else pa.array([], arrow_item),
                                np.array([len(x) for x in items]), arrow_item)
                    # The texts are needed again only if more of the benchmark follows.
                    texts = pa.nulls(len(rows), pa.binary()) if last else rows.column(1)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0), texts, pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), pairs), ids],
                        ["id", "text", "n_words", "spans", "items"])
        return run

    found = docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"))
    parts = _benchmark_blocks(benchmark, window, item_column, text_column, block_bytes)
    for part, last in parts:
        found = found.mapInArrow(search(part, last), schema)
        if last:  # it is read lazily, so this part stays
            return found.drop("text").withColumnRenamed("id", id_column)
        found = work.store(found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_column: str = "text",
                      item_column: str = "item_id", block_bytes: int = BENCHMARK_BLOCK_BYTES) -> DataFrame:
    """The documents, all columns kept, in which no window of any benchmark item occurs."""
    work = Workspace(docs.sparkSession, "decontamination")

    def clean_of(part: Broadcast):
        @F.arrow_udf("boolean")
        def clean(texts: pa.Array) -> pa.Array:
            return pa.array([x is None for _, _, block in blocks(texts) for x in _matches(part.value, block, None)[1]], pa.bool_())
        return clean(text_bytes(text_column))

    for part, last in _benchmark_blocks(benchmark, window, item_column, text_column, block_bytes):
        docs = docs.where(clean_of(part))
        if last:
            return docs
        docs = work.store(docs)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and which items those are."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
