"""Remove byte strings that an earlier document already holds, by doubling prefixes in Spark.

A suffix array of every byte would hold many times the corpus. Instead each text is sampled at
positions that its own bytes pick: in every window of ``length`` bytes, the piece of ``SEED``
bytes with the smallest hash. Equal windows pick the same place, so a repeated string always
meets its first copy at a sampled position. Spark then ranks these positions in rounds, each by
the rank so far together with what follows at a growing distance:

1. by the ``SEED`` bytes; a position whose rank no other document shares is dropped, which
   settles nearly all of them;
2. by all the bytes that the position's windows cover; where an earlier document has the same,
   every one of the windows repeats;
3. by single windows of ``length`` bytes, only for places where a repeated passage begins or ends.

Ranks are 64-bit hashes. A window repeats if it also starts in a document with a smaller id; all
bytes of repeated windows go. Matches never cross documents and are judged on the input. A
missing text is empty; texts below ``length`` bytes are kept. Rows without an id are kept whole
and hide nothing; rows that share an id count as one document, each cut by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import Workspace, read_table, text_bytes
from .text_blocks import Block, blocks, mix, ranges

LENGTH = 50
SEED = 22
# A place in a text as one number: the start, the number of windows and a tag of the text.
_COUNT_BITS, _TAG_BITS = 8, 20
_AT = np.uint64(26)


def sampled_windows(block: Block, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """(seed rank, rank of all bytes covered, first window, number of windows) per sampled place."""
    n = len(block.data)
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
    starts = np.flatnonzero(np.arange(n) + length <= ends)
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    at = np.arange(n - seed + 1)
    seeds = block.hashes(at, at + seed)
    # The hash decides, then the leftmost place: its number stands in the lower bits.
    low = (seeds >> _AT << _AT) | (at.astype(np.uint64) & np.uint64((1 << int(_AT)) - 1))
    width, size = length - seed + 1, 1
    while 2 * size <= width:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    if size < width:
        low = np.minimum(low[:size - width], low[width - size:])
    picked = low[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (picked[1:] != picked[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    offset = (picked[first].astype(np.int64) - begin) & ((1 << int(_AT)) - 1)
    whole = mix(block.hashes(begin, begin + count - 1 + length) + offset.astype(np.uint64))
    return seeds[begin + offset], whole, begin, count


def _tags(block: Block) -> np.ndarray:
    """A short hash of each text, to tell apart rows that share an id."""
    return (block.hashes(block.offsets[:-1], block.offsets[1:]) >> np.uint64(64 - _TAG_BITS)).astype(np.int64)


def find_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document: its id, ``n_bytes``, the removed ``spans`` (start, end) and the ``kept`` bytes."""
    work = Workspace(docs.sparkSession, "repeated-text")
    kind = docs.schema[id_column].dataType.simpleString()
    source = docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"))
    named = source.where(F.col("id").isNotNull() & (F.octet_length("text") >= length))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict = {}  # each task samples a text once, unless a copy has a smaller id
        for batch in batches:
            for low, high, block in blocks(batch.column(1), lower=False):
                ids = batch.column(0).slice(low, high - low)
                names = block.hashes(block.offsets[:-1], block.offsets[1:]).tolist()
                new = np.zeros(len(names), bool)
                for i, (name, doc) in enumerate(zip(names, ids.to_pylist())):
                    if name not in least or doc < least[name]:
                        least[name], new[i] = doc, True
                rank, whole, begin, count = sampled_windows(block, length, seed)
                text = block.text_of(begin)
                keep = new[text]
                rank, whole, begin, count, text = (x[keep] for x in (rank, whole, begin, count, text))
                place = ((begin - block.offsets[text]) << _COUNT_BITS | count) << _TAG_BITS | _tags(block)[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rank.view(np.int64)), pa.array(whole.view(np.int64)), ids.take(pa.array(text)),
                     pa.array(place)], ["rank", "whole", "id", "place"])

    by_rank, by_whole = Window.partitionBy("rank"), Window.partitionBy("rank", "whole")
    ranked = named.mapInArrow(sample, f"rank bigint, whole bigint, id {kind}, place bigint") \
        .withColumn("first", F.min("id").over(by_rank)).withColumn("last", F.max("id").over(by_rank)) \
        .where("first < last") \
        .withColumn("differ", F.min("whole").over(by_rank) < F.max("whole").over(by_rank)) \
        .withColumn("first", F.min("id").over(by_whole))
    count = F.shiftright("place", _TAG_BITS).bitwiseAND((1 << _COUNT_BITS) - 1)
    start = F.shiftright("place", _TAG_BITS + _COUNT_BITS)
    tag = F.col("place").bitwiseAND((1 << _TAG_BITS) - 1)
    shared = work.store(ranked.select("id", tag.alias("tag"), start.alias("start"), count.alias("count"),
                                      (F.col("first") < F.col("id")).alias("repeats"), "differ")
                        .where("repeats OR differ"))

    # Places where a passage begins or ends: compare their windows one by one.
    edges = shared.where("NOT repeats").groupBy("id", "tag").agg(F.collect_list(F.struct("start", "count")).alias("places"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in blocks(batch.column(1), lower=False):
                places = batch.column(3).slice(low, high - low)
                right = _tags(block) == batch.column(2).to_numpy()[low:high]
                text = np.repeat(np.arange(len(block)), places.value_lengths().to_numpy())
                struct = places.flatten()
                begin, count = struct.field("start").to_numpy(), struct.field("count").to_numpy()
                begin, count, text = begin[right[text]], count[right[text]], text[right[text]]
                at, text = ranges(begin, count), np.repeat(text, count)
                absolute = at + block.offsets[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.hashes(absolute, absolute + length).view(np.int64)),
                     batch.column(0).slice(low, high - low).take(pa.array(text)),
                     pa.array(at << _TAG_BITS | _tags(block)[text])], ["rank", "id", "place"])

    single = named.join(edges, "id").select("id", "text", "tag", "places") \
        .mapInArrow(windows, f"rank bigint, id {kind}, place bigint") \
        .withColumn("first", F.min("id").over(by_rank)).where("first < id")
    # Windows that follow one another become one span before they are gathered by document.
    order = Window.partitionBy("id", "tag").orderBy("start")
    singles = work.store(single.select("id", tag.alias("tag"), F.shiftright("place", _TAG_BITS).alias("start")))
    runs = singles.distinct().withColumn("run", F.col("start") - F.row_number().over(order)) \
        .groupBy("id", "tag", "run").agg(F.min("start").alias("start"), (F.max("start") + length).alias("end"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in blocks(batch.column(1), lower=False):
                names = block.hashes(block.offsets[:-1], block.offsets[1:])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(names.view(np.int64)), pa.array(_tags(block)),
                     pa.array(np.diff(block.offsets))], ["id", "name", "tag", "end"])

    texts = named.mapInArrow(name, f"id {kind}, name bigint, tag bigint, end bigint")
    earliest = texts.groupBy("name").agg(F.min("id").alias("first"))
    copies = texts.join(earliest, "name").where("first < id").select("id", "tag", F.lit(0).cast("bigint").alias("start"), "end")
    spans = copies.union(runs.select("id", "tag", "start", "end")).union(
        shared.where("repeats").select("id", "tag", "start", (F.col("start") + F.col("count") - 1 + length).alias("end")))
    gathered = spans.groupBy("id").agg(F.collect_list(F.struct("tag", "start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in blocks(batch.column(1), lower=False):
                found = batch.column(2).slice(low, high - low)
                text = np.repeat(np.arange(len(block)), found.value_lengths().fill_null(0).to_numpy())
                struct = found.flatten()
                mine = struct.field("tag").to_numpy() == _tags(block)[text]
                base = block.offsets[text[mine]]
                n = len(block.data)
                depth = np.bincount(base + struct.field("start").to_numpy()[mine], minlength=n + 1) \
                    - np.bincount(base + struct.field("end").to_numpy()[mine], minlength=n + 1)
                gone = np.cumsum(depth)[:n] > 0
                begins, ends = Block(gone.view(np.uint8), block.offsets).words(np.arange(256) == 1)
                owner = block.text_of(begins)
                pairs = pa.StructArray.from_arrays(
                    [pa.array(begins - block.offsets[owner]), pa.array(ends - block.offsets[owner])], ["start", "end"])
                bounds = np.append(0, np.cumsum(np.bincount(owner, minlength=len(block)))).astype(np.int32)
                offsets = np.append(0, np.cumsum(~gone))[block.offsets].astype(np.int32)
                kept = pa.BinaryArray.from_buffers(pa.binary(), len(block), [
                    None, pa.py_buffer(offsets), pa.py_buffer(block.data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(np.diff(block.offsets)),
                     pa.ListArray.from_arrays(pa.array(bounds), pairs), kept], ["id", "n_bytes", "spans", "kept"])

    return source.join(gathered, "id", "left").select("id", "text", "spans") \
        .mapInArrow(cut, f"id {kind}, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary") \
        .withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in earlier documents, and a digest of the rest."""
    found = find_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
