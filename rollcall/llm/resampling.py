"""Draw the documents that look most like a target corpus, by importance resampling.

Every run of words of the chosen lengths is a feature, and features fall into a fixed number of
buckets by their CRC-32. A bucket gains by how much more of the target it holds than of the corpus.
A document's weight is the sum over its features; random noise, fixed by a seed and the id, is added
to it, and the highest scores are drawn. That equals drawing without replacement in proportion to
the exponential of the weight.

A text is read once, whatever the lengths of the features: its words are joined by single spaces
and the CRC of every prefix is kept. The CRC of any run follows from the prefixes before and after
it, because the first one's share is shifted on by a known linear map and cancels out.

Words are runs of letters and digits (any byte above 127 is a letter); A-Z equals a-z. A missing or
empty text has no feature, weighs 0 and is not drawn; nor is a document without an id, which has no
score. Repeated rows are each drawn or not. An empty target gives every bucket its gain all the
same. Only the bucket counts, ``buckets`` rows, reach Spark's driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.ordering import with_position

from .tables import read_table, text_bytes
from .text_blocks import LETTERS_AND_DIGITS, Block, blocks

BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = 2024


@lru_cache(maxsize=1)
def _shifts() -> np.ndarray:
    """For every power of two, what that many zero bytes do to each byte of a CRC-32."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1).astype(np.uint32)
    places = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    maps = [step[places & 255] ^ (places >> 8)]
    while len(maps) < 40:
        maps.append(_shifted(maps[-1], maps[-1]))
    return np.stack(maps)


def _shifted(shift: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return shift[0][crc & 255] ^ shift[1][crc >> 8 & 255] ^ shift[2][crc >> 16 & 255] ^ shift[3][crc >> 24]


def prefix_crcs(data: np.ndarray) -> np.ndarray:
    """The CRC-32 of every prefix of ``data``, the empty one first.

    The bytes are cut into stretches that advance side by side, each from the CRC before it.
    """
    width = max(1, isqrt(len(data)))
    stretches = [data[low:low + width] for low in range(0, len(data), width)]
    before = list(accumulate(stretches[:-1], lambda crc, part: zlib.crc32(part, crc), initial=0))
    state = ~np.array(before[:len(stretches)], np.uint32)
    columns = np.zeros((len(stretches), width), np.uint8)
    columns.ravel()[:len(data)] = data
    columns = np.ascontiguousarray(columns.T)
    step, found = _shifts()[0][0], np.empty(columns.shape, np.uint32)
    for at, column in enumerate(columns):
        state = step[(state ^ column) & 255] ^ (state >> 8)
        found[at] = state
    return np.append(np.uint32(0), ~found.T.ravel()[:len(data)])


def span_crcs(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of bytes, from the CRCs before and after it."""
    gone, length = prefixes[starts], ends - starts
    for power in range(int(length.max(initial=0)).bit_length()):
        longer = np.flatnonzero(length >> power & 1)
        gone[longer] = _shifted(_shifts()[power], gone[longer])
    return prefixes[ends] ^ gone


def feature_buckets(block: Block, lengths: tuple[int, int], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text of each feature, its bucket, number of words of each text)."""
    data, starts, ends, text = block.joined(LETTERS_AND_DIGITS)
    prefixes = prefix_crcs(data)
    texts, found = [], []
    for n in range(lengths[0], lengths[1] + 1):
        first = np.arange(max(0, len(text) - n + 1))
        first = first[text[first] == text[first + n - 1]]
        texts.append(text[first])
        found.append(span_crcs(prefixes, starts[first], ends[first + n - 1]) % np.uint32(buckets))
    return np.concatenate(texts), np.concatenate(found), np.bincount(text, minlength=len(block))


def bucket_counts(texts: DataFrame, text_column: str = "text", lengths: tuple[int, int] = (1, 1),
                  buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, block in blocks(batch.column(0)):
                total += np.bincount(feature_buckets(block, lengths, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["bucket", "n"])

    found = texts.select(text_bytes(text_column)).mapInArrow(run, "bucket int, n bigint") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of each bucket's share of the target over its share of the corpus."""
    buckets = len(corpus)
    of_target = (target + 1.0) * float(corpus.sum() + buckets)
    of_corpus = (corpus + 1.0) * float(target.sum() + buckets)
    return np.floor(1000 * np.log(of_target / of_corpus)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             lengths: tuple[int, int] = (1, 1), buckets: int = BUCKETS, seed: int = SEED,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents that have ``min_words`` words are drawn and ranked from 1, equal
    scores by id; the others have no rank. ``lengths`` are the fewest and most words of a feature.
    """
    gains = bucket_gains(*(bucket_counts(t, text_column, lengths, buckets) for t in (docs, target)))
    kind = docs.schema[id_column].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in blocks(batch.column(1)):
                text, bucket, n_words = feature_buckets(block, lengths, buckets)
                # Sums of whole numbers far below 2**53 are exact in doubles.
                weight = np.bincount(text, gains[bucket], minlength=len(block)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(np.bincount(text, minlength=len(block))),
                     pa.array(weight), pa.array(n_words)], ["id", "n_features", "weight", "n_words"])

    weighed = docs.select(F.col(id_column).alias("id"), text_bytes(text_column)) \
        .mapInArrow(weigh, f"id {kind}, n_features bigint, weight bigint, n_words bigint")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296)))
    scored = weighed.withColumn("score", F.col("weight") + noise) \
        .withColumn("out", F.col("score").isNull() | (F.col("n_words") < min_words)).withColumn("below", -F.col("score"))
    placed = with_position(scored, ["out", "below", "id"], "place")
    draws = placed.where("NOT out").count() * percent // 100
    return placed.select(F.col("id").alias(id_column), "n_features", "weight", "score",
                         F.when(F.col("place") <= draws, F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark's words, and the rank of the tenth that is drawn."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
