"""Predict the language of a text: known words first, character n-grams for the rest.

The model holds, for each language, the log frequency of common words and of character n-grams.
A known word adds its log frequencies; an unseen word falls back to its longest n-grams that are
known, from ``MAX_ORDER`` characters down to one, and adds their mean. The language with the
highest total wins; its posterior probability is the score.

The model is fitted on at most ``max_documents`` labelled texts, picked by a hash of the id. All
their words and n-grams count. Each is stored under a key of ``KEY_BITS`` bits, which bounds the
model's size; two that share a key add up their counts. Texts are read whole. A
null text or one without a letter is ``und`` with score 0, and so is every text if nothing is
labelled. A text in which nothing is known takes the most frequent language and its share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import fold, read_table, text_bytes
from .text_blocks import COUNTING_BLOCK_BYTES, LETTERS_AND_DIGITS, Block, blocks, mix, ranges

MAX_DOCUMENTS = 20_000
KEY_BITS = 21
MAX_ORDER = 4
UNKNOWN = "und"
_WORD = LETTERS_AND_DIGITS.copy()
_WORD[0x30:0x3A] = False


def _grams(block: Block, starts: np.ndarray, ends: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """(word number, hash) of the n-grams of ``order`` characters inside the given words."""
    size = ends - starts
    word = np.repeat(np.arange(len(starts)), size)
    at = ranges(starts, size)
    first_bytes = (block.data[at] & 0xC0) != 0x80
    word, at = word[first_bytes], at[first_bytes]
    # The n-gram ends where the character after its last one begins, or with the word.
    after = np.concatenate([at[order:], np.zeros(min(order, len(at)), np.int64)])
    same = np.concatenate([word[order:] == word[:-order] if len(word) > order else np.zeros(0, bool),
                           np.zeros(min(order, len(at)), bool)])
    last = np.concatenate([word[order - 1:] == word[:len(word) - order + 1],
                           np.zeros(min(order - 1, len(at)), bool)])
    end = np.where(same, after, ends[word])
    return word[last], mix(block.hashes(at[last], end[last]) + np.uint64(order))


def _keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - KEY_BITS)).astype(np.int32)


@dataclass
class LanguageModel:
    """Sorted keys of words and n-grams with one column of log frequencies per language."""

    languages: list[str]
    prior: np.ndarray
    keys: np.ndarray
    logs: np.ndarray

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash's key in the model, -1 for an unknown one."""
        wanted = _keys(hashes)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, at, -1)

    def predict(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """(language number, posterior) for each text of a block."""
        totals = np.tile(np.log(self.prior), (len(block), 1))
        starts, ends = block.words(_WORD)
        if len(starts) and len(self.keys):
            # Equal words are looked up once.
            words, first, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
            starts_of, ends_of = starts[first], ends[first]
            row = self._find(mix(words))
            logs = np.where(row[:, None] >= 0, self.logs[row], 0.0)
            unseen = np.flatnonzero(row < 0)
            for order in range(MAX_ORDER, 0, -1):
                if not len(unseen):
                    break
                word, hashes = _grams(block, starts_of[unseen], ends_of[unseen], order)
                row = self._find(hashes)
                word, row = word[row >= 0], row[row >= 0]
                count = np.bincount(word, minlength=len(unseen))
                for k in range(len(self.languages)):
                    mean = np.bincount(word, self.logs[row, k], minlength=len(unseen)) / np.maximum(count, 1)
                    logs[unseen, k] = mean
                unseen = unseen[count == 0]
            text = block.text_of(starts)
            for k in range(len(self.languages)):
                totals[:, k] += np.bincount(text, logs[which, k], minlength=len(block))
        best = totals.argmax(1)
        return best, 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)


def fit_language_model(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, id_column: str = "doc_id",
                       text_column: str = "text", language_column: str = "lang") -> LanguageModel | None:
    """Count words and n-grams per language on a bounded sample; None if nothing is labelled."""
    labelled = docs.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    chosen = labelled.select(F.col(id_column).alias("id")).where("id IS NOT NULL").distinct() \
        .orderBy(F.xxhash64("id"), "id").limit(max_documents)
    rows = labelled.select(F.col(id_column).alias("id"), F.col(language_column).alias("lang"),
                           text_bytes(text_column).alias("text")) \
        .join(F.broadcast(chosen), "id").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for low, high, block in blocks(batch.column(1), COUNTING_BLOCK_BYTES):
                starts, ends = block.words(_WORD)
                labels, number = np.unique(names[low:high], return_inverse=True)
                lang = number[block.text_of(starts)]
                for order in range(MAX_ORDER + 1):
                    word, hashes = _grams(block, starts, ends, order) if order else (
                        np.arange(len(starts)), mix(block.hashes(starts, ends)))
                    for k, name in enumerate(labels):
                        found, n = np.unique(_keys(hashes[lang[word] == k]), return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(found), pa.string()), pa.array(np.full(len(found), order, np.int32)),
                             pa.array(found), pa.array(n)], ["lang", "level", "key", "n"])

    sizes = rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy("lang").toPandas()
    if sizes.empty:
        return None
    languages = sizes["lang"].tolist()
    # At most 2 ** KEY_BITS rows of small numbers. A key that levels share belongs to the lowest.
    counts = rows.mapInArrow(count, "lang string, level int, key int, n bigint").groupBy("key").agg(
        F.min("level").alias("level"),
        *(F.coalesce(F.sum(F.when(F.col("lang") == name, F.col("n"))), F.lit(0)).cast("float").alias(f"n{i}")
          for i, name in enumerate(languages))).orderBy("key").toPandas()
    keys, level = counts["key"].to_numpy(np.int32), counts["level"].to_numpy()
    logs = counts[[f"n{i}" for i in range(len(languages))]].to_numpy(np.float32)
    for order in np.unique(level):
        here = level == order
        logs[here] = np.log((logs[here] + 0.5) / (logs[here].sum(0, dtype=float) + 0.5 * here.sum()))
    return LanguageModel(languages, (sizes["n"] / sizes["n"].sum()).to_numpy(float), keys, logs)


def identify_language(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``id_column``, ``lang_pred`` and ``score`` of every document."""
    kind = docs.schema[id_column].dataType.simpleString()
    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select(id_column, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            readable = batch.column(1).to_numpy(zero_copy_only=False)
            for low, high, block in blocks(batch.column(2)):
                best, score = model.predict(block)
                good = readable[low:high]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low),
                     pa.array(names[np.where(good, best, len(model.languages))], pa.string()),
                     pa.array(np.where(good, score, 0.0))], ["id", "lang_pred", "score"])

    return docs.select(F.col(id_column).alias("id"), has_letter, text_bytes(text_column)) \
        .mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the ids is held out of the model."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_language(docs, fit_language_model(docs.where(fold("doc_id", 5) != 0)))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
