"""Encode texts into SentencePiece ids by suffix-array matching, and decode them again.

For each batch of text a task indexes the distinct words in a suffix array and binary-searches
every piece of the vocabulary in it. The ranges found are edges: a piece, where it starts and
where it ends. The edges are sorted by position and relaxed from left to right: an edge settles
the end it reaches if its piece may follow the piece that settled its start. In a byte-pair
vocabulary exactly one edge does so for each position, and the path back from a word's end is
the word's encoding, equal to the SentencePiece library's.

The vocabulary is a byte-pair model with byte fallback, an identity normaliser and a leading
space. Characters outside it become byte pieces. A missing text has null ids, an empty text an
empty list. Decoding gives back the exact text, save that the model writes U+2581, its sign for
a space, as a space.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table
from .text_blocks import Block, blocks, lists, ranges

MODEL_FILE = "piece_bpe_32k.model"
SPACE_SIGN = "▁"
# Word encodings that a task keeps for its next batches; beyond it, it starts afresh.
KNOWN_WORDS = 500_000
# Ids that are decoded at a time, unless one text has more.
DECODED_IDS = 500_000
# Words of more bytes are cut where no piece reaches across, so unbroken text is many short words.
LONG_WORD = 48
_WIDTH = np.int64(1) << 20


class PieceModel:
    """A byte-pair vocabulary as arrays: the bytes of the pieces and how they merge."""

    def __init__(self, path: str):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = source.get_piece_size()
        names = [source.id_to_piece(i) for i in range(self.size)]
        special = [source.is_control(i) or source.is_unknown(i) or source.is_unused(i) for i in range(self.size)]
        self.byte_ids = np.zeros(256, np.int32)
        texts: list[bytes] = []
        by_name: dict[str, int] = {}
        for i, name in enumerate(names):
            if source.is_byte(i):
                value = int(name[3:5], 16)
                self.byte_ids[value] = i
                texts.append(bytes([value]))
            elif special[i]:
                texts.append(b"")
            else:
                by_name[name] = i
                texts.append(name.replace(SPACE_SIGN, " ").encode())
        # Pieces merge in the order of their scores; a single character takes no merge.
        score = np.array([source.get_score(i) for i in range(self.size)])
        self.rank = np.zeros(self.size, np.int64)
        self.rank[np.argsort(-score, kind="stable")] = np.arange(1, self.size + 1)
        joins: dict[int, int] = {}
        self.left, self.right = np.full(self.size, -1), np.full(self.size, -1)
        for name, i in by_name.items():
            if len(name) == 1:
                self.rank[i] = 0
            for cut in range(1, len(name)):
                a, b = by_name.get(name[:cut]), by_name.get(name[cut:])
                if a is not None and b is not None:
                    joins[a * int(_WIDTH) + b] = i
        whole = []
        for name, i in by_name.items():
            halves = self._last_merge([by_name.get(c, -1) for c in name], joins)
            if halves is not None:
                self.left[i], self.right[i] = halves
                whole.append(i)
        self.join_keys = np.array(sorted(joins), np.int64)
        self.join_ids = np.array([joins[int(k)] for k in self.join_keys], np.int64)
        # Turns away nearly all pairs that don't merge before they are searched for.
        self.join_filter = np.zeros(1 << 22, bool)
        self.join_filter[self._slot(self.join_keys)] = True
        self.lengths = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.depth = 8 * -(-int(self.lengths.max()) // 8)
        # The pieces that merging can produce, as search keys: no text is between low and high.
        self.pieces = np.array(whole)
        keys = np.array([texts[i] for i in whole], f"S{self.depth}")
        # Characters that some piece holds side by side. Between any others a text can be cut.
        pairs = sorted({name[k:k + 2].replace(SPACE_SIGN, " ").encode() for name in by_name for k in range(len(name) - 1)})
        ends = np.cumsum([len(x) for x in pairs])
        together = Block(np.frombuffer(b"".join(pairs), np.uint8), np.append(0, ends), lower=False)
        self.neighbours = np.sort(together.hashes(together.offsets[:-1], ends))
        self.low = keys
        self.high = np.array([texts[i].ljust(self.depth, b"\xff") for i in whole], f"S{self.depth}")

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def _last_merge(self, parts: list[int], joins: dict[int, int]) -> tuple[int, int] | None:
        """The two pieces that merge last when this piece is built; None if it never is."""
        if len(parts) == 1:
            return -1, -1
        while len(parts) > 2:
            options = [(self.rank[joins[k]], at) for at, k in enumerate(
                a * int(_WIDTH) + b for a, b in zip(parts, parts[1:])) if k in joins]
            if not options:
                return None
            at = min(options)[1]
            parts[at:at + 2] = [joins[parts[at] * int(_WIDTH) + parts[at + 1]]]
        return (parts[0], parts[1]) if parts[0] * int(_WIDTH) + parts[1] in joins else None

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the text of pieces a and b, merged from scratch, ends as just these two.

        Goes back in time, undoing the later of the two sides' merges. The pair is broken if at
        some moment the pieces that touched would have merged before the merge undone last.
        """
        good = np.ones(len(a), bool)
        live = np.arange(len(a))
        limit = np.full(len(a), np.iinfo(np.int64).max)
        a, b = a.copy(), b.copy()
        while len(live):
            key = a * _WIDTH + b
            broken = self.join_filter[self._slot(key)]
            maybe = np.flatnonzero(broken)
            at = np.minimum(np.searchsorted(self.join_keys, key[maybe]), len(self.join_keys) - 1)
            broken[maybe] = (self.join_keys[at] == key[maybe]) & (self.rank[self.join_ids[at]] < limit[maybe])
            good[live[broken]] = False
            ra, rb = self.rank[a], self.rank[b]
            undo_left = ra > rb
            # Of equal merges the left one comes first, so a tie breaks only the right side's.
            limit = np.where(undo_left, ra, rb + 1)
            stay = ~broken & (np.maximum(ra, rb) > 0)
            a = np.where(undo_left, self.right[a], a)[stay]
            b = np.where(undo_left, b, self.left[b])[stay]
            live, limit = live[stay], limit[stay]
        return good

    def _edges(self, words: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every occurrence of every piece, from a suffix array."""
        n, depth = len(words.data), self.depth
        padded = np.concatenate([words.data, np.zeros(depth + 8, np.uint8)])
        # Suffixes as big-endian numbers, eight bytes at a time, cut off at the word's end.
        left = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(n)
        eight = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(">u8").ravel().astype(np.uint64)
        masks = np.array([0, *((1 << 64) - (1 << 8 * (8 - k)) for k in range(1, 9))], np.uint64)
        columns = [eight[8 * c:8 * c + n] & masks[np.clip(left - 8 * c, 0, 8)] for c in range(depth // 8)]
        order = np.lexsort([c for c in columns[::-1] if c.any()])
        columns = np.stack(columns, 1).astype(">u8")
        suffixes = columns[order].view(f"S{depth}").ravel()
        low = np.searchsorted(suffixes, self.low, "left")
        count = np.searchsorted(suffixes, self.high, "right") - low
        start, piece = order[ranges(low, count)], np.repeat(self.pieces, count)
        return start, start + self.lengths[piece], piece

    def encode_words(self, words: Block) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words end to end, number of ids of each word)."""
        n = len(words.data)
        word_start = np.repeat(words.offsets[:-1], np.diff(words.offsets))
        start, end, piece = self._edges(words)
        # A character that is no piece stands alone, as one byte piece per byte.
        leads = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), n)
        known = np.zeros(n, bool)
        known[start[self.rank[piece] == 0]] = True
        alone = np.flatnonzero(~known[leads[:-1]])
        chosen = np.full(n, -1)
        raw = ranges(leads[alone], leads[alone + 1] - leads[alone])
        chosen[raw] = self.byte_ids[words.data[raw]]
        start = np.concatenate([start, leads[alone]])
        end = np.concatenate([end, leads[alone + 1]])
        piece = np.concatenate([piece, np.full(len(alone), -1)])

        # Relax the edges of all words together, by their distance from the word's start.
        place = start - word_start[start]
        place = place.astype(np.min_scalar_type(int(place.max(initial=0))))
        order = np.argsort(place, kind="stable")
        start, end, piece, place = start[order], end[order], piece[order], place[order]
        last, came_from = np.full(n + 1, -1), np.zeros(n + 1, np.int64)
        bounds = np.searchsorted(place, np.arange(int(place[-1]) + 2 if len(place) else 1))
        for low, high in zip(bounds[:-1], bounds[1:]):
            s, e, p = start[low:high], end[low:high], piece[low:high]
            before = last[s] if low else np.full(len(s), -1)
            fits = np.ones(len(s), bool)
            touch = np.flatnonzero((before >= 0) & (p >= 0))
            fits[touch] = self.may_follow(before[touch], p[touch])
            last[e[fits]], came_from[e[fits]] = p[fits], s[fits]

        at = words.offsets[1:][np.diff(words.offsets) > 0]
        while len(at):
            begin = came_from[at]
            merged = last[at] >= 0
            chosen[begin[merged]] = last[at[merged]]
            at = begin[begin > word_start[begin]]
        used = np.flatnonzero(chosen >= 0)
        return chosen[used], np.bincount(words.text_of(used), minlength=len(words))


class Encoder:
    """Encodes blocks of text and remembers the words it has met."""

    def __init__(self, model: PieceModel, known_words: int = KNOWN_WORDS):
        self.model, self.known_words = model, known_words
        self._forget()

    def _forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _cuts(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where a long word can be cut: between characters that no piece holds side by side."""
        long = np.flatnonzero(ends - starts > LONG_WORD)
        at = ranges(starts[long], ends[long] - starts[long])
        word = np.repeat(long, ends[long] - starts[long])
        lead = (block.data[at] & 0xC0) != 0x80
        at, word = at[lead], word[lead]
        after = np.minimum(np.append(at[1:], len(block.data)), ends[word])
        inner = np.flatnonzero(word[1:] == word[:-1]) + 1
        pairs = block.hashes(at[inner - 1], after[inner])
        known = self.model.neighbours
        found = known[np.minimum(np.searchsorted(known, pairs), len(known) - 1)]
        return at[inner[found != pairs]]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts end to end, number of ids of each text)."""
        n = len(block.data)
        if not n:
            return np.zeros(0, np.int32), np.zeros(len(block), np.int64)
        # No piece has a space after another character, so words with the spaces before them
        # are encoded on their own.
        space = block.data == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], n)
        if (ends - starts > LONG_WORD).any():
            begins[self._cuts(block, starts, ends)] = True
            starts = np.flatnonzero(begins)
            ends = np.append(starts[1:], n)
        keys, first, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > self.known_words:
            self._forget()
        new = first[~np.isin(keys, self.keys, assume_unique=True)]
        if len(new):
            size = ends[new] - starts[new]
            words = Block(block.data[ranges(starts[new], size)], np.append(0, np.cumsum(size)), lower=False)
            ids, counts = self.model.encode_words(words)
            added = block.hashes(starts[new], ends[new])
            self.slots = np.append(self.slots, len(self.counts) + np.arange(len(new)))
            self.keys = np.append(self.keys, added)
            order = np.argsort(self.keys)
            self.keys, self.slots = self.keys[order], self.slots[order]
            self.ids, self.counts = np.append(self.ids, ids.astype(np.int32)), np.append(self.counts, counts)
        word = self.slots[np.searchsorted(self.keys, keys)][which]
        counts = self.counts[word]
        ids = self.ids[ranges((np.cumsum(self.counts) - self.counts)[word], counts)]
        per_text = np.bincount(block.text_of(starts), counts, minlength=len(block)).astype(np.int64)
        return ids, per_text


@lru_cache(maxsize=1)
def _encoder(shared: Broadcast) -> Encoder:
    """One encoder for each worker process, so that its tasks share the words they have met."""
    return Encoder(shared.value)


def _encoded(batches: Iterator[pa.RecordBatch], shared: Broadcast, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The batches with the ids of each text in the place of the last column."""
    encoder = _encoder(shared)
    for batch in batches:
        texts = batch.column(len(names) - 1)
        missing = texts.is_null().to_numpy(zero_copy_only=False)
        for low, high, block in blocks(texts, lower=False):
            ids, counts = encoder.encode(block)
            kept = [column.slice(low, high - low) for column in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, lists(ids, counts, pa.int32(), missing[low:high])], names)


def _decode(known: PieceModel, column: pa.ListArray) -> pa.Array:
    ids = column.flatten().to_numpy()
    length = known.lengths[ids]
    data = known.bytes[ranges(known.starts[ids], length)]
    counts = column.value_lengths().fill_null(0).to_numpy()
    ends = np.append(0, np.cumsum(length))[np.append(0, np.cumsum(counts))]
    # Each text was given one space to begin with.
    inner = np.ones(len(data), bool)
    inner[ends[:-1][np.diff(ends) > 0]] = False
    offsets = np.append(0, np.cumsum(inner))[ends]
    texts = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(column), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inner])])
    return pc.if_else(column.is_null(), None, texts).cast(pa.binary())


def _decoded(batches: Iterator[pa.RecordBatch], shared: Broadcast, at: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The first columns of the batches, and as the last one the texts of the ids in column ``at``."""
    for batch in batches:
        total = np.append(0, np.cumsum(batch.column(at).value_lengths().fill_null(0).to_numpy()))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(total, total[low] + DECODED_IDS, "right")) - 1)
            part = batch.slice(low, min(high, batch.num_rows) - low)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:len(names) - 1], _decode(shared.value, part.column(at))], names)
            low = high


def encode_texts(docs: DataFrame, model: PieceModel, keep: tuple[str, ...] = ("doc_id",),
                 text_column: str = "text", ids_column: str = "piece_ids", decoded_column: str | None = None) -> DataFrame:
    """The columns ``keep`` and the ids of each text.

    With ``decoded_column`` the same tasks decode the ids again, as :func:`decode_texts` does. One
    Python worker for each task then does both.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = F.col(text_column).cast("string")
    led = F.when(text == "", "").otherwise(F.concat(F.lit(" "), F.replace(text, F.lit(SPACE_SIGN), F.lit(" "))))
    source = docs.select(*keep, led.cast("binary").alias(ids_column))
    names = [*keep, ids_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encoded(batches, shared, names)
        return _decoded(encoded, shared, len(keep), [*names, decoded_column]) if decoded_column else encoded

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1]] + [f"`{ids_column}` array<int>"]
    if not decoded_column:
        return source.mapInArrow(run, ", ".join(kinds))
    return source.mapInArrow(run, ", ".join([*kinds, f"`{decoded_column}` binary"])) \
        .withColumn(decoded_column, F.col(decoded_column).cast("string"))


def decode_texts(encoded: DataFrame, model: PieceModel, keep: tuple[str, ...] = ("doc_id",),
                 ids_column: str = "piece_ids", text_column: str = "text") -> DataFrame:
    """The columns ``keep`` (the ids may be one of them) and the text that each list of ids stands for."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    source = encoded.select(*dict.fromkeys([*keep, ids_column]))
    at = source.columns.index(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(batches, shared, at, [*keep, text_column])

    kinds = [f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep]
    decoded = source.mapInArrow(run, ", ".join([*kinds, f"`{text_column}` binary"]))
    return decoded.withColumn(text_column, F.col(text_column).cast("string"))


def default_model() -> PieceModel:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encoded_and_decoded(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Ids of every document and whether decoding them gives back its text."""
    text = F.replace(F.col("text").cast("string"), F.lit(SPACE_SIGN), F.lit(" "))
    marked = docs.select("doc_id", "text", F.xxhash64(text).alias("before"))
    again = encode_texts(marked, model, ("doc_id", "before"), decoded_column="text")
    return again.select("doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"), "piece_ids",
                        (F.xxhash64("text") == F.col("before")).alias("round_trip"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, each decoded again to prove the round trip."""
    return encoded_and_decoded(read_table(spark, tables_dir, "documents"), default_model())
