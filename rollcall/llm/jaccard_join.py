"""Join documents whose word n-grams have a high Jaccard similarity, exactly.

Two sets with a similarity of t or more differ in at most (1 - t) / (1 + t) of their joint size.
The universe of n-grams is therefore cut into more segments than that bound, by hash and anew for
each band of set sizes: similar sets agree on at least one whole segment (pigeonhole).

* Long sets are indexed by the subset of n-grams in each segment. A set that has more segments to
  itself than it may differ in has no partner and is done. The others look for partners in their
  cheapest segments only: those whose subsets are rarest, as many as the bound asks for.
* Short sets would have many empty segments, which unrelated sets share. Where a set may differ
  from a partner by one n-gram, the whole set is one segment, indexed by itself and by its
  one-deletion neighbourhood. Where it may differ by more, each n-gram is a segment.
* Sets of one to three n-grams can only be linked with equal ones and need no search.

Sets that share a wanted segment form a candidate family. Families are compared whole, in blocks
of bounded size, with exact n-gram counts, so no link is lost and no pair is written out. Equal
sets are one class throughout: a thousand copies cost as much as one.

Words are runs of bytes that are not ASCII white space; A-Z equals a-z. A document with fewer
words than an n-gram is one n-gram of all its words. Missing and wordless texts have an empty
set; they and documents without an id are linked with nothing. Rows that repeat an id are each
reported. N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators.core import broadcast_if_small

from .components import connected_components
from .tables import Workspace, read_table, text_bytes
from .text_blocks import SPACE, Block, blocks, lists, mix, ranges

WORDS = 5
PERCENT = 80
# Bands hold sets of 2**band n-grams up to twice as many; those below this one are short.
FIRST_LONG_BAND = 5
# Largest number of sets, and about the n-grams, in a block of a family.
BLOCK_SETS = 256
BLOCK_GRAMS = 1 << 21


def shingle_sets(block: Block, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(distinct n-gram hashes of all texts, sorted within each text, number for each text)."""
    starts, ends = block.words(~SPACE)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(block), np.int64)
    word, text = block.hashes(starts, ends), block.text_of(starts)
    count = np.bincount(text, minlength=len(block))
    width = np.minimum(count, words)
    grams = np.where(count, count - width + 1, 0)
    at = ranges(np.cumsum(count) - count, grams)
    owner = np.repeat(np.arange(len(block)), grams)
    width = width[owner]
    value = width.astype(np.uint64)
    for k in range(words):
        value = np.where(width > k, mix(value) + word[np.minimum(at + k, len(word) - 1)], value)
    value = mix(value)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.bincount(owner[new], minlength=len(block))


def set_hashes(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 63-bit hash of each set."""
    sums, ends = np.append(np.uint64(0), np.cumsum(mix(grams))), np.cumsum(counts)
    return mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)) >> np.uint64(1)


def _most_apart(size: np.ndarray, percent: int) -> np.ndarray:
    """The most n-grams by which a set of this size may differ from a partner."""
    return (100 - percent) * (size + size * 100 // percent) // (100 + percent)


def signatures(grams: np.ndarray, counts: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, ...]:
    """(set number, role, key, spare) of every indexed subset.

    A set takes part in its own band (role 0) and, if a smaller partner may lie in the band
    below, in that one too (role 1). ``spare`` is the number of segments that it can do without.
    """
    out = []
    band = np.floor(np.log2(np.maximum(counts, 1))).astype(np.int64)
    for role in (0, 1):
        in_band = band - role
        apart = _most_apart(2 ** (in_band + 1) - 1, percent)  # for any set of the band
        takes_part = (counts * percent <= 100 * (2 ** band - 1)) & (band > 0) if role else counts > 0
        chosen = np.flatnonzero(takes_part & (apart > 0))
        size, in_band, apart = counts[chosen], in_band[chosen], apart[chosen]
        by_deletion = (in_band < FIRST_LONG_BAND) & (apart == 1)
        by_gram = (in_band < FIRST_LONG_BAND) & (apart > 1)
        # Long sets get segments to spare, so that they can choose.
        pieces = np.where(by_deletion, 1, np.where(by_gram, size, np.where(in_band < 7, 2 * apart + 2, 3 * apart // 2 + 2)))
        owner = np.repeat(np.arange(len(chosen)), size)
        gram = grams[ranges((np.cumsum(counts) - counts)[chosen], size)]
        segment = np.where(by_gram[owner], ranges(np.zeros(len(chosen), np.int64), size),
                           ((gram >> np.uint64(16)) % pieces[owner].astype(np.uint64)).astype(np.int64))
        place = (np.cumsum(pieces) - pieces)[owner] + segment
        order = np.argsort(place, kind="stable")
        place, gram, owner = place[order], gram[order], owner[order]
        held = np.bincount(place, minlength=pieces.sum())
        sums = np.append(np.uint64(0), np.cumsum(mix(gram)))[np.append(0, np.cumsum(held))]
        subset = sums[1:] - sums[:-1]
        of = np.repeat(np.arange(len(chosen)), pieces)
        number = np.where(by_gram[of], 0, ranges(np.zeros(len(chosen), np.int64), pieces))
        salt = mix((in_band[of].astype(np.uint64) << np.uint64(40)) + number.astype(np.uint64))
        full = np.bincount(of, held > 0, minlength=len(chosen)).astype(np.int64)
        spare = np.where(by_deletion, 0, full - _most_apart(size, percent) - 1)
        whole = held > 0
        out.append((chosen[of[whole]], np.full(whole.sum(), role), mix(subset[whole] + salt[whole]), spare[of[whole]]))
        less = by_deletion[owner]
        out.append((chosen[owner[less]], np.full(less.sum(), role),
                    mix(subset[place[less]] - mix(gram[less]) + salt[place[less]]), spare[owner[less]]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _link_blocks(left: tuple, right: tuple | None, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set, smallest set it is linked with here, number of linked documents) for one block pair."""
    ids, grams, counts, copies = left if right is None else (np.concatenate(x) for x in zip(left, right))
    n, cut = len(ids), 0 if right is None else len(left[0])
    owner = np.repeat(np.arange(n), counts)
    _, column, seen = np.unique(grams, return_inverse=True, return_counts=True)
    shared = seen > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n - cut, n if right is None else cut), np.float32)
    step = 4096
    for low in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [low, low + step])
        present = np.zeros((n, step), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        common += present[cut:] @ (present if right is None else present[:cut]).T
    size = counts.astype(np.float64)
    both = size[cut:, None] + (size if right is None else size[:cut])[None]
    common = common.astype(np.float64)  # single precision is exact for the counts, not for their multiples
    near = 100 * common >= percent * (both - common)
    linked = np.zeros((n, n), bool)
    if right is None:
        linked = near & ~np.eye(n, dtype=bool)
    else:
        linked[cut:, :cut] = near
        linked |= linked.T
    label = ids.copy()
    while True:
        lower = np.minimum(label, np.where(linked, label[None], np.iinfo(np.int64).max).min(1))
        if (lower == label).all():
            break
        label = lower
    return ids, label, linked @ copies


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Per document: its id, ``n_shingles``, ``component_id``, ``n_links`` and ``text_hash``.

    ``component_id`` is the smallest id that can be reached by links, its own included;
    ``n_links`` counts the other documents with a similarity of ``percent`` or more.
    ``text_hash`` is ``xxhash64`` of the text, to tell rows apart that share an id.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100: below that, segments stop telling sets apart")
    work = Workspace(docs.sparkSession, "jaccard-join")
    source = docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"),
                         F.xxhash64(text_column).alias("text_hash"))
    kind = docs.schema[id_column].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in blocks(batch.column(1)):
                grams, counts = shingle_sets(block, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), batch.column(2).slice(low, high - low), pa.array(counts),
                     pa.array(set_hashes(grams, counts).view(np.int64))], ["id", "text_hash", "n", "class"])

    members = work.store(source.mapInArrow(measure, f"id {kind}, text_hash bigint, n bigint, class bigint"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()  # each task indexes a set once, however many copies it reads
        for batch in batches:
            for _, _, block in blocks(batch.column(1)):
                grams, counts = shingle_sets(block, words)
                name = set_hashes(grams, counts)
                new = np.zeros(len(name), bool)
                for i in np.unique(name, return_index=True)[1]:
                    new[i] = int(name[i]) not in met
                met.update(name[new].tolist())
                grams = grams[np.repeat(new, counts)]
                name, counts = name[new], counts[new]
                which, role, key, spare = signatures(grams, counts, percent)
                node = (name[which] << np.uint64(1)) | role.astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(node.view(np.int64)), pa.array(spare, pa.int32())],
                    ["key", "node", "spare"])

    keyed = source.where("id IS NOT NULL").mapInArrow(index, "key bigint, node bigint, spare int")
    same = Window.partitionBy("key")
    shared = keyed.withColumn("least", F.min("node").over(same)).withColumn("most", F.max("node").over(same)) \
        .withColumn("cost", F.count("*").over(same)).where("least < most") \
        .groupBy("key", "node").agg(F.first("spare").alias("spare"), F.first("cost").alias("cost"))
    shared = work.store(shared)
    # A set needs as many more segments as its private ones fall short of the bound: the cheapest.
    cheapest = Window.partitionBy("node").orderBy("cost", "key")
    ranked = shared.withColumn("place", F.row_number().over(cheapest)) \
        .withColumn("wanted", F.count("*").over(Window.partitionBy("node")) - F.greatest("spare", F.lit(0)))
    open_sets = work.store(ranked.where("wanted > 0").select(
        "key", F.shiftrightunsigned("node", 1).alias("class"), (F.col("place") <= F.col("wanted")).alias("probe")))
    work.drop(shared)
    meeting = open_sets.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("z"), F.max("probe").alias("probe")) \
        .where("probe AND a < z").select("key", "a")
    families = connected_components(open_sets.join(meeting, "key").select("a", F.col("class").alias("b")), work)

    classes = members.where("id IS NOT NULL AND n > 0").groupBy("class") \
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("n").alias("n"))
    placed = families.withColumnRenamed("node", "class").join(classes, "class")
    parts = placed.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_GRAMS)).alias("parts"))
    placed = work.store(placed.join(parts, "component")
                        .withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts"))))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in blocks(batch.column(1)):
                grams, counts = shingle_sets(block, words)
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [
                    None, pa.py_buffer(8 * np.append(0, np.cumsum(counts)).astype(np.int64)), pa.py_buffer(grams)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_hashes(grams, counts).view(np.int64)), packed.cast(pa.binary())], ["class", "grams"])

    first_ids = broadcast_if_small(placed.select(F.col("first").alias("id")))
    sets = source.join(first_ids, "id", "left_semi").select("id", "text") \
        .mapInArrow(fetch, "class bigint, grams binary").dropDuplicates(["class"])
    packs = work.store(placed.join(sets, "class").groupBy("component", "part", "parts").agg(
        F.collect_list(F.struct("class", "copies", "grams")).alias("sets")))
    other = packs.where("parts > 1").select("component", F.col("part").alias("other"), F.col("sets").alias("others"))
    nothing = F.lit(None).cast(packs.schema["sets"].dataType)
    pairs = packs.select("sets", nothing.alias("others")).union(
        packs.join(other, "component").where("part < other").select("sets", "others"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def unpack(column: pa.Array, row: int) -> tuple | None:
            if not column[row].is_valid:
                return None
            sets = column[row].values
            packed = sets.field("grams").to_pylist()
            return (sets.field("class").to_numpy(), np.frombuffer(b"".join(packed), np.uint64),
                    np.array([len(x) // 8 for x in packed]), sets.field("copies").to_numpy())

        for batch in batches:
            for row in range(batch.num_rows):
                found = _link_blocks(unpack(batch.column(0), row), unpack(batch.column(1), row), percent)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b", "n"])

    links = work.store(pairs.mapInArrow(compare, "a bigint, b bigint, n bigint"))
    groups = connected_components(links, work)
    degree = links.groupBy("a").agg(F.sum("n").alias("links"))
    joined = classes.join(groups, classes["class"] == groups["node"], "left") \
        .join(degree, classes["class"] == degree["a"], "left") \
        .select("class", "first", "copies", F.coalesce("component", "class").alias("component"), "links")
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    joined = work.store(joined.join(smallest, "component").select(
        "class", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    result = members.join(joined, "class", "left")
    linked = F.col("id").isNotNull() & (F.col("n") > 0)
    return result.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                         F.when(linked, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
                         F.when(linked, F.col("n_links")).otherwise(0).alias("n_links"), "text_hash")


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, without those linked to a smaller id.

    Of rows that repeat both id and text one stays. Rows without an id all stay.
    """
    found = Workspace(docs.sparkSession, "one-of-each").store(
        similar_documents(docs, id_column=id_column, text_column=text_column))
    gone = found.where(F.col("component_id") < F.col(id_column)).select(F.col(id_column).alias("id"), "text_hash").distinct()
    again = found.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id"), "text_hash") \
        .agg(F.count("*").alias("n")).where("n > 1").drop("n")

    def among(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        same = (rows[id_column] == keys["id"]) & (F.xxhash64(rows[text_column]) == keys["text_hash"])
        return rows.join(keys, same, how)

    kept = among(docs, broadcast_if_small(gone), "left_anti")
    if again.isEmpty():
        return kept
    again = broadcast_if_small(again)
    return among(kept, again, "left_anti").union(
        among(kept, again, "left_semi").dropDuplicates([id_column, text_column]))


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component and number of links of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents")).drop("text_hash")
