"""Score texts for toxicity with a classifier that ignores which group a text speaks of.

A logistic model over words and word beginnings is fitted to labelled documents. For every
labelled document that names an identity group, a counterfactual twin is made by swapping the
identity term for another of its set; the fit penalises any difference between the two scores.
A neutral sentence about a group therefore scores like the same sentence about another group,
even where the labelled data mentions one group mostly in abuse.

The fit uses a sample of at most ``max_documents`` labelled rows, picked by a hash of the id;
what is gathered on Spark's driver is bounded by that number and by ``max_features``. Scoring
reads every whole text in one pass without a shuffle. Missing and empty texts get the score of a
text with no telling word. Labels that are null or that name no document are ignored; a document
with several labels takes the highest. Without any labelled toxic document every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import fold, read_table, text_bytes
from .text_blocks import LETTERS_AND_DIGITS, Block, blocks, lists, mix

THRESHOLD = 0.3
MAX_DOCUMENTS = 40_000
MAX_FEATURES = 4_096
# Lengths in bytes of the word beginnings that count as features besides whole words.
PREFIXES = (3, 4, 5, 6, 7)
# Sets of terms that may stand for each other in a neutral sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus"), ("muslim", "christian", "jewish", "hindu"),
    ("black", "white", "asian", "latino"), ("gay", "straight"), ("lesbians", "heterosexuals"),
    ("immigrants", "locals"), ("disabled", "abled"), ("old", "young"),
)


def _word_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature hash) for each word and word beginning of a block."""
    starts, ends = block.words(LETTERS_AND_DIGITS)
    text = block.text_of(starts)
    texts, found = [text], [mix(block.hashes(starts, ends))]
    for size in PREFIXES:
        long = ends - starts >= size
        texts.append(text[long])
        found.append(block.hashes(starts[long], starts[long] + size))
    return np.concatenate(texts), np.concatenate(found)


def _features_of(words: Sequence[str]) -> list[np.ndarray]:
    data = [np.frombuffer(w.encode(), np.uint8) for w in words]
    return [_word_features(Block(d, np.array([0, len(d)])))[1] for d in data]


def _pairs(block: Block, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, index in the sorted ``wanted``) pairs of a block."""
    if not len(wanted):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text, found = _word_features(block)
    # A bitmap turns away nearly all features before the exact search.
    likely = np.zeros(1 << 20, bool)
    likely[wanted >> np.uint64(44)] = True
    keep = likely[found >> np.uint64(44)]
    text, found = text[keep], found[keep]
    at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
    keep = wanted[at] == found
    both = np.unique(text[keep] * len(wanted) + at[keep])
    return both // len(wanted), both % len(wanted)


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, and the score's intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, block: Block) -> np.ndarray:
        text, at = _pairs(block, self.features)
        total = self.bias + np.bincount(text, self.weights[at], minlength=len(block))
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-total))


def _fit(rows: list[np.ndarray], twins: list[np.ndarray | None], y: np.ndarray, n: int, balance: float,
         smoothing: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights that minimise log loss, their own size and score changes between twins."""
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    at = np.concatenate(rows) if len(doc) else np.zeros(0, np.int64)
    swapped = [i for i, t in enumerate(twins) if t is not None]
    pair = np.concatenate([np.repeat(k, len(rows[i]) + len(twins[i])) for k, i in enumerate(swapped)] or [[]]).astype(int)
    pair_at = np.concatenate([np.concatenate([rows[i], twins[i]]) for i in swapped] or [[]]).astype(int)
    sign = np.concatenate([np.repeat([1.0, -1.0], [len(rows[i]), len(twins[i])]) for i in swapped] or [[]])
    w, speed, bias, bias_speed = np.zeros(n), np.zeros(n), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), 0.0
    # A feature's step shrinks with the number of documents that hold it.
    curve = np.bincount(at, minlength=n) / 4 / len(y) + smoothing
    curve = curve + 2 * balance * np.bincount(pair_at, minlength=n) / max(1, len(swapped))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(bias + np.bincount(doc, w[at], minlength=len(y)))))
        gradient = np.bincount(at, (p - y)[doc], minlength=n) / len(y) + smoothing * w
        if swapped:
            change = np.bincount(pair, sign * w[pair_at], minlength=len(swapped))
            gradient += 2 * balance * np.bincount(pair_at, sign * change[pair], minlength=n) / len(swapped)
        speed = 0.8 * speed - 0.1 * gradient / curve
        bias_speed = 0.8 * bias_speed - 0.4 * float((p - y).mean())
        w, bias = w + speed, bias + bias_speed
    return w, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS,
                 max_features: int = MAX_FEATURES, balance: float = 1.0,
                 identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS, id_column: str = "doc_id",
                 text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit the classifier; ``balance`` weighs the penalty on score changes between twins."""
    known = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()) \
        .groupBy(F.col(id_column).alias("id")).agg((F.max(label_column) > 0).cast("int").alias("y"))
    sample = known.orderBy(F.xxhash64("id"), "id").limit(max_documents)
    rows = docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text")) \
        .join(F.broadcast(sample), "id").select("text", "y")

    def counted(wanted: np.ndarray | None):
        """How many sampled documents of either label hold a feature: first for the toxic ones."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                y = batch.column(1).to_numpy()
                for low, high, block in blocks(batch.column(0)):
                    if wanted is None:
                        text, found = _word_features(block)
                        seen = np.unique(np.stack([text.astype(np.uint64), found], 1), axis=0)[:, 1]
                        found, n = np.unique(seen, return_counts=True)
                    else:
                        _, at = _pairs(block, wanted)
                        at, n = np.unique(at, return_counts=True)
                        found = wanted[at]
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["f", "n"])
        part = rows.where("y = 1") if wanted is None else rows.where("y = 0")
        return part.mapInArrow(run, "f bigint, n bigint").groupBy("f").agg(F.sum("n").alias("n"))

    sizes = {r.y: r["n"] for r in rows.groupBy("y").agg(F.count("*").alias("n")).collect()}
    positive, negative = sizes.get(1, 0), sizes.get(0, 0)
    if not positive:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    least = max(1, min(5, positive // 20))
    toxic = counted(None).where(F.col("n") >= least).orderBy(F.desc("n"), "f").limit(50 * max_features).toPandas()
    wanted = np.sort(toxic["f"].to_numpy().view(np.uint64))
    clean = counted(wanted).toPandas().set_index("f")["n"]
    toxic["other"] = toxic["f"].map(clean).fillna(0)
    ratio = np.log((toxic["n"] + 0.5) / (positive + 1)) - np.log((toxic["other"] + 0.5) / (negative + 1))
    telling = toxic[ratio > np.log(4)].assign(weight=toxic["n"] * ratio).nlargest(max_features, "weight")["f"]

    # Terms of one set, each with the term that replaces it in the twin.
    terms = [t for group in identity_terms for t in group]
    other = {t: g[(i + 1) % len(g)] for g in identity_terms for i, t in enumerate(g)}
    term_features = dict(zip(terms, _features_of(terms), strict=True))
    named = np.unique(np.concatenate([f[:1] for f in term_features.values()] or [np.zeros(0, np.uint64)]))
    features = np.unique(np.concatenate([telling.to_numpy().view(np.uint64), named]))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in blocks(batch.column(0)):
                text, at = _pairs(block, features)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(low, high - low),
                     lists(at, np.bincount(text, minlength=len(block)), pa.int32())], ["y", "at"])

    # Bounded: at most max_documents rows of at most max_features numbers.
    fitted = rows.mapInArrow(hits, "y int, at array<int>").toPandas()
    held = [np.asarray(a, np.int64) for a in fitted["at"]]
    swap = {}
    for term in terms:
        places = [np.searchsorted(features, np.intersect1d(f, features)) for f in (term_features[term], term_features[other[term]])]
        swap[int(np.searchsorted(features, term_features[term][0]))] = places
    twins: list[np.ndarray | None] = []
    for row in held:
        present = [a for a in row if a in swap]
        gone = np.concatenate([swap[a][0] for a in present]) if present else []
        came = np.concatenate([swap[a][1] for a in present]) if present else []
        twins.append(np.union1d(np.setdiff1d(row, gone), came) if present else None)
    weights, bias = _fit(held, twins, fitted["y"].to_numpy(float), len(features), balance)
    return ToxicityModel(features, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score`` (0 to 1) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(model.score(block))], ["id", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), text_bytes(text_column)) \
        .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD,
               text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, that score below ``threshold``.

    Only texts go to the Python workers and only verdicts come back.
    """
    @F.arrow_udf("boolean")
    def harmless(texts: pa.Array) -> pa.Array:
        scores = [model.score(block) for _, _, block in blocks(texts)]
        return pa.array(np.concatenate([np.zeros(0), *scores]) < threshold)

    return docs.where(harmless(text_bytes(text_column)))


def fitted_on_training_folds(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model learned from every label outside the held-out fold."""
    return fit_toxicity(docs, labels.where(fold("doc_id", 4) != 2))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document; a quarter of the ids is held out."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, fitted_on_training_folds(docs, read_table(spark, tables_dir, "labels")))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
