"""Quality scores for documents, learned from labelled ones.

Words get vectors by random indexing: every word has a fixed sparse random
vector, and a word's context vector sums those of its neighbours over all
documents, labelled or not. A document is
the mean of its words' vectors. A network of two layers turns that into a
probability, which a temperature calibrates on rows kept out of the training.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.llm.common import read, saved, schema_with

# The network is fitted on at most so many labelled documents.
TRAINING_ROWS = 12_000
BUCKETS = 1 << 15
DIMENSIONS = 64
NONZERO = 4
NEIGHBOURS = 2
HIDDEN = 48
WORDS_AT_ONCE = 100_000
# Tables of sums that one task adds up.
MERGED_AT_ONCE = 8

# Letters by case, digits, and every other ASCII character as itself.
SHAPE = bytes(ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b > 127
              else ord("0") if 48 <= b <= 57 else b for b in range(256))
REPEATED = zlib.crc32(b"a word that repeats the one before it") % BUCKETS


def word_buckets(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hash buckets of a text's words, and those of their shapes and immediate repetitions."""
    raw = (text or "").encode()
    words = np.array([zlib.crc32(w) for w in raw.split()], dtype="int64") % BUCKETS
    shapes = np.array([zlib.crc32(w[:1] + w[-3:]) for w in raw.translate(SHAPE).split()], dtype="int64") % BUCKETS
    return words, np.append(shapes, np.full(int((words[1:] == words[:-1]).sum()), REPEATED))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few nonzero entries of every bucket's random vector."""
    random = np.random.default_rng(7)
    return (random.integers(0, DIMENSIONS, (BUCKETS, NONZERO)),
            random.choice(np.array([-1.0, 1.0]), (BUCKETS, NONZERO)))


def context_sums(texts: list[str | None]) -> np.ndarray:
    """For every bucket the sum of its neighbours' random vectors over the texts."""
    places, signs = index_vectors()
    sums = np.zeros(BUCKETS * DIMENSIONS)
    for text in texts:
        for words in word_buckets(text):
            for k in range(1, NEIGHBOURS + 1):
                for a, b in ((words[k:], words[:-k]), (words[:-k], words[k:])):
                    np.add.at(sums, (a[:, None] * DIMENSIONS + places[b]).ravel(), signs[b].ravel())
    return sums.reshape(BUCKETS, DIMENSIONS)


def corpus_contexts(docs: DataFrame) -> bytes:
    """The direction of every bucket's ``context_sums`` over the ``text`` of all rows, as 32-bit floats.

    Each part of the scan sums up its own texts, and a tree of tasks adds the
    parts. The sums are whole numbers, so their order makes no difference. An empty
    table has no directions.
    """
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, found = np.zeros((BUCKETS, DIMENSIONS)), False
        for batch in batches:
            sums, found = sums + context_sums(batch.column(0).to_pylist()), True
        if found:
            yield packed(sums)

    def packed(sums: np.ndarray) -> pa.RecordBatch:
        # Most sums of a small part are 0, which takes next to no room.
        return pa.RecordBatch.from_pydict({"sums": [zlib.compress(sums.astype("int64").tobytes(), 1)]})

    def add(batches: Iterator[pa.RecordBatch], last: bool = False) -> Iterator[pa.RecordBatch]:
        sums, found = np.zeros((BUCKETS, DIMENSIONS)), False
        for batch in batches:
            for part in batch.column(0):
                sums += np.frombuffer(zlib.decompress(part.as_py()), "int64").reshape(sums.shape)
                found = True
        if found and last:
            sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
            yield pa.RecordBatch.from_pydict({"sums": [sums.astype("float32").tobytes()]})
        elif found:
            yield packed(sums)

    parts = saved(docs.select("text").mapInArrow(own, "sums binary"), "context-sums")
    n = parts.count()
    while n > MERGED_AT_ONCE:
        n = -(-n // MERGED_AT_ONCE)
        parts = parts.repartition(n).mapInArrow(add, "sums binary")
    merged = parts.repartition(1).mapInArrow(lambda batches: add(batches, last=True), "sums binary").first()
    return bytes(merged.sums) if merged else bytes(4 * BUCKETS * DIMENSIONS)


def word_vectors(contexts: bytes) -> np.ndarray:
    """Each bucket's own random vector next to its direction in the summed contexts."""
    places, signs = index_vectors()
    vectors = np.zeros((BUCKETS, 2 * DIMENSIONS), "float32")
    np.add.at(vectors, (np.arange(BUCKETS)[:, None], places), signs / np.sqrt(NONZERO))
    vectors[:, DIMENSIONS:] = np.frombuffer(contexts, "float32").reshape(BUCKETS, DIMENSIONS)
    return vectors


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean vectors of a text's words and of their shapes; zeros for a text without words."""
    means = []
    for buckets in word_buckets(text):
        parts = (vectors[buckets[k:k + WORDS_AT_ONCE]].sum(axis=0) for k in range(0, len(buckets), WORDS_AT_ONCE))
        means.append(sum(parts, np.zeros(vectors.shape[1])) / max(1, len(buckets)))
    return np.concatenate(means)


@dataclass
class Network:
    """How features are scaled, the two layers, and the temperature of the output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((features - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -50, 50)))


@dataclass
class QualityModel:
    """The words' contexts as a Spark broadcast, and the network; without one every score is a half."""

    contexts: Broadcast
    network: Network | None


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, np.where(labels == 1, -logits, logits))))


def fit(features: np.ndarray, labels: np.ndarray, epochs: int = 60) -> Network:
    """Train on four fifths of the rows, choose the best epoch and the temperature on the rest."""
    random = np.random.default_rng(11)
    order = random.permutation(len(labels))
    held, own = np.split(order, [max(1, len(order) // 5)]) if len(order) > 1 else (order, order)
    model = Network(features[own].mean(axis=0), features[own].std(axis=0) + 1e-3, [
        random.normal(0, np.sqrt(2 / features.shape[1]), (features.shape[1], HIDDEN)), np.zeros(HIDDEN),
        random.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)])
    x, y = (features - model.centre) / model.scale, labels.astype(float)
    first, second = [np.zeros_like(w) for w in model.layers], [np.zeros_like(w) for w in model.layers]
    best, step = (np.inf, model.layers), 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(own), max(1, len(own) // 128)):
            w1, b1, w2, b2 = model.layers
            hidden = np.maximum(x[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (hidden > 0)
            gradients = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2,
                         np.array([error.sum()])]
            step += 1
            updated = []
            for k, (w, g) in enumerate(zip(model.layers, gradients)):  # Adam
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                updated.append(w - 2e-3 * first[k] / (1 - 0.9 ** step)
                               / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8))
            model.layers = updated
        best = min(best, (_loss(model.logits(features[held]), labels[held]), model.layers), key=lambda b: b[0])
    model.layers = best[1]
    logits = model.logits(features[held])
    model.temperature = float(min(np.geomspace(0.25, 8, 60), key=lambda t: _loss(logits / t, labels[held])))
    return model


def is_held_out(doc_id: Column) -> Column:
    """Rows that no label is learned from: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on up to ``rows`` labelled documents that are not held out, drawn by a hash of their id.

    The word vectors come from all documents. A single task trains on the bounded
    sample, so its features never reach the driver.
    Takes ``doc_id, text`` and ``doc_id, quality`` (0 or 1); rows with nulls in
    these are not learned from.
    """
    chosen = (labels.where("quality IN (0, 1)").where(~is_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most ``rows`` ids and labels are broadcast.
    sample = saved(docs.where("text IS NOT NULL").select("doc_id", "text")
                   .join(F.broadcast(chosen), "doc_id").repartition(8, "doc_id"), "labelled-sample")

    contexts = docs.sparkSession.sparkContext.broadcast(corpus_contexts(docs))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = word_vectors(contexts.value)
        for batch in batches:
            rows = [pooled(t, vectors).astype("float32").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.binary())],
                                             names=["doc_id", "quality", "features"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            # The order of the rows decides what the network learns, so it must not depend on the shuffle.
            known = pa.Table.from_batches(batches).sort_by([("doc_id", "ascending"), ("features", "ascending")])
            x = np.frombuffer(b"".join(known.column("features").to_pylist()), "float32").reshape(len(known), -1)
            network = fit(x.astype("float64"), known.column("quality").to_numpy())
            yield pa.RecordBatch.from_pydict({"network": [pickle.dumps(vars(network))]})

    schema = schema_with(sample.select("doc_id"), "quality int, features binary")
    trained = (sample.select("doc_id", F.col("quality").cast("int").alias("quality"), "text").mapInArrow(features, schema)
               .repartition(1).mapInArrow(train, "network binary").first())
    return QualityModel(contexts, Network(**pickle.loads(trained.network)) if trained else None)


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with one more ``column``, the probability that a text is of good quality.

    Every row gets a score; null and empty texts get that of a text without words.
    Only ``text`` is looked at, other columns are kept.
    """
    schema = schema_with(docs, f"`{column}` double")
    contexts, network = model.contexts, model.network

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = word_vectors(contexts.value)
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                x = np.array([pooled(t, vectors) for t in batch.column("text").to_pylist()])
                scores = network.scores(x) if network else np.full(len(x), 0.5)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality as the labels mark it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read(spark, tables_dir, "labels"))
    scored = with_quality(docs, model).drop("text")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
