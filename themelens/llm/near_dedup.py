"""Near-duplicate documents by MinHash.

Documents with equal shingle sets are one *node*. One-permutation hashing gives
each node a signature, whose bands put similar nodes into common buckets.
Within a bucket, nodes are compared with a centre instead of with each other;
links count only once they hold on the full sets. On a second turn, the nodes
that remain outside a bucket's main component meet further centres. The nodes of buckets that hold several components even then are
joined exactly, on the rarest shingles of their sets, so pages of one template
are linked only where more than the template agrees, and no link is missed.

The number of bands follows the wanted similarity: nodes that just reach it share
a bucket with a probability of 0.9999. Only the others can lose their link.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.llm.common import bucketed, read, saved, schema_with
from themelens.llm.components import connected_components
from themelens.session import new_work_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 85
ROWS = 6
# Share of the pairs of just the wanted similarity that may have no bucket in common.
MISSED = 1e-4
# Nodes of a bucket's main component that the others are compared with on each later turn.
DRAWN_CENTRES = 4
# Turns of comparing with centres. What they leave open is joined exactly.
STAR_TURNS = 2


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text as ascending 64-bit hashes.

    Words are separated by ASCII white space and compared without the case of
    A-Z. A text of fewer words is one shingle; one without words has none.
    """
    import xxhash

    # On bytes, lower() and split() know ASCII only, which is what is wanted.
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype="uint64")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype="uint64", count=len(words))
    n = max(1, len(words) - width + 1)
    out = np.full(n, min(len(words), width), dtype="uint64")
    for k in range(min(len(words), width)):
        out = _mix(out ^ hashes[k:k + n])
    return np.unique(out)


def bands_for(min_similarity: int, rows: int = ROWS) -> int:
    """Bands that leave at most ``MISSED`` of the pairs with this similarity, in percent, without a common bucket."""
    return math.ceil(math.log(MISSED) / math.log(1 - (min(min_similarity, 99) / 100) ** rows))


class Densifier:
    """The random order in which each bin asks others for a value when it is empty."""

    def __init__(self, bins: int):
        self.bins, self.random, self.asked = bins, np.random.default_rng(bins), []

    def filled(self, minima: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """``minima`` with the value of the first filled bin that it asks in each bin that isn't ``filled``."""
        minima, empty, turn = minima.copy(), np.flatnonzero(~filled), 0
        values = minima.copy()
        while len(empty):
            if turn == len(self.asked):
                self.asked.append(self.random.integers(0, self.bins, (64, self.bins)))
            donors = self.asked[turn][:, empty]
            has = filled[donors]
            found = has.any(axis=0)
            minima[empty[found]] = values[donors[has.argmax(axis=0), np.arange(len(empty))][found]]
            empty, turn = empty[~found], turn + 1
        return minima


def band_hashes(shingle_hashes: np.ndarray, densifier: Densifier, rows: int = ROWS) -> np.ndarray:
    """One-permutation MinHash with optimal densification, hashed by band.

    One hash function deals the shingles to bins, and each bin keeps its
    smallest. An empty bin takes over the value of the first bin in its own
    random order that is not empty.
    """
    bins = densifier.bins
    mixed = np.sort(_mix(shingle_hashes + np.uint64(1)))
    bin_of, first = np.unique((mixed % np.uint64(bins)).astype("int64"), return_index=True)
    minima, filled = np.zeros(bins, dtype="uint64"), np.zeros(bins, dtype=bool)
    minima[bin_of], filled[bin_of] = mixed[first], True
    out = np.arange(bins // rows, dtype="uint64")
    for column in densifier.filled(minima, filled).reshape(-1, rows).T:
        out = _mix(out ^ column)
    return out


def sketches(docs: DataFrame, width: int = SHINGLE_WORDS, bands: int = bands_for(MIN_SIMILARITY),
             rows: int = ROWS) -> DataFrame:
    """``doc_id, n_shingles, node, bands`` for every row of ``doc_id, text``.

    ``node`` is a digest of the shingle set; it is null, like ``bands``, for a
    text without words and for a row without an id.
    """
    schema = schema_with(docs.select("doc_id"), "n_shingles long, node binary, bands array<long>")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        densifier = Densifier(bands * rows)
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch, n, nodes, hashes = whole.slice(k, 1000), [], [], []
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text").to_pylist()):
                    own = shingles(text, width)
                    linked = len(own) and doc_id.is_valid
                    n.append(len(own))
                    nodes.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if linked else None)
                    hashes.append(band_hashes(own, densifier, rows).view("int64") if linked else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(nodes, pa.binary()),
                     pa.array(hashes, pa.list_(pa.int64()))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node, shingles`` of the documents in ``wanted`` (``doc_id, node``)."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                sets = [shingles(t, width) for t in batch.column("text").to_pylist()]
                nodes = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.binary()), pa.array([s.view("int64") for s in sets], pa.list_(pa.int64()))],
                    names=["node", "shingles"])

    # Rows that repeat an id with another text are dropped by the second join.
    texts = docs.select("doc_id", "text").join(wanted.select("doc_id"), "doc_id", "left_semi")
    return (texts.mapInArrow(build, "node binary, shingles array<long>")
            .join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]))


def _candidates(members: DataFrame, turn: int) -> DataFrame:
    """Rows of nodes with a ``centre`` of their bucket to compare them with.

    A bucket's main node is the one that meets most others over all its
    buckets, as an original does among its altered copies. On the first turn
    all nodes meet it. Later, nodes outside its component meet nodes drawn from
    that component, and one drawn from the others.
    """
    main = F.max_by(F.struct("node", "component", "n"), F.struct("meetings", "node"))
    buckets = (members.groupBy("bucket")
               .agg(main.alias("main"), (F.min("component") < F.max("component")).alias("open"))
               .where("open").drop("open"))
    placed = members.join(buckets, "bucket")
    if turn == 0:
        return placed.withColumnRenamed("main", "centre")
    outside = F.col("component") != F.col("main.component")
    node = F.struct("node", "component", "n")
    drawn = [F.min_by(node, F.when(outside if k == 0 else ~outside, F.xxhash64("node", F.lit(turn), F.lit(k))))
             for k in range(1 + DRAWN_CENTRES)]
    centres = placed.groupBy("bucket").agg(F.array_distinct(F.array(*drawn)).alias("centres"))
    return placed.where(outside).join(centres, "bucket").withColumn("centre", F.explode("centres"))


def _size_class(n: Column) -> Column:
    """Ascending classes of sizes: single sizes below 128, then ranges of at most a 64th."""
    shift = F.greatest(F.lit(0), F.length(F.bin(n)) - 7)
    return (64 * shift + F.floor(n / F.pow(F.lit(2.0), shift))).cast("int")


def _rare_shingle_pairs(nodes: DataFrame, sets: DataFrame, min_similarity: int) -> DataFrame:
    """All pairs ``a, b`` of different components in ``nodes`` that can be similar enough.

    With the shingles of all sets in one order, rarest first, the first that two
    sets have in common bounds how many they can share: no more than follow in
    either set. A shingle therefore stands for its node only towards sets of up to
    a certain size, its ``reach``. Shingles that most pages of a template have come
    late and reach no set that is not similar by the template alone.
    """
    t = F.lit(min_similarity)
    words = saved(sets.join(nodes, "node").select("node", "component", F.size("shingles").alias("n"),
                                                  F.explode("shingles").alias("shingle")), "open-shingles")
    # Shingles of a single set come first in it, and only their number matters.
    shared = words.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    ordered = (words.join(shared, "shingle").groupBy("node", "component", "n")
               .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared")))
    left = F.col("n_shared") - F.col("place")
    rows = saved(ordered.withColumn("n_shared", F.size("shared"))
                 .select("node", "component", "n", "n_shared", F.posexplode("shared").alias("place", "at"))
                 .select("node", "component", "n", F.col("at.shingle").alias("shingle"),
                         F.floor((left * (100 + t) - t * F.col("n")) / t).cast("int").alias("reach"))
                 .where(100 * F.col("reach") >= t * F.col("n")), "rare-shingles")
    shorter = rows.where("reach >= n").withColumn(
        "class", F.explode(F.sequence(_size_class(F.col("n")), _size_class(F.col("reach")))))
    longer = rows.withColumn("class", _size_class(F.col("n")))
    return (shorter.alias("x").join(longer.alias("y"), ["shingle", "class"])
            .where("x.component <> y.component AND y.n <= x.reach AND x.n <= y.reach"
                   " AND (x.n < y.n OR x.n = y.n AND x.node < y.node)")
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def _links(pairs: DataFrame, sets: DataFrame, min_similarity: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full sets are similar enough.

    ``sets`` lies in buckets by node, so only the pairs move, and with them the set of
    ``a``, which should be the smaller one.
    """
    of = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return (saved(pairs, "near-pairs").join(of("a"), "a").join(of("b"), "b")
            .where(100 * common >= min_similarity * union).select("a", "b"))


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (``node, component``) joined along the links."""
    ends = (links.join(components.toDF("a", "u"), "a").join(components.toDF("b", "v"), "b").select("u", "v"))
    roots = saved(connected_components(saved(ends.distinct(), "component-links")), "merged-components")
    return saved(components.join(roots.toDF("component", "root"), "component", "left")
                 .select("node", F.coalesce("root", "component").alias("component")), "components")


def _linked(members: DataFrame, components: DataFrame, sets: DataFrame, min_similarity: int) -> DataFrame:
    """``components`` after all links between nodes that share a bucket."""
    t, n, centre_n = F.lit(min_similarity), F.col("n"), F.col("centre.n")
    smaller = F.struct(n, "node") < F.struct(centre_n, F.col("centre.node"))
    for turn in range(STAR_TURNS):
        placed = saved(members.join(components, "node"), "placed-members")
        pairs = (_candidates(placed, turn).where("component <> centre.component")
                 .where(100 * F.least(n, centre_n) >= t * F.greatest(n, centre_n))
                 .select(F.when(smaller, F.col("node")).otherwise(F.col("centre.node")).alias("a"),
                         F.when(smaller, F.col("centre.node")).otherwise(F.col("node")).alias("b")).distinct())
        components = _merged(components, _links(pairs, sets, min_similarity))
    placed = members.join(components, "node")
    several = (placed.groupBy("bucket").agg((F.min("component") < F.max("component")).alias("open"))
               .where("open").select("bucket"))
    unsettled = saved(placed.join(several, "bucket").select("node", "component").distinct(), "unsettled-nodes")
    return _merged(components, _links(_rare_shingle_pairs(unsettled, sets, min_similarity), sets, min_similarity))


def near_duplicates(docs: DataFrame, min_similarity: int = MIN_SIMILARITY, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``doc_id, text``.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``min_similarity`` percent. ``component_id``
    is the smallest ``doc_id`` reachable over links, and that document is kept.
    Null, empty and wordless texts are linked with nothing, nor are rows without
    an id; all of them are kept. Rows that repeat an id and text are equal.
    """
    sketched = saved(sketches(docs, width, bands_for(min_similarity)), "sketches")
    nodes = sketched.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n"))
    placed = saved(nodes.select("node", "doc_id", "n", F.explode("bands").alias("bucket")), "bucket-members")
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = saved(placed.join(sizes, "bucket"), "shared-buckets")
    meetings = saved(shared.groupBy("node").agg(F.sum("members").alias("meetings"), F.min("doc_id").alias("doc_id")),
                     "candidate-nodes")
    members = saved(shared.select("node", "n", "bucket").join(meetings.drop("doc_id"), "node"), "candidate-members")
    components = meetings.select("node", F.col("node").alias("component"))
    with bucketed(_full_sets(docs, meetings, width), "node", new_work_dir(docs.sparkSession, "candidate-sets")) as sets:
        components = _linked(members, components, sets, min_similarity)

    of_node = saved(nodes.select("node", "doc_id").join(components, "node", "left")
                    .select("node", "doc_id", F.coalesce("component", "node").alias("component")), "nodes")
    smallest = of_node.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = saved(of_node.join(smallest, "component").select("node", "component_id"), "node-labels")
    return (sketched.drop("bands").join(labels, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(read(spark, tables_dir, "documents"))
