"""Remove lines that several documents share, with an index that can be updated.

The index keeps one reference for every line key and document that holds it.
From these it derives the exact table of *shared* keys, those of two documents
or more, and sharded cuckoo filters over them. Documents can be added and
deleted: a key that gains its second document enters the table and its filter,
one that falls back to a single document leaves both.

To clean documents, their references go past the filters first; only the few
that may be shared are joined with the exact table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.llm.common import ascii_lower, read, saved
from themelens.llm.cuckoo import CuckooFilter
from themelens.session import new_work_dir

MIN_LENGTH = 10
SPACE = " \t\n\x0b\x0c\r"
# Sizes that one task handles at once: keys of a filter, references looked up in it.
KEYS_PER_SHARD = 500_000
REFERENCES_PER_LOOKUP = 1_000_000
FILTERS = "shard long, shards long, filter binary"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """128 bits of the SHA-256 of a line without case and outer white space; null if it is short."""
    plain = F.btrim(ascii_lower(line), F.lit(SPACE))
    return F.when(F.length(plain) >= MIN_LENGTH, F.unhex(F.left(F.sha2(plain, 256), F.lit(32))))


class LineIndex:
    """Line references of a growing and shrinking collection of documents.

    ``folder`` must be on shared storage. Each change writes a new version and
    leaves earlier ones readable, so ``LineIndex(spark, folder, version)`` also
    goes back to any of them.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int = 0):
        self.spark, self.folder, self.version = spark, folder, version

    def _read(self, table: str, versions: range) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.folder}/{v}/{table}" for v in versions))

    def insert(self, docs: DataFrame) -> None:
        """Add the lines of ``doc_id, text``; rows with a null id are passed over."""
        keys = F.array_distinct(F.transform(_lines(F.col("text")), _key))
        # explode_outer: explode would make Spark hash every line twice, once to filter empty lists.
        self._change(docs.where("doc_id IS NOT NULL").select("doc_id", F.explode_outer(keys).alias("key"))
                     .where("key IS NOT NULL"), docs.select("doc_id").limit(0))

    def delete(self, docs: DataFrame) -> None:
        """Take out all lines of the documents in ``doc_id``."""
        references = self._read("references", range(1, self.version + 1))
        self._change(references.select("doc_id", "key").limit(0), docs.select("doc_id").distinct())

    def _references(self, version: int) -> DataFrame:
        """All references with the version that added and, if so, first removed them."""
        versions = range(1, version + 1)
        gone = self._read("removals", versions).withColumnRenamed("version", "removed")
        return (self._read("references", versions).alias("r")
                .join(gone.alias("g"), F.expr("r.doc_id = g.doc_id AND g.removed > r.version"), "left")
                .groupBy("r.doc_id", "r.key", "r.version").agg(F.min("removed").alias("removed"))
                if versions.stop > 2 else
                self._read("references", versions).withColumn("removed", F.lit(None).cast("int")))

    def _change(self, references: DataFrame, removals: DataFrame) -> None:
        old, new = self.version, self.version + 1
        for df, table in ((references, "references"), (removals, "removals")):
            df.withColumn("version", F.lit(new)).write.parquet(f"{self.folder}/{new}/{table}")
        every = self._references(new)
        if old:  # only keys that the change touches
            touched = (every.where(f"version = {new} OR removed = {new}").select("key").distinct())
            every = every.join(touched, "key", "left_semi")
        live = {v: F.when(F.expr(f"version <= {v} AND (removed IS NULL OR removed > {v})"), F.col("doc_id"))
                for v in (old, new)}
        states = every.groupBy("key").agg(
            F.count(live[new]).alias("documents"), F.min(live[new]).alias("first_doc"),
            (F.min(live[new]) < F.max(live[new])).alias("is_shared"),
            F.coalesce(F.min(live[old]) < F.max(live[old]), F.lit(False)).alias("was_shared"))
        states.write.parquet(f"{self.folder}/{new}/states")
        states = self._read("states", range(new, new + 1))
        shared = states.where("is_shared").select("key", "documents", "first_doc")
        if old:
            shared = self._read("shared", range(old, new)).join(states, "key", "left_anti").unionByName(shared)
        shared.write.parquet(f"{self.folder}/{new}/shared")
        self._write_filters(states.where("coalesce(is_shared, false) <> was_shared"), old, new)
        self.version = new

    def _write_filters(self, changed: DataFrame, old: int, new: int) -> None:
        """Filters over the shared keys: the last ones with the changes, or new ones where these don't fit."""
        shared = self._read("shared", range(new, new + 1)).select(F.xxhash64("key").alias("hash"))
        held = self._read("filters", range(old, new)) if old else None
        shards, wanted = held.select("shards").first().shards if old else 0, shared.count() // KEYS_PER_SHARD + 1
        if wanted > 2 * shards:  # the first version, or one that has outgrown its filters
            self._build_filters(shared, self.spark.range(wanted).select(F.col("id").alias("shard")), wanted, new)
            return

        def update(changes: pa.Table, held: pa.Table) -> pa.Table:
            hashes, cuckoo = changes.column("hash").to_numpy(), CuckooFilter.from_bytes(held.column("filter")[0].as_py())
            added = changes.column("is_shared").to_numpy(zero_copy_only=False).astype(bool)
            cuckoo.delete(hashes[~added])
            fits = cuckoo.insert(hashes[added])
            return held.set_column(2, "filter", pa.array([cuckoo.to_bytes() if fits else None], pa.binary()))

        changes = changed.select(F.xxhash64("key").alias("hash"), F.coalesce("is_shared", F.lit(False)).alias("is_shared"))
        updated = saved((changes.withColumn("shard", F.pmod("hash", F.lit(shards))).groupBy("shard")
                         .cogroup(held.groupBy("shard")).applyInArrow(update, FILTERS)), "line-filters")
        updated.where("filter IS NOT NULL").write.parquet(f"{self.folder}/{new}/filters")
        self._build_filters(shared, updated.where("filter IS NULL").select("shard"), shards, new)

    def _build_filters(self, shared: DataFrame, wanted: DataFrame, shards: int, new: int) -> None:
        """Write new filters for the ``wanted`` shards, also for those without a shared key."""
        def build(keys: pa.Table, wanted: pa.Table) -> pa.Table:
            cuckoo = CuckooFilter.holding(keys.column("hash").to_numpy())
            return pa.table({"shard": wanted.column("shard"), "shards": [shards], "filter": [cuckoo.to_bytes()]})

        keys = shared.withColumn("shard", F.pmod("hash", F.lit(shards))).join(wanted, "shard", "left_semi")
        (keys.groupBy("shard").cogroup(wanted.groupBy("shard")).applyInArrow(build, FILTERS)
         .write.mode("append").parquet(f"{self.folder}/{new}/filters"))

    def surplus(self) -> DataFrame:
        """``doc_id, key`` of the shared lines that a document does not keep: all but the smallest id's."""
        every = self._references(self.version).where(f"removed IS NULL OR removed > {self.version}")
        filters = self._read("filters", range(self.version, self.version + 1))
        shards = filters.select("shards").first().shards
        rows = (every.select("doc_id", "key", F.xxhash64("key").alias("hash"))
                .withColumn("shard", F.pmod("hash", F.lit(shards))))
        # A shard with many references, as that of a very common line has, looks them up in several turns.
        turns = saved(rows.groupBy("shard").agg(F.floor(F.count("*") / REFERENCES_PER_LOOKUP + 1).alias("turns")),
                      "lookup-turns")

        def look_up(references: pa.Table, held: pa.Table) -> pa.Table:
            cuckoo = CuckooFilter.from_bytes(held.column("filter")[0].as_py())
            found = cuckoo.contains(references.column("hash").to_numpy())
            return references.select(["doc_id", "key"]).filter(pa.array(found))

        rows = rows.join(turns, "shard").withColumn("turn", F.pmod(F.xxhash64("doc_id"), "turns")).drop("turns")
        dealt = (filters.join(turns, "shard").drop("shards")
                 .select("shard", "filter", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn")))
        maybe = (rows.groupBy("shard", "turn").cogroup(dealt.groupBy("shard", "turn"))
                 .applyInArrow(look_up, every.select("doc_id", "key").schema))
        shared = self._read("shared", range(self.version, self.version + 1))
        return maybe.join(shared, "key").where("doc_id > first_doc").select("doc_id", "key").distinct()

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without their surplus lines, and ``n_lines, n_dropped``, counted before and by it.

        Works on documents that are in the index. A null text is one empty
        line. Lines of fewer than ten characters always stay, as do rows with a
        null id. Other columns are kept, but for those with the names of the counts;
        rows that repeat an id are cleaned alike.
        """
        drops = self.surplus().groupBy("doc_id").agg(F.collect_set("key").alias("drops")).withColumnRenamed("doc_id", "of")
        kept = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("drops", _key(line)), F.lit(False)))
        counts = {"n_lines": F.size("lines").cast("long"), "n_dropped": (F.size("lines") - F.size("kept")).cast("long")}
        columns = {name: F.col("doc")[name] for name in docs.columns if name not in counts}
        return (docs.select(F.struct("*").alias("doc")).join(drops, F.col("doc.doc_id") == F.col("of"), "left")
                .withColumn("lines", _lines(F.col("doc.text")))
                .withColumn("kept", F.when(F.col("drops").isNull(), F.col("lines")).otherwise(kept))
                .select(*(column.alias(name) for name, column in
                          (columns | {"text": F.concat_ws("\n", "kept")} | counts).items())))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Index ``docs`` and clean them, see :meth:`LineIndex.clean`."""
    index = LineIndex(docs.sparkSession, new_work_dir(docs.sparkSession, "line-index"))
    index.insert(docs)
    return index.clean(docs)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document before and after line deduplication, with a digest of what stays."""
    return (without_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
