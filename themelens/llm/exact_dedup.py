"""Exact duplicates, found by exchanging compressed fingerprints.

The documents are written once in parts. Senders collect the fingerprints of many
parts and pass them, sorted and Golomb-coded, to the owners of their ranges. An owner
sees which of them another sender holds as well and answers each with a bitmap. From
these every part gets a bitmap of its suspects. Parts lie in buckets, so the bitmaps
go to the texts, and only the suspects' texts move, to be compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.llm.common import ascii_lower, bucketed, read, saved
from themelens.session import new_work_dir

# A sender and an owner handle about so many fingerprints at once, with some 50 bytes each.
FINGERPRINTS_AT_ONCE = 2_000_000
# A part holds at most 2 to the power of so many documents, one after the other in a task.
PART_BITS = 17


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code ascending unsigned 64-bit values: the remainders' width, the quotients, the remainders.

    Gaps are divided by a power of two near their mean; quotients are unary.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    quotients = (gaps >> np.uint64(width)).astype("int64")
    unary = np.zeros(int(quotients.sum()) + len(gaps), dtype="uint8")
    unary[np.cumsum(quotients + 1) - 1] = 1
    places = np.arange(width - 1, -1, -1, dtype="uint64")
    remainders = ((gaps[:, None] >> places) & np.uint64(1)).astype("uint8")
    return width, np.packbits(unary).tobytes(), np.packbits(remainders).tobytes()


def golomb_decode(n: int, width: int, unary: bytes, remainders: bytes) -> np.ndarray:
    """The ``n`` values that :func:`golomb_encode` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, "uint8")))[:n]
    quotients = (np.diff(ends, prepend=-1) - 1).astype("uint64")
    bits = np.unpackbits(np.frombuffer(remainders, "uint8"))[:n * width].reshape(n, width)
    places = np.arange(width - 1, -1, -1, dtype="uint64")
    low = (bits.astype("uint64") << places).sum(axis=1, dtype="uint64")
    return np.cumsum((quotients << np.uint64(width)) + low, dtype="uint64")


def _suspects(fingerprints: DataFrame, owner_bits: int, senders: int) -> DataFrame:
    """``part, suspects``: for each part the bits of the rows whose fingerprint occurs more than once.

    Takes ``part, place, fingerprint``; the bit of a place is in the array's 64-bit number ``place / 64``.
    """
    low = np.uint64((1 << (64 - owner_bits)) - 1)

    def by_owner(values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The owners of ascending fingerprints, and the share of each, counted from the start of its range."""
        owner = (values >> np.uint64(64 - owner_bits)).astype("int64") if owner_bits else np.zeros(len(values), "int64")
        to, first = np.unique(owner, return_index=True)
        return to, np.split(values & low, first[1:])

    def send(rows: pa.Table) -> pa.Table:
        to, parts = by_owner(np.unique(rows.column("fingerprint").to_numpy().view("uint64")))
        width, unary, remainders = zip(*map(golomb_encode, parts))
        return pa.table({"owner": to, "sender": pa.array([rows.column("sender")[0].as_py()] * len(to), pa.int32()),
                         "n": pa.array(map(len, parts), pa.int32()), "width": pa.array(width, pa.int32()),
                         "unary": pa.array(unary, pa.binary()), "remainders": pa.array(remainders, pa.binary())})

    def answer(messages: pa.Table) -> pa.Table:
        parts = [golomb_decode(r["n"], r["width"], r["unary"], r["remainders"]) for r in messages.to_pylist()]
        _, inverse, n = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        shared = np.split(n[inverse] > 1, np.cumsum([len(p) for p in parts])[:-1])
        return pa.table({"owner": messages.column("owner"), "sender": messages.column("sender"),
                         "shared": pa.array([np.packbits(x).tobytes() for x in shared], pa.binary())})

    def mark(rows: pa.Table, answers: pa.Table) -> pa.Table:
        values, inverse, n = np.unique(rows.column("fingerprint").to_numpy().view("uint64"),
                                       return_inverse=True, return_counts=True)
        to, parts = by_owner(values)
        bitmaps = dict(zip(answers.column("owner").to_pylist(), answers.column("shared").to_pylist()))
        shared = [np.unpackbits(np.frombuffer(bitmaps[owner], "uint8"))[:len(p)] for owner, p in zip(to.tolist(), parts)]
        suspect = ((n > 1) | np.concatenate(shared).astype(bool))[inverse]
        part, place = (rows.column(name).to_numpy()[suspect] for name in ("part", "place"))
        order = np.argsort(part, kind="stable")
        found, first = np.unique(part[order], return_index=True)
        numbers = []
        for places in np.split(place[order], first[1:]) if len(found) else ():
            bits = np.zeros(64 * (int(places.max()) // 64 + 1), "uint8")
            bits[places] = 1
            numbers.append(np.packbits(bits, bitorder="little").view("<i8"))
        return pa.table({"part": found, "suspects": pa.array(numbers, pa.list_(pa.int64()))})

    rows = fingerprints.withColumn("sender", F.pmod(F.xxhash64("part"), F.lit(senders)).cast("int"))
    answers = (rows.groupBy("sender")
               .applyInArrow(send, "owner long, sender int, n int, width int, unary binary, remainders binary")
               .groupBy("owner").applyInArrow(answer, "owner long, sender int, shared binary"))
    return rows.groupBy("sender").cogroup(answers.groupBy("sender")).applyInArrow(mark, "part long, suspects array<long>")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``doc_id, text``.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Of equal texts the row with the largest ``doc_id`` stays. Rows
    that repeat that id stay with it; a null id stays only among null ids.
    Other columns are ignored.
    """
    spark, text, row = docs.sparkSession, ascii_lower(F.coalesce("text", F.lit(""))), F.col("row")
    rows = (docs.select("doc_id", text.alias("text"), F.monotonically_increasing_id().alias("row"))
            .select("doc_id", "text", F.sha2("text", 256).alias("text_sha256"), F.shiftright(row, PART_BITS).alias("part"),
                    row.bitwiseAND(F.lit((1 << PART_BITS) - 1)).cast("int").alias("place")))
    path = new_work_dir(spark, "texts-by-part")
    with bucketed(rows, "part", path) as texts:
        fingerprints = texts.select("part", "place", F.xxhash64("text_sha256").alias("fingerprint"))
        senders = texts.count() // FINGERPRINTS_AT_ONCE + 1
        suspects = saved(_suspects(fingerprints, (senders - 1).bit_length(), senders), "suspected-copies")

        bit = F.getbit(F.get("suspects", F.shiftright("place", 6)), F.col("place").bitwiseAND(F.lit(63)))
        compared = (texts.alias("t").join(suspects.alias("s"), (F.col("t.part") == F.col("s.part")) & (bit == 1))
                    .groupBy("text_sha256", "text")
                    .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
        clash = F.raise_error(F.lit("different texts share a SHA-256 digest"))
        copies = saved(compared.groupBy("text_sha256").agg(
            F.max("keep_id").alias("keep_id"),
            F.when(F.count("*") == 1, F.max("group_size")).otherwise(clash.cast("long")).alias("group_size"))
            .where("group_size > 1"), "equal-texts")
    return (spark.read.schema(rows.schema).parquet(path).select("doc_id", "text_sha256")
            .join(copies, "text_sha256", "left")
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read(spark, tables_dir, "documents"))
