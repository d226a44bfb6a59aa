"""Pack documents into training sequences of a fixed number of tokens.

Best-two-fit: fill a sequence greedily with the longest pieces that still fit,
then take out its smallest piece if two unpacked pieces fill the widened gap
more tightly. How to fill a sequence depends only on how many pieces of each
length are left, so the plan is made on that table of at most ``capacity``
counts, and holds for the whole corpus at once. Tasks then look up the place of
each piece from its length and its running number among pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from themelens.llm.byte_level import END_ID, encoded_batches
from themelens.llm.common import read, saved, schema_with, tokenizer_file

CAPACITY = 1024


def token_pieces(docs: DataFrame, tokenizer_json: bytes, capacity: int = CAPACITY,
                 end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Encode ``doc_id, text`` and cut documents of more than ``capacity`` tokens.

    Null texts count as empty; every document ends with ``end_id``. All pieces
    but a document's first are full. Returns ``doc_id, piece, start, length,
    ids_crc32, part, number``: ``number`` counts the pieces of that length in
    that part. ``keep_ids`` adds ``ids``, little-endian unsigned 32-bit integers.
    """
    schema = schema_with(docs.select("doc_id"), "piece int, start long, length long, ids_crc32 long, "
                         "part int, number long" + ", ids binary" * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch, encoded in encoded_batches(batches, tokenizer_json, end_id):
            rows, pieces = [], []
            for row, ids in enumerate(encoded):
                total = len(ids) // 4
                ends = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    raw = ids[4 * start:4 * end]
                    rows.append((row, piece, start, end - start, zlib.crc32(raw), part, seen[end - start]))
                    seen[end - start] += 1
                    pieces.append(raw)
            taken, *columns = map(list, zip(*rows))
            arrays = [batch.column("doc_id").take(pa.array(taken)),
                      *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(),
                                                                 pa.int64(), pa.int32(), pa.int64())))]
            yield pa.RecordBatch.from_arrays(arrays + [pa.array(pieces, pa.binary())] * keep_ids,
                                             names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _two_that_fit(left: dict[int, int], lengths: list[int], more_than: int, room: int) -> tuple[int, ...]:
    """The two unpacked pieces with the largest sum above ``more_than`` and up to ``room``."""
    best, low, high = (), 0, bisect_right(lengths, room) - 1
    while low <= high:
        a, b = lengths[low], lengths[high]
        if a + b > room or (low == high and left[a] < 2):
            high -= 1
        else:
            if a + b > more_than:
                best, more_than = (b, a), a + b
            low += 1
    return best


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Patterns ``(times, {length: pieces})`` that use up all pieces of ``{length: count}``."""
    left, patterns = {n: c for n, c in counts.items() if c}, []
    if any(not 0 < n <= capacity for n in left):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    while left:
        lengths, pattern, gap = sorted(left), Counter(), capacity
        while (k := bisect_right(lengths, gap)) and gap:
            length = lengths[k - 1]
            fits = min(gap // length, left[length])
            pattern[length] += fits
            gap -= fits * length
            lengths = lengths[:k - 1]
        smallest = min(pattern)
        unpacked = {n: c - pattern[n] + (n == smallest) for n, c in left.items()}
        unpacked = {n: c for n, c in unpacked.items() if c}
        if gap and (two := _two_that_fit(unpacked, sorted(unpacked), smallest, gap + smallest)):
            pattern[smallest] -= 1
            pattern.update(two)
            pattern = +pattern
        times = min(left[n] // k for n, k in pattern.items())
        patterns.append((times, dict(pattern)))
        for n, k in pattern.items():
            left[n] -= times * k
        left = {n: c for n, c in left.items() if c}
    return patterns


def _slots(patterns: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows ``length, first number, copies a sequence, first sequence, offset``, sorted."""
    rows, used, sequence = [], Counter(), 0
    for times, pattern in patterns:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), dtype="int64").reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece of :func:`token_pieces` its ``sequence_id`` and ``offset``.

    ``pieces`` must be a written table, as its numbers are read twice. Offsets
    in a sequence start at 0 and leave no gap. An empty table stays empty.
    """
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan_sequences(counts, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    numbered = (pieces.join(bases, ["length", "part"])
                .withColumn("number", F.col("base") + F.col("number")).drop("base", "part"))
    first = np.searchsorted(slots[:, 0], np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            length, number = rows.column("length").to_numpy(), rows.column("number").to_numpy()
            slot = np.empty(rows.num_rows, dtype="int64")
            for n in np.unique(length):
                own = length == n
                starts = slots[first[n]:first[n + 1], 1]
                slot[own] = first[n] + np.searchsorted(starts, number[own], side="right") - 1
            _, start, copies, sequence, offset = slots[slot].T
            turn = number - start
            placed = [pa.array(sequence + turn // copies), pa.array(offset + turn % copies * length)]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *placed], names=schema.names)

    kept = [c for c in numbered.columns if c != "number"]
    schema = schema_with(numbered.drop("number"), "sequence_id long, offset long")
    return numbered.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens."""
    pieces = token_pieces(read(spark, tables_dir, "documents"),
                          tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return pack(saved(pieces, "token-pieces"))
