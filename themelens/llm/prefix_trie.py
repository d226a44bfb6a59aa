"""The trie of the turns that conversations have in common from their start.

It shows which prefixes are shared, by how many conversations, and how many
words a cache of prefixes would save.

Conversations are sorted by their turns and cut into ranges. A range holds them
as padded matrices of turn ids: after a lexicographic sort, a row starts a node
at the first column in which it differs from the row above, and at every later
one. Only the nodes along the first and last conversation of a range can reach
into its neighbours. These partial nodes, two paths for each range, are put
together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themelens.llm.common import saved

# Turns that one task sorts at once, about 100 bytes each.
TURNS_PER_RANGE = 1_000_000
# Columns of a padded matrix. Longer conversations go on in further matrices without the shorter ones.
MATRIX_TURNS = 8

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
        " saved_tokens long")
# A node below a partial one names the path, by range and side, on which its parent lies.
PLACED = NODE + ", ends_sha256 string, range int, side int"
PATH = ("ids array<binary>, words array<long>, n_convs_at array<long>, conv_id_at array<long>,"
        " n_children_at array<long>, n_leaves_at array<long>, saved_tokens_at array<long>, ends_at array<string>")
# Ids of equal conversations are hashed in pieces, so that no batch holds all ids of a common one.
PIECE = ".{1,4000}"
NO_MEMBER = np.iinfo("int64").max
NOBODY = hashlib.sha256(b"").hexdigest()


class Paths(NamedTuple):
    """Turn sequences one after the other, and partial totals for each of their prefixes.

    A sequence of k turns has k + 1 prefixes, so the totals of row r begin at ``begin[r] + r``.
    """
    ids: np.ndarray
    words: np.ndarray
    begin: np.ndarray
    length: np.ndarray
    n_convs: np.ndarray
    conv_id: np.ndarray
    n_children: np.ndarray
    n_leaves: np.ndarray
    saved_tokens: np.ndarray


class Level(NamedTuple):
    """Nodes of one depth: their rows in order, where each node starts in them, and its parent."""
    rows: np.ndarray
    starts: np.ndarray
    parent: np.ndarray


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows of ``conv_id, turn, role, text``.

    A turn is an id that stands for role and text, and the number of words in the
    text. Turns are in the order of ``turn``, null first; those of one number are
    in the order of their ids. Null roles and texts count as empty, repeated rows
    as repeated turns, and rows without a conversation are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    row = F.struct("turn", F.substring(digest, 1, 16).alias("id"), words.cast("long").alias("words"))
    return (turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["id"], t["words"])).alias("turns")))


def _levels(paths: Paths) -> tuple[list[Level], int, int]:
    """The nodes of every depth, and the first and the last row in the order of their turns."""
    length, rows = paths.length, np.arange(len(paths.length))
    node = np.zeros(len(rows), "int64")
    levels = [Level(rows, np.zeros(1, "int64"), np.zeros(1, "int64"))]
    ids = np.vstack([paths.ids, np.zeros((1, 2), "uint64")])  # the last one pads
    low = high = -1
    for start in range(0, max(1, length.max()), MATRIX_TURNS):
        rows = rows[length[rows] > start] if start else rows
        columns = np.arange(start, min(start + MATRIX_TURNS, max(1, length.max())))
        matrix = ids[np.where(columns < length[rows, None], paths.begin[rows, None] + columns, -1)]
        longer = length[rows] > start + MATRIX_TURNS
        order = np.lexsort((longer, *matrix.reshape(len(rows), -1).T[::-1], node[rows]))
        rows, matrix = rows[order], matrix[order]
        changed = np.ones((len(rows), len(columns)), bool)
        changed[1:] = (matrix[1:] != matrix[:-1]).any(axis=2)
        changed[1:, 0] |= node[rows[1:]] != node[rows[:-1]]
        starting = np.logical_or.accumulate(changed, axis=1)
        low = rows[0] if not start or length[low] > start else low
        high = rows[-1] if not start or length[high] > start else high
        for column in columns:
            there = length[rows] > column
            if not there.any():
                break
            members, new = rows[there], starting[there, column - start]
            starts = np.flatnonzero(new)
            levels.append(Level(members, starts, node[members[starts]]))
            node[members] = np.cumsum(new) - 1
    return levels, low, high


def _totals(paths: Paths, levels: list[Level], partial: list[np.ndarray]) -> list[dict[str, np.ndarray]]:
    """Totals of all nodes from the deepest up; partial nodes give nothing to their parents yet."""
    totals: list[dict[str, np.ndarray]] = [{} for _ in levels]
    for depth in reversed(range(len(levels))):
        rows, starts, _ = levels[depth]
        at = paths.begin[rows] + rows + depth
        own = {name: np.add.reduceat(getattr(paths, name)[at], starts)
               for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
        own["conv_id"] = np.minimum.reduceat(paths.conv_id[at], starts)
        if depth + 1 < len(levels):
            whole, below = ~partial[depth + 1], totals[depth + 1]
            parent = levels[depth + 1].parent[whole]
            np.add.at(own["n_children"], parent, 1)
            np.add.at(own["n_leaves"], parent, below["n_leaves"][whole])
            np.add.at(own["saved_tokens"], parent, below["saved_tokens"][whole])
        whole = ~partial[depth]
        own["n_leaves"][whole & (own["n_children"] == 0)] = 1
        if depth:
            words = paths.words[paths.begin[rows[starts]] + depth - 1]
            own["saved_tokens"][whole] += ((own["n_convs"] - 1) * words)[whole]
        totals[depth] = own
    return totals


def _ends(level: Level, depth: int, length: np.ndarray, conv_id: np.ndarray) -> dict[int, str]:
    """For each node at which conversations end, their ids."""
    node = np.repeat(np.arange(len(level.starts)), np.diff(level.starts, append=len(level.rows)))
    ending = length[level.rows] == depth
    ids, nodes = conv_id[level.rows[ending]].tolist(), node[ending]
    first = np.flatnonzero(np.diff(nodes, prepend=-1)).tolist()
    return {int(nodes[a]): ",".join(map(str, ids[a:b])) for a, b in zip(first, [*first[1:], len(ids)])}


def _read_paths(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids as pairs of numbers in the order of the bytes, words, and each row's first turn and length."""
    ids = table.column("ids").combine_chunks()
    length = ids.value_lengths().to_numpy(zero_copy_only=False).astype("int64")
    pairs = np.frombuffer(b"".join(ids.flatten().to_pylist()), ">u8").reshape(-1, 2).astype("uint64")
    return pairs, table.column("words").combine_chunks().flatten().to_numpy(), np.cumsum(length) - length, length


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole nodes of one range, and the two paths of its partial ones."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by("conv_id")
    ids, words, begin, length = _read_paths(table)
    conv_id = table.column("conv_id").to_numpy()
    n = len(ids) + len(length)
    zeros = [np.zeros(n, "int64") for _ in range(3)]
    paths = Paths(ids, words, begin, length, np.ones(n, "int64"), np.repeat(conv_id, length + 1), *zeros)
    levels, low, high = _levels(paths)
    partial = [np.zeros(len(level.starts), bool) for level in levels]
    for depth, flags in enumerate(partial):
        flags[0] |= length[low] >= depth
        flags[-1] |= length[high] >= depth
    totals = _totals(paths, levels, partial)
    number = TaskContext.get().partitionId()
    schema = _arrow_schema(f"{PLACED}, {PATH}")

    sides: list[dict[str, list]] = [{name: [] for name in schema.names if name.endswith("_at")} for _ in range(2)]
    for depth, (level, own) in enumerate(zip(levels, totals)):
        ends = _ends(level, depth, length, conv_id)
        first = length[low] >= depth
        for side, row, node in ((0, low, 0), (1, high, len(level.starts) - 1)):
            if length[row] >= depth:
                # A node on both paths counts on the first.
                counts = side == 0 or node > 0 or not first
                for name in own:
                    nothing = NO_MEMBER if name == "conv_id" else 0
                    sides[side][f"{name}_at"].append(int(own[name][node]) if counts else nothing)
                sides[side]["ends_at"].append(ends.get(node, "") if counts else "")
        whole = np.flatnonzero(~partial[depth])
        if not len(whole):
            continue
        parent = level.parent[whole]
        known = ~partial[depth - 1][parent]
        digests = [hashlib.sha256(ends[k].encode()).hexdigest() if k in ends else NOBODY for k in whole.tolist()]
        on_first = (parent == 0) & (length[low] >= depth - 1)
        columns = {name: pa.array(own[name][whole]) for name in own} | {
            "depth": pa.array(np.full(len(whole), depth)),
            "parent_conv_id": pa.array(totals[depth - 1]["conv_id"][parent], mask=~known),
            "ends_sha256": pa.array(digests),
            "range": pa.array(np.full(len(whole), number, "int32")),
            "side": pa.array(np.where(on_first, 0, 1).astype("int32"), mask=known)}
        yield from _rows(columns, len(whole), schema)
    for side, row in ((0, low), (1, high)):
        turns = slice(begin[row], begin[row] + length[row])
        columns = {name: [values] for name, values in sides[side].items()} | {
            "ids": [[pair.astype(">u8").tobytes() for pair in ids[turns]]], "words": [words[turns]],
            "range": [number], "side": [side]}
        yield from _rows(columns, 1, schema)


def _joined_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes along the paths of all ranges, and for each path the ``conv_id`` of its nodes."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    ids, words, begin, length = _read_paths(table)
    measures = (table.column(f"{name}_at").combine_chunks().flatten().to_numpy() for name in Paths._fields[4:])
    paths = Paths(ids, words, begin, length, *measures)
    levels, _, _ = _levels(paths)
    totals = _totals(paths, levels, [np.zeros(len(level.starts), bool) for level in levels])
    number, side = table.column("range").to_numpy(), table.column("side").to_numpy()
    schema = _arrow_schema(f"{NODE}, range int, side int")
    for depth, (level, own) in enumerate(zip(levels, totals)):
        parent = totals[depth - 1]["conv_id"][level.parent] if depth else np.zeros(1, "int64")
        nodes = {name: pa.array(own[name]) for name in own} | {
            "depth": pa.array(np.full(len(level.starts), depth)),
            "parent_conv_id": pa.array(parent, mask=np.full(len(parent), depth == 0))}
        yield from _rows(nodes, len(level.starts), schema)
        member_of = np.repeat(np.arange(len(level.starts)), np.diff(level.starts, append=len(level.rows)))
        yield from _rows({"conv_id": pa.array(own["conv_id"][member_of]),
                          "depth": pa.array(np.full(len(level.rows), depth)),
                          "range": pa.array(number[level.rows]), "side": pa.array(side[level.rows])},
                         len(level.rows), schema)


def _rows(columns: dict, n: int, schema: pa.Schema) -> list[pa.RecordBatch]:
    """Record batches of the given columns; the others are null."""
    arrays = [columns[f.name] if isinstance(columns.get(f.name), pa.Array)
              else pa.array(columns.get(f.name, [None] * n), f.type) for f in schema]
    return pa.table(arrays, schema=schema).to_batches(max_chunksize=100_000)


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = []
    for column in columns.split(","):
        name, kind = column.split()
        inner = kind.removeprefix("array<").removesuffix(">")
        fields.append((name, kinds[inner] if inner == kind else pa.list_(kinds[inner])))
    return pa.schema(fields)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node from the pieces of its ids, which follow each other in order."""
    key = digest = None
    for batch in batches:
        for conv_id, depth, piece, ids in zip(*(column.to_pylist() for column in batch.columns)):
            node, ids = (conv_id, depth), ids.encode()
            if node == key:
                digest.update(ids if piece else b"," + ids)
                continue
            if key:
                yield _end_digest(key, digest)
            key, digest = node, hashlib.sha256(ids)
    if key:
        yield _end_digest(key, digest)


def _end_digest(key: tuple[int, int], digest) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"conv_id": [key[0]], "depth": [key[1]], "ends_sha256": [digest.hexdigest()]})


def conversation_trie(sequences: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the ``turns`` in ``conv_id, turns``.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so, and
    names the node together with ``depth``, its number of turns; the root has none.
    ``parent_conv_id`` names the parent, ``n_children`` and ``n_leaves`` count the
    nodes right below and the childless ones in the whole subtree, the node itself
    included. ``saved_tokens`` are the words of the subtree that need no second
    reading when each node is read once. ``ends_sha256`` is the digest of the ids of
    the conversations that end here, ascending and joined by commas.

    Every ``conv_id`` has one row. An empty table has no nodes, not even a root.
    Other columns are ignored.
    """
    spark = sequences.sparkSession
    rows = saved(sequences.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.words").alias("words")),
                 "turn-sequences")
    turns = rows.agg(F.sum(F.size("ids"))).first()[0] or 0
    ranges = max(spark.sparkContext.defaultParallelism, turns // TURNS_PER_RANGE + 1)
    # With the id in the key, conversations that many users had in the same words spread over ranges.
    found = saved(rows.repartitionByRange(ranges, "ids", "conv_id").mapInArrow(_range_nodes, f"{PLACED}, {PATH}"),
                  "range-nodes")
    paths = found.where("ids IS NOT NULL")
    joined = saved(paths.drop("ends_at").repartition(1).mapInArrow(_joined_paths, f"{NODE}, range int, side int"),
                   "joined-paths")
    named = joined.where("range IS NOT NULL").select("range", "side", "depth", F.col("conv_id").alias("node"))

    parts = (paths.select("range", "side", F.posexplode("ends_at").alias("depth", "ends")).where("ends <> ''")
             .join(named, ["range", "side", "depth"])
             .select(F.col("node").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "range", "side",
                     F.posexplode(F.regexp_extract_all("ends", F.lit(PIECE), F.lit(0))).alias("piece", "ends")))
    digests = (parts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range", "side", "piece")
               .select("conv_id", "depth", "piece", "ends")
               .mapInArrow(_end_digests, "conv_id long, depth long, ends_sha256 string"))
    border = (joined.where("range IS NULL").drop("range", "side").join(digests, ["conv_id", "depth"], "left")
              .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOBODY))))
    inner = found.where("depth IS NOT NULL").select("side", "range", *border.columns)
    below = (inner.where("side IS NOT NULL").withColumn("above", F.col("depth") - 1)
             .join(named.withColumnRenamed("depth", "above"), ["range", "side", "above"])
             .withColumn("parent_conv_id", F.col("node")))
    return (inner.where("side IS NULL").select(border.columns)
            .unionByName(below.select(border.columns)).unionByName(border)
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    "ends_sha256"))
