"""Token ids of a corpus as Parquet files that can be read selectively.

One row per document in ascending ``doc_id`` order. The ids are a list column
in dictionary encoding (at most 16 bits an id for vocabularies up to 65,536);
document ids, positions and lengths are delta-encoded. Row groups and pages are
kept small and every page is indexed, so a reader that wants a few documents
or only the metadata skips the other token pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from themelens.llm.byte_level import END_ID, encoded_batches
from themelens.llm.common import read, schema_with, tokenizer_file
from themelens.session import new_work_dir

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(128 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_json: bytes, end_id: int = END_ID) -> None:
    """Encode ``doc_id, text`` and write the ids under ``path``, which must not exist yet.

    Null texts count as empty; every document ends with ``end_id``. Null ids
    come first, and rows that repeat an id stand next to each other, in the
    order of their texts. Other columns are not written.
    """
    schema = schema_with(docs.select("doc_id"),
                         "part int, start_in_part long, n_tokens long, ids array<int>")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch, ids in encoded_batches(batches, tokenizer_json, end_id):
            lengths = np.array([len(x) // 4 for x in ids])
            ends = np.cumsum(lengths)
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), part, "int32")),
                 pa.array(start + ends - lengths), pa.array(lengths), lists], names=schema.names)
            start += int(ends[-1])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, schema).write.options(**FILE_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before.

    Columns that are not selected and pages outside a ``doc_id`` filter are not read.
    """
    files = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, not per document, passes through this window and the broadcast.
    parts = (files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))
    return (files.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"),
                    "n_tokens", "ids"))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, over the ids as little-endian unsigned 32-bit integers."""
    kept = [c for c in tokens.columns if c != "ids"]

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, cuts = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_pylist()
            crc = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(crc, pa.int64())],
                                             names=[*kept, "ids_crc32"])

    return tokens.mapInArrow(checksums, schema_with(tokens.drop("ids"), "ids_crc32 long"))


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of every document, read the files back and return positions and checksums."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read(spark, tables_dir, "documents"), path,
                      tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return with_checksums(read_token_files(spark, path))
