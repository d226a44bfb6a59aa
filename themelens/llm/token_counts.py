"""Token counts of documents under a SentencePiece BPE model.

No piece of such a vocabulary has a space behind another character, so a text
has as many tokens as its pre-tokens, the words with the spaces before them.
Each distinct pre-token is tokenized once for the whole corpus. Documents add
up the counts of frequent pre-tokens in place and are joined with those of the
rarer ones. No list of token ids is ever built.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from themelens.llm.common import read, saved, schema_with, tokenizer_file

# The space before each pre-token but the first; further spaces belong to the
# pre-token. U+2581 stands for a space in pieces.
CUT = "(?<=[^ \u2581]) "
# Texts without these are simply split at every space.
IRREGULAR = "^ |  |\u2581"

# So many of the most frequent pre-tokens are sent to every task; their size is
# bounded by this number and the length. The others reach the documents by a join.
COMMON_PRETOKENS = 500_000
COMMON_LENGTH = 64


def _plain_model(model: bytes) -> bytes:
    """The model without its own leading space, after a check that the cuts suit its pieces."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    if (proto.trainer_spec.model_type != proto.trainer_spec.BPE
            or proto.normalizer_spec.name != "identity"
            or proto.normalizer_spec.remove_extra_whitespaces
            or not proto.normalizer_spec.add_dummy_prefix):
        raise ValueError("the model must be BPE with an identity normalizer and a leading space")
    for piece in proto.pieces:
        if piece.type == piece.USER_DEFINED or re.search("[^\u2581]\u2581", piece.piece):
            raise ValueError(f"piece {piece.piece!r} may span a cut between pre-tokens")
    proto.normalizer_spec.add_dummy_prefix = False
    return proto.SerializeToString()


def _piece_counter(model: bytes):
    plain = _plain_model(model)

    @pandas_udf("int")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=plain)
        for words in batches:
            yield pd.Series([len(x) for x in processor.encode([" " + w for w in words], num_threads=1)],
                            dtype="int32")

    return pieces


def _document_sums(docs: DataFrame, common: dict[str, int]) -> DataFrame:
    """``doc_id, row, n_bytes, pieces`` and the pre-tokens not in ``common``, ``rare``, with their counts ``n``."""
    schema = schema_with(docs.select("doc_id"), "row long, n_bytes long, pieces long, rare array<string>, n array<int>")
    sent = docs.sparkSession.sparkContext.broadcast(common)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of, irregular, cut = sent.value.get, re.compile(IRREGULAR), re.compile(CUT)
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch, rows = whole.slice(k, 1000), []
                for text in batch.column("text").to_pylist():
                    words = [] if not text else cut.split(text) if irregular.search(text) else text.split(" ")
                    pieces = list(map(pieces_of, words))
                    rare = Counter(w for w, n in zip(words, pieces) if n is None) if None in pieces else {}
                    rows.append((row, len((text or "").encode()), sum(filter(None, pieces)), list(rare), list(rare.values())))
                    row += 1
                types = pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(pa.array, zip(*rows), types)], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(add_up, schema)


def _most_frequent(counted: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` rows with the highest ``frequency``, found by a histogram of 32 classes for each doubling."""
    size_class = F.floor(32 * F.log2("frequency"))
    least = 1 << 62
    for row in counted.groupBy(size_class.alias("class")).count().orderBy(F.desc("class")).collect():
        n -= row["count"]
        if n < 0:
            break
        least = row["class"]
    return counted.where(size_class >= least)


def token_counts(docs: DataFrame, model: bytes, common: int = COMMON_PRETOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``doc_id, text``; other columns are ignored.

    Null and empty texts have no bytes and no tokens. Begin, end and added
    tokens are not counted. Rows that repeat an id or a whole row get a row each.
    """
    text = F.col("text")
    words = F.when(text != "", F.when(text.rlike(IRREGULAR), F.split(text, CUT)).otherwise(F.split(text, " ")))
    # explode_outer: explode would make Spark split every text twice, once to filter empty lists.
    counted = saved(docs.select(F.explode_outer(words).alias("rare"))
                    .where("rare IS NOT NULL").groupBy("rare").agg(F.count("*").alias("frequency"))
                    .withColumn("rare_pieces", _piece_counter(model)("rare")), "pretoken-pieces")
    frequent = _most_frequent(counted.where(F.length("rare") <= COMMON_LENGTH), common).select("rare", "rare_pieces").toArrow()
    sums = saved(_document_sums(docs, dict(zip(*(c.to_pylist() for c in frequent.columns)))), "document-sums")
    rest = (sums.select("row", F.explode(F.arrays_zip("rare", "n")).alias("x")).select("row", "x.rare", "x.n")
            .join(counted.select("rare", "rare_pieces"), "rare")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("rare_pieces")).alias("rest")))
    return (sums.select("row", "doc_id", "n_bytes", "pieces").join(rest, "row", "left")
            .select("doc_id", "n_bytes", (F.col("pieces") + F.coalesce("rest", F.lit(0))).alias("n_tokens")))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``."""
    counts = token_counts(read(spark, tables_dir, "documents"),
                          tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
