"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before left and works on all of
them. Between stages they are written to the shared work folder, so a lost
executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.llm.common import read, saved, tokenizer_file, unused_name
from themelens.llm.decontaminate import contamination
from themelens.llm.line_dedup import without_repeated_lines
from themelens.llm.near_dedup import near_duplicates
from themelens.llm.packing import pack, token_pieces
from themelens.llm.quality import train_quality_model, with_quality

# Percent of common shingles from which a document counts as a copy of another.
NEAR_DUPLICATE = 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, by a classifier trained on ``labels``."""
    model = train_quality_model(docs, read(spark, tables_dir, "labels"))
    score = unused_name(docs, "score")
    return with_quality(docs, model, score).where(F.col(score) >= 0.5).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id has as well; ``n_chars`` follows the text."""
    own = {name: unused_name(docs, f"own_{name}") for name in ("n_lines", "n_dropped") if name in docs.columns}
    cleaned = without_repeated_lines(docs.withColumnsRenamed(own)).drop("n_lines", "n_dropped")
    cleaned = cleaned.withColumnsRenamed({kept: name for name, kept in own.items()})
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = near_duplicates(docs, min_similarity=NEAR_DUPLICATE).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of ``benchmark``."""
    found = contamination(docs, read(spark, tables_dir, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1,024."""
    return pack(saved(token_pieces(docs, tokenizer_file("byte_bpe_50k.json")), "token-pieces"))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
