"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from themelens.session import new_work_dir
from themelens.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared work folder and read back.

    The written table cuts the lineage, survives lost executors, and gives the
    planner real sizes, so that it broadcasts a join side only when the files
    are below the session's threshold.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, column: str, path: str) -> Iterator[DataFrame]:
    """``df`` written to ``path``, with the rows of each value of ``column`` in one bucket.

    Joins on ``column`` then bring the other side to the buckets and leave this table
    where it is. The catalog knows the table only inside the ``with`` block; its files stay.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it as long as ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_small(table: DataFrame, limit: int = 32 << 20) -> DataFrame:
    """Mark a written table for broadcast if its rows take at most ``limit`` bytes as JSON.

    A larger one is left to the planner, which then shuffles both sides.
    """
    taken = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if taken <= limit else table


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one in ``TOKENIZER_DIR``.

    Only the driver reads it; tasks get its bytes.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder or set TOKENIZER_DIR")
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def schema_with(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` followed by ``columns``, written as in DDL."""
    return StructType(df.schema.fields + StructType.fromDDL(columns).fields)
