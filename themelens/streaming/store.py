"""Append-only tables written once per micro-batch.

Every streaming job here writes its output for micro-batch ``n`` into the
folder ``batch=n`` of a table, in overwrite mode. Structured Streaming replays
a micro-batch with the same id and the same input after a failure, so a replay
replaces exactly what the failed attempt may have written: outputs are
exactly-once without a transactional table format. Readers see the whole table
with a ``batch`` column and resolve the current state from it (the latest
fetch, the latest version of a posting's rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BATCH = "batch"
BUCKET = "bucket"
# Posting-keyed tables are split into this many hash buckets per micro-batch,
# so a micro-batch that touches few postings reads only their buckets.
BUCKETS = 64


def bucket_of(key: F.Column, buckets: int = BUCKETS) -> F.Column:
    """The hash bucket of a posting id (-1 for a missing id)."""
    return F.coalesce(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"), F.lit(-1))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stream_path(spark: SparkSession, source: str) -> str:
    """A path the file stream source accepts for ``source``.

    A landing folder is used as it is. A single file is turned into a glob
    that matches exactly that file, since the stream source lists folders.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, _, name = source.rstrip("/").rpartition("/")
        return f"{parent}/[{name[0]}]{name[1:]}"
    return source


def write_batch(df: DataFrame, root: str, batch_id: int,
                key: str | F.Column | None = None) -> None:
    """Write one micro-batch's rows to ``root/batch=<id>``, replacing an earlier attempt.

    With ``key`` (a posting id column or expression) the rows are split into
    ``bucket=<n>`` folders by the id's hash bucket.
    """
    path = f"{root}/{BATCH}={batch_id}"
    if key is None:
        df.write.mode("overwrite").parquet(path)
    else:
        key_col = F.col(key) if isinstance(key, str) else key
        (df.withColumn(BUCKET, bucket_of(key_col)).repartition(BUCKET)
         .write.mode("overwrite").partitionBy(BUCKET).parquet(path))


def read_store(spark: SparkSession, root: str, schema: StructType,
               bucketed: bool = False) -> DataFrame:
    """All rows written so far, with their ``batch`` number; empty when nothing is written.

    A bucketed table also has its ``bucket`` column, so a filter on it prunes folders.
    """
    extra = [StructField(BUCKET, IntegerType())] if bucketed else []
    full = StructType(list(schema.fields) + extra + [StructField(BATCH, IntegerType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def before(df: DataFrame, batch_id: int) -> DataFrame:
    """Rows written by micro-batches earlier than ``batch_id``."""
    return df.where(F.col(BATCH) < F.lit(batch_id))


def latest_version(df: DataFrame, key: str) -> DataFrame:
    """The rows of each key's most recent micro-batch (one version per key)."""
    newest = df.groupBy(key).agg(F.max(BATCH).alias(BATCH))
    return df.join(newest, [key, BATCH], "left_semi")


def run_available(stream_writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop; resumes from ``checkpoint``."""
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
