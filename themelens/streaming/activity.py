"""Hourly counts of fetches and log lines, kept while both feeds stream in.

Spark's own streaming state holds the counts and the fetches seen so far, so a copy
counts once however late it comes. Nothing is dropped for being late: the state has
no watermark and grows with the number of distinct fetches, 16 bytes and some
overhead each. Set the RocksDB state store for feeds that outgrow memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from themelens.sources.code_log import corrupt_lines
from themelens.streaming.code_log import log_stream
from themelens.streaming.postings import fetch_stream
from themelens.streaming.store import BATCH, read_store, run_available, write_batch

LATE_DAYS = 7
COUNTS = ("fetches", "late_fetches", "lines", "corrupt_lines")


def hourly_counts(fetches: DataFrame, lines: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """``hour`` and the four counts, from batch tables or streams.

    Fetches that agree in ``id`` and ``fetched_at`` count once; one made more than
    ``late_days`` after ``posted_at`` is late. Hours are those of UTC.
    """
    is_late = F.unix_micros("fetched_at") - F.unix_micros("posted_at") > late_days * 86_400_000_000
    one = F.lit(1)
    events = (fetches.dropDuplicates(["id", "fetched_at"])
              .select(F.col("fetched_at").alias("at"), one.alias("fetches"), is_late.cast("int").alias("late_fetches"))
              .unionByName(corrupt_lines(lines).select(F.col("written_at").alias("at"), one.alias("lines"),
                                                       F.col("corrupt").cast("int").alias("corrupt_lines")),
                           allowMissingColumns=True))
    return (events.groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("at") / 3600) * 3600).alias("hour"))
            .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS)))


def hourly_activity_job(spark: SparkSession, postings_source: str, log_source: str, out_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Count what is available now into ``out_dir`` and return all hours so far.

    Running it again with the same folder goes on after the last finished micro-batch.
    """
    counts = hourly_counts(fetch_stream(spark, postings_source, files_per_batch),
                           log_stream(spark, log_source, files_per_batch))
    table = f"{out_dir}/hours"
    # Each micro-batch brings all hours anew, one row each.
    run_available(counts.writeStream.outputMode("complete").foreachBatch(lambda df, n: write_batch(df, table, n)),
                  f"{out_dir}/_checkpoint")
    stored = read_store(spark, table, StructType(counts.schema.fields))
    return stored.where(F.col(BATCH) == stored.agg(F.max(BATCH)).scalar()).drop(BATCH)
