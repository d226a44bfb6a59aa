"""Current postings maintained from the postings feed read as a stream.

Each micro-batch of fetches is appended to the ``fetches`` table of the job
(exactly-once per micro-batch, see :mod:`themelens.streaming.store`). The
current table is the latest fetch per id over everything appended, computed
with the same ``max_by`` aggregation as the batch job: the result does not
depend on how fetches were cut into micro-batches, on their arrival order,
or on restarts, and a late fetch with an older ``fetched_at`` never wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from themelens.operators.postings import POSTING_COLUMNS, current_postings
from themelens.sources.tables import POSTINGS_REQUIRED, require_columns
from themelens.streaming.store import read_store, run_available, stream_path, write_batch


def fetch_stream(spark: SparkSession, source: str, files_per_batch: int | None = None
                 ) -> DataFrame:
    """The postings files under ``source`` as a stream of fetch rows."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(stream_path(spark, source))
    require_columns(stream, POSTINGS_REQUIRED, "postings")
    return stream.select(*[c for c in POSTING_COLUMNS if c in stream.columns])


def stream_current_postings_job(spark: SparkSession, source: str, out_dir: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Consume the feed available now into ``out_dir`` and return the current postings.

    Rerunning with the same ``out_dir`` resumes after the last finished
    micro-batch; nothing is lost or counted twice.
    """
    stream = fetch_stream(spark, source, files_per_batch)
    schema = stream.schema
    fetches = f"{out_dir}/fetches"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, fetches, batch_id)

    run_available(stream.writeStream.foreachBatch(upsert), f"{out_dir}/_checkpoint")
    return current_view(spark, out_dir, schema)


def current_view(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The current postings table of a stream job's folder."""
    return current_postings(read_store(spark, f"{out_dir}/fetches", schema).drop("batch"))
