"""The coding log ingested as a stream: parsed records and a quarantine side table.

Parsing is row-local, so each micro-batch is parsed on its own and appended
to ``records`` and ``quarantine`` exactly once (see
:mod:`themelens.streaming.store`). Records are never merged by ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from themelens.sources.code_log import code_log_quarantine, load_code_log
from themelens.sources.tables import CODE_LOG_REQUIRED, require_columns
from themelens.streaming.store import read_store, run_available, stream_path, write_batch

RECORD_COLUMNS = ("entry_id", "run_id", "line_id", "sentence", "codes")


def log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None
               ) -> DataFrame:
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(stream_path(spark, source))
    require_columns(stream, CODE_LOG_REQUIRED, "code_log")
    return stream.select("entry_id", "run_id", "written_at", "line")


def stream_code_log_job(spark: SparkSession, source: str, out_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Consume the log available now; return every parsed record so far.

    Quarantined lines are in ``out_dir/quarantine``.
    """
    stream = log_stream(spark, source, files_per_batch)
    records_schema = load_code_log(stream).schema
    quarantine_schema = code_log_quarantine(stream).schema

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(load_code_log(batch), f"{out_dir}/records", batch_id)
        write_batch(code_log_quarantine(batch), f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    run_available(stream.writeStream.foreachBatch(ingest), f"{out_dir}/_checkpoint")
    return read_store(spark, f"{out_dir}/records", records_schema).drop("batch")


def quarantine_view(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    return read_store(spark, f"{out_dir}/quarantine", schema).drop("batch")
