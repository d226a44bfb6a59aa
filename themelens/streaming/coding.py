"""Coding new sentences continuously as postings stream in.

Each micro-batch of fetches is appended to the job's ``fetches`` table and
segmented; every sentence id that neither the existing log nor this job's
own log holds is coded by the model, taking the text the id had in its
earliest fetch of the micro-batch. The model calls run through the resumable
batch coding job, which appends to the job's log only after a batch's replies
are written, so a replayed micro-batch skips every id already appended and no
id is appended twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.operators.coding import BATCH_SIZE, DEFAULT_PROMPT
from themelens.operators.postings import current_postings
from themelens.operators.segment import segment_postings
from themelens.plans.coding import appended_log, code_sentences_job
from themelens.plans.trace_jobs import materialize
from themelens.streaming.postings import fetch_stream
from themelens.streaming.store import read_store, run_available, write_batch


def first_seen_sentences(fetches: DataFrame) -> DataFrame:
    """Per sentence id, its sentence in the earliest fetch (by ``fetched_at``) that has it."""
    sentences = segment_postings(fetches, keep=("fetched_at",))
    first = (sentences.groupBy("line_id")
             .agg(F.min_by(F.struct("job_id", "line_no", "text", "job_title"),
                           F.col("fetched_at")).alias("s")))
    return first.select(F.col("s.job_id").alias("job_id"), "line_id",
                        F.col("s.line_no").alias("line_no"), F.col("s.text").alias("text"),
                        F.col("s.job_title").alias("job_title"))


def stream_code_sentences_job(spark: SparkSession, postings_source: str,
                              log_records: DataFrame, out_dir: str,
                              model_factory: Callable[[], Callable[[str], str]],
                              prompt: str = DEFAULT_PROMPT, batch_size: int = BATCH_SIZE,
                              attempts: int = 2, files_per_batch: int | None = None,
                              model_name: str = "model") -> DataFrame:
    """Consume the postings available now, coding their new sentences.

    ``log_records`` is the existing coding log (``line_id`` column). Returns
    the appended records of the ids that the current postings still have.
    """
    stream = fetch_stream(spark, postings_source, files_per_batch)
    schema = stream.schema
    coding_dir = f"{out_dir}/coding"
    # Parsed once, not again for every micro-batch.
    logged = materialize(log_records.select("line_id"), f"{out_dir}/logged/{uuid.uuid4().hex[:12]}")

    def code_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, f"{out_dir}/fetches", batch_id)
        code_sentences_job(spark, first_seen_sentences(batch), logged, coding_dir,
                           model_factory, prompt, batch_size, attempts, model_name=model_name)
        batch.unpersist()

    run_available(stream.writeStream.foreachBatch(code_batch), f"{out_dir}/_checkpoint")
    final = segment_postings(current_postings(
        read_store(spark, f"{out_dir}/fetches", schema).drop("batch")))
    return (appended_log(spark, f"{coding_dir}/log")
            .join(final.select("line_id"), "line_id", "left_semi")
            .select("line_id", "sentence", "codes"))
