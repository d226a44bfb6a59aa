"""The resumable sentence-coding job and queries over the coding log and replies.

:func:`code_sentences_job` finds pending sentences, batches them, calls the
caller's model from Python workers (``mapInPandas``) and appends the
reconciled records to a log table. Work runs in waves of batches; each wave
first writes its raw replies durably and only then appends to the log, so a
lazy re-evaluation never calls the model again for a written wave, and the
next run after a stopped one starts from the replies that it left. Model calls are
at-least-once under task retry; run with speculation off.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.functions.model import REPLY_SCHEMA, call_model_partitions, stand_in_factory
from themelens.operators import coding as cd
from themelens.operators import prediction as pn
from themelens.operators.taxonomy import parent_map
from themelens.plans import inputs as I
from themelens.plans.trace_jobs import materialize, path_exists, stored_waves
from themelens.session import new_work_dir
from themelens.sources.files import write_csv

LOG_SCHEMA = "line_id string, sentence string, codes array<string>, run_id string, batch_id string"
STORED_REPLY_SCHEMA = f"{REPLY_SCHEMA}, texts array<string>, seconds double"
# A task calls the model for about this long, but for no more batches than fit in memory easily.
TASK_SECONDS = 1.0
TASK_BATCHES = 1_000
# The most tasks that a wave may have, as each takes memory of the session.
WAVE_TASKS = 20_000
PLACES = 1 << 30


def pending_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of the current postings that no log record holds yet."""
    return cd.pending_sentences(I.sentences(spark, tables_dir), I.records(spark, tables_dir))


def batch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending sentences grouped into requests of at most 50, with the rendered request text."""
    return cd.batch_requests(pending_sentences(spark, tables_dir))


def distinct_pending_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending sentences collapsed by text, so each text is sent to the model once."""
    return cd.distinct_pending_texts(pending_sentences(spark, tables_dir))


def distinct_pending_text_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pending sentence id with the key of its text, so that one reply serves all copies."""
    return cd.distinct_pending_text_ids(pending_sentences(spark, tables_dir))


def parse_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned item per successful reply attempt and sentence id."""
    return cd.parse_replies(I.replies(spark, tables_dir))


def reconcile_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one log record per requested sentence of each batch's first successful reply."""
    return cd.reconcile_replies(I.replies(spark, tables_dir), I.sentences(spark, tables_dir))


def merge_coding_replies_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Append reconciled reply records to a log table and write the latest codes per id.

    Records that an earlier run appended are not appended again.
    """
    path = f"{out_dir}/reply_records"
    records = cd.reconcile_with_order(I.replies(spark, tables_dir), I.sentences(spark, tables_dir))
    if path_exists(spark, path):
        logged = spark.read.schema(records.schema).parquet(path).select("batch_id", "batch_pos").alias("l")
        same = F.expr("r.batch_id <=> l.batch_id AND r.batch_pos = l.batch_pos")
        records = records.alias("r").join(logged, same, "left_anti")
    records.write.mode("append").parquet(path)
    latest = cd.merge_coding_replies(I.records(spark, tables_dir), spark.read.parquet(path))
    latest.write.mode("overwrite").parquet(f"{out_dir}/latest_codes")
    return spark.read.parquet(f"{out_dir}/latest_codes")


def merge_coding_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest codes per sentence id after appending reconciled replies to the log."""
    return merge_coding_replies_job(spark, tables_dir, new_work_dir(spark, "merge-replies"))


def failed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request batches without a usable reply, which stay pending."""
    return cd.failed_batches(I.replies(spark, tables_dir))


def coding_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of coverage: sentences, logged, pending, unknown and re-logged ids, records, quarantined lines."""
    return cd.coding_progress(I.sentences(spark, tables_dir), I.records(spark, tables_dir),
                              I.quarantine(spark, tables_dir))


def repeated_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence ids logged more than once, and whether their codes disagree."""
    return cd.repeated_log_lines(I.records(spark, tables_dir))


def appended_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Records appended to the job's log table so far (empty when none)."""
    if path_exists(spark, log_dir):
        return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(log_dir)
    return spark.createDataFrame([], LOG_SCHEMA)


def _log_wave(spark: SparkSession, out_dir: str, wave: str, run_id: str) -> None:
    """Append the records of a wave's stored replies to the log.

    The replies hold the sentences' texts, so nothing else is read. Records that
    a stopped run appended already are left out.
    """
    replies = spark.read.schema(STORED_REPLY_SCHEMA).parquet(f"{out_dir}/replies/{wave}")
    records = (cd.reconcile_with_texts(replies)
               .select("line_id", "sentence", "codes", F.lit(run_id).alias("run_id"), "batch_id"))
    log = f"{out_dir}/log/{wave}"
    if path_exists(spark, log):
        records = records.join(appended_log(spark, log).select("line_id"), "line_id", "left_anti")
    records.write.mode("append").parquet(log)


def code_sentences_job(spark: SparkSession, sentences: DataFrame, log_records: DataFrame,
                       out_dir: str, model_factory: Callable[[], Callable[[str], str]],
                       prompt: str = cd.DEFAULT_PROMPT, batch_size: int = cd.BATCH_SIZE,
                       attempts: int = 2, wave_batches: int | None = None,
                       wait_seconds: float = 0.0, model_name: str = "model") -> DataFrame:
    """Code every pending sentence and append its record to ``out_dir/log``.

    ``log_records`` is the existing log (``line_id`` column). Returns the
    records appended by this run. A batch whose attempts all fail appends
    nothing and stays pending for the next run.

    Requests are sent in waves of about ``wave_batches``. By default the first has 20
    for each task that the cluster runs at once, and each later one at least twice as many as the
    one before. A task stores its replies when it ends. It gets a single batch, or as many as the
    model answered in :data:`TASK_SECONDS` in the wave before, so that a stop loses no more than
    that. Replies that a stopped run stored but did not log are logged first, without calling the
    model again. ``wait_seconds`` is the pause after a failed attempt.
    """
    run_id, log_dir = uuid.uuid4().hex[:12], f"{out_dir}/log"
    for wave in sorted(stored_waves(spark, f"{out_dir}/replies", "part-*") - stored_waves(spark, log_dir)):
        _log_wave(spark, out_dir, wave, run_id)
    done = (log_records.select("line_id")
            .unionByName(appended_log(spark, log_dir).select("line_id")))
    pending = materialize(cd.pending_sentences(sentences, done), f"{out_dir}/pending/{run_id}")
    requests = materialize(cd.batch_requests(pending, prompt, batch_size, with_texts=True),
                           f"{out_dir}/batches/{run_id}")
    call = call_model_partitions(model_factory, attempts, wait_seconds, model_name, with_texts=True)
    slots, total = spark.sparkContext.defaultParallelism, requests.count()
    size, per_task, sent, k = wave_batches or 20 * slots, 1, 0, 0
    # A wave takes the batches whose hash lies in the next part of the range.
    place = F.pmod(F.xxhash64("batch_id"), F.lit(PLACES))
    while total and sent < PLACES:
        upto = min(PLACES, sent + math.ceil(PLACES * size / total))
        part = requests.where((place >= sent) & (place < upto))
        batches, sent = part.count(), upto
        if not batches:
            continue
        wave, tasks = f"{run_id}/{k}", max(math.ceil(batches / per_task), min(batches, slots))
        # With the second commit algorithm a finished task's file stays even if the job fails later.
        (part.repartition(tasks).mapInPandas(call, STORED_REPLY_SCHEMA)
         .write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .parquet(f"{out_dir}/replies/{wave}"))
        # Only the model's own time counts: starting tasks and writing files takes no longer for more batches.
        seconds = (spark.read.schema(STORED_REPLY_SCHEMA).parquet(f"{out_dir}/replies/{wave}")
                   .agg(F.sum("seconds")).first()[0]) / batches
        per_task = max(1, min(TASK_BATCHES, int(TASK_SECONDS / max(seconds, TASK_SECONDS / TASK_BATCHES))))
        _log_wave(spark, out_dir, wave, run_id)
        size, k = wave_batches or min(max(2 * size, 20 * slots * per_task), WAVE_TASKS * per_task), k + 1
    return (appended_log(spark, log_dir).where(F.col("run_id") == run_id)
            .select("line_id", "sentence", "codes"))


def code_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code the pending sentences of the tables with the deterministic stand-in model."""
    return code_sentences_job(spark, I.sentences(spark, tables_dir), I.records(spark, tables_dir),
                              new_work_dir(spark, "code-sentences"), stand_in_factory,
                              model_name="stand-in")


def predict_subthemes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subthemes that pending sentences probably carry, learned from the coding log."""
    subthemes = parent_map(I.edges(spark, tables_dir), I.RUN_SUBTHEMES, "code", "subtheme", "last")
    work = new_work_dir(spark, "predict-subthemes")
    texts = materialize(pn.labelled_texts(I.records(spark, tables_dir), subthemes), f"{work}/texts")
    cues = materialize(pn.learn_cues(texts), f"{work}/cues")
    return pn.predict_subthemes(pending_sentences(spark, tables_dir), texts, cues)


def carry_over_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged codes of every current sentence, found by text where an edit renumbered it."""
    return cd.carry_over_codes(I.sentences(spark, tables_dir), I.records(spark, tables_dir))


def inconsistent_codings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence texts that were coded differently in different places, with their usual coding."""
    return cd.inconsistent_codings(I.records(spark, tables_dir))


def suspect_codings_job(records: DataFrame, out_dir: str) -> DataFrame:
    """Which log records have codes that probably don't fit their text: ``entry_id, line_id, suspect``.

    Writes the suspects with their codes and the expected ones to ``out_dir/review_sheet``, as
    CSV for reviewers.
    """
    coded = materialize(pn.coded_texts(records), f"{out_dir}/coded")
    texts = materialize(pn.label_shares(coded), f"{out_dir}/texts")
    cues = materialize(pn.learn_cues(texts), f"{out_dir}/cues")
    judged = materialize(pn.suspect_codings(coded, texts, cues), f"{out_dir}/judged")
    joined = lambda c: F.array_join(c, "; ").alias(c)
    write_csv(judged.where("suspect").select("entry_id", "line_id", F.col("text").alias("sentence"),
                                             joined("labels"), joined("expected")),
              f"{out_dir}/review_sheet", [(c, c) for c in ("entry_id", "line_id", "sentence")]
              + [("labels", "codes"), ("expected", "expected_codes")], order_by=["entry_id"], single_file=False)
    return judged.select("entry_id", "line_id", "suspect")


def suspect_codings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the coding log whose codes probably don't fit their text."""
    return suspect_codings_job(I.records(spark, tables_dir), new_work_dir(spark, "suspect-codings"))
