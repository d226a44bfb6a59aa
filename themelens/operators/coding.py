"""Coding sentences with a language model: what is pending, requests, replies, the log.

The log is append-only and a sentence is done once any record carries its
``line_id``. Requests batch up to 50 pending sentences. Raw replies have the
shape of the ``coding_replies`` table (one row per attempt), whether they come
from that table or from :mod:`themelens.plans.coding`, so parsing and
reconciliation are shared. Reply parsing is row-local: items are parsed,
cleaned and de-duplicated (last item per id wins) inside each reply's array,
with no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themelens.functions.json import allow_repeated_keys, json_object
from themelens.functions.text import collapse_whitespace, empty_strings, newlines_to_spaces, strip
from themelens.operators.review import code_set
from themelens.sources.code_log import variant_string_array

BATCH_SIZE = 50
# Sentences per hash bucket when numbering batches; each bucket is numbered by
# one task, and the number of buckets grows with the pending count.
BUCKET_ROWS = 50_000
UNPARSEABLE = "unparseable reply"

DEFAULT_PROMPT = (
    "You label sentences from job postings with short codes that name the skills, tools, "
    "credentials and work practices each sentence asks for. Code every sentence on its own. "
    "Reply with one JSON object {\"items\": [{\"line_id\", \"sentence\", \"codes\"}]} holding "
    "one item per input line, in any order; use an empty list when nothing applies.")


def pending_sentences(sentences: DataFrame, records: DataFrame) -> DataFrame:
    """Sentences whose ``line_id`` equals no log record's ``line_id`` (exact match)."""
    logged = records.where(F.col("line_id").isNotNull()).select("line_id")
    return (sentences.join(logged, "line_id", "left_anti")
            .select("job_id", "line_id", "line_no", "text"))


def request_line(line_id: Column, text: Column) -> Column:
    """``line_id<TAB>text`` with the id stripped and the text on one stripped line."""
    return F.concat(strip(line_id), F.lit("\t"), strip(newlines_to_spaces(text)))


def assign_batches(pending: DataFrame, batch_size: int = BATCH_SIZE,
                   bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``batch_id`` and ``batch_pos``: batches of 1 to ``batch_size`` sentences."""
    return _bucketed_batches(pending, batch_size, bucket_rows).drop("_bucket")


def _bucketed_batches(pending: DataFrame, batch_size: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The batches of :func:`assign_batches` with the ``_bucket`` that each lies in.

    Sentences are hashed into buckets sized from the pending count and
    numbered by ``line_id`` within each bucket, so the same input always gives
    the same batches and no task numbers more than about ``bucket_rows`` rows.
    """
    n = pending.count()
    buckets = max(1, math.ceil(n / bucket_rows))
    bucket = F.pmod(F.xxhash64(F.col("line_id")), F.lit(buckets))
    w = Window.partitionBy("_bucket").orderBy("line_id")
    return (pending.withColumn("_bucket", bucket)
            .withColumn("_rn", F.row_number().over(w) - 1)
            .withColumn("batch_id", F.format_string(
                "b%05d-%07d", F.col("_bucket").cast("int"),
                F.floor(F.col("_rn") / F.lit(batch_size)).cast("int")))
            .withColumn("batch_pos", (F.col("_rn") % F.lit(batch_size)).cast("int"))
            .drop("_rn"))


def batch_requests(pending: DataFrame, prompt: str = DEFAULT_PROMPT,
                   batch_size: int = BATCH_SIZE, with_texts: bool = False) -> DataFrame:
    """One request per batch: ``batch_id, line_ids, request``.

    ``with_texts`` adds the sentences' ``texts`` in the order of ``line_ids``.
    """
    # Rows lie together by bucket already, so grouping by it too moves nothing again.
    grouped = (_bucketed_batches(pending, batch_size).groupBy("_bucket", "batch_id")
               .agg(F.array_sort(F.collect_list(F.struct("batch_pos", "line_id", "text"))).alias("_b")))
    return grouped.select(
        "batch_id",
        F.transform("_b", lambda b: b["line_id"]).alias("line_ids"),
        F.concat(F.lit(prompt), F.lit("\n\nInput:\n"),
                 F.array_join(F.transform("_b", lambda b: request_line(b["line_id"], b["text"])), "\n"))
        .alias("request"),
        *[F.transform("_b", lambda b: b["text"]).alias("texts")] * with_texts)


def distinct_pending_texts(pending: DataFrame) -> DataFrame:
    """Pending sentences collapsed by text (newlines as spaces, stripped), with all their ids."""
    return (pending.withColumn("text", strip(newlines_to_spaces("text")))
            .groupBy("text")
            .agg(F.array_sort(F.collect_list("line_id")).alias("line_ids"),
                 F.count(F.lit(1)).alias("n")))


def distinct_pending_text_ids(pending: DataFrame) -> DataFrame:
    """``line_id, text_key``: every pending sentence with the smallest id of its text.

    Texts are compared as in :func:`distinct_pending_texts`. There is a row for
    each id, so a sentence that millions of postings share makes no long array.
    """
    texts = pending.select("line_id", strip(newlines_to_spaces("text")).alias("text"))
    keys = texts.groupBy("text").agg(F.min("line_id").alias("text_key"))
    return texts.join(keys, "text").select("line_id", "text_key")


def _clean_item(item: Column) -> Column:
    sentence = F.variant_get(item, "$.sentence", "variant")
    return F.struct(
        strip(F.try_variant_get(item, "$.line_id", "string")).alias("line_id"),
        F.when(F.schema_of_variant(sentence) == "STRING",
               strip(F.variant_get(sentence, "$", "string"))).alias("sentence"),
        variant_string_array(item, "$.codes").alias("codes"))


def _last_per_id(items: Column) -> Column:
    """Items whose ``line_id`` does not occur again later in the array."""
    return F.filter(items, lambda x, i: ~F.exists(F.slice(items, i + 2, F.size(items)),
                                                  lambda y: y["line_id"] == x["line_id"]))


def parsed_attempts(replies: DataFrame) -> DataFrame:
    """Replies with ``items`` (null unless the reply is a JSON object) and ``ok``.

    Items without a non-blank id are skipped; ``codes`` keeps string elements
    (empty when not an array); ``sentence`` is stripped when a string, else
    null. When an id repeats, the last item wins. Each step is its own
    projection, so the reply is parsed once and the cleaned items are
    computed once per reply, not once per comparison.
    """
    parsed = allow_repeated_keys(replies).withColumn("_v", json_object("reply"))
    cleaned = (parsed
               .withColumn("_obj", F.col("_v").isNotNull())
               .withColumn("_items", F.filter(
                   F.transform(F.coalesce(F.try_variant_get("_v", "$.items", "array<variant>"),
                                          F.array().cast("array<variant>")), _clean_item),
                   lambda x: x["line_id"].isNotNull() & (x["line_id"] != F.lit(""))))
               .drop("_v"))
    return (cleaned.withColumn("items", F.when(F.col("_obj"), _last_per_id(F.col("_items"))))
            .withColumn("ok", F.col("items").isNotNull())
            .drop("_obj", "_items"))


def parse_replies(replies: DataFrame) -> DataFrame:
    """One cleaned item per successful attempt and sentence id (ids outside the request kept).

    ``explode_outer`` and a filter after it, rather than ``explode``: the
    optimizer would otherwise infer a ``size(items) > 0`` filter and evaluate
    the whole item cleaning a second time below the projection.
    """
    return (parsed_attempts(replies).where(F.col("ok"))
            .select("batch_id", "attempt", F.explode_outer("items").alias("it"))
            .where(F.col("it").isNotNull())
            .select("batch_id", F.col("attempt").cast("int"), "it.line_id", "it.sentence",
                    "it.codes"))


def _first_success(replies: DataFrame) -> DataFrame:
    return (parsed_attempts(replies).where(F.col("ok"))
            .groupBy("batch_id")
            .agg(F.min_by(F.struct("attempt", "sent_at", "line_ids", "items"), "attempt")
                 .alias("a"))
            .select("batch_id", "a.attempt", "a.sent_at", "a.line_ids", "a.items"))


def _requested_lines(successes: DataFrame, *keep: str) -> DataFrame:
    """One row per requested id of each successful reply, with its item in ``_item``."""
    return (successes.select("batch_id", "sent_at", "items", *keep,
                             F.posexplode("line_ids").alias("batch_pos", "_id"))
            .withColumn("line_id", strip("_id"))
            .withColumn("_item", F.try_element_at(
                F.filter("items", lambda x: x["line_id"] == F.col("line_id")), F.lit(1))))


def _as_records(rows: DataFrame) -> DataFrame:
    """Records of requested lines; ``_src`` is the text of one whose item has no sentence."""
    return rows.select(
        "batch_id", "line_id",
        F.coalesce(F.col("_item.sentence"), F.col("_src"), F.lit("")).alias("sentence"),
        F.coalesce(F.col("_item.codes"), empty_strings()).alias("codes"),
        "sent_at", F.col("batch_pos").cast("int"))


def reconcile_with_order(replies: DataFrame, sentences: DataFrame) -> DataFrame:
    """Reconciled records plus ``sent_at`` and ``batch_pos`` for ordering against the log."""
    known = sentences.select("line_id", strip(newlines_to_spaces("text")).alias("_src"))
    return _as_records(_requested_lines(_first_success(replies)).join(known, "line_id", "left"))


def reconcile_with_texts(replies: DataFrame) -> DataFrame:
    """As :func:`reconcile_replies`, for replies whose successful attempt carries the requested ``texts``.

    Each reply holds all that its records need, so no rows are moved or joined.
    """
    successes = parsed_attempts(replies.where("texts IS NOT NULL")).where("ok")
    rows = _requested_lines(successes, "texts").withColumn(
        "_src", strip(newlines_to_spaces(F.get("texts", F.col("batch_pos")))))
    return _as_records(rows).select("batch_id", "line_id", "sentence", "codes")


def reconcile_replies(replies: DataFrame, sentences: DataFrame) -> DataFrame:
    """Exactly one record per requested id of each batch's first successful attempt."""
    return reconcile_with_order(replies, sentences).select("batch_id", "line_id", "sentence",
                                                           "codes")


def all_records(log_records: DataFrame, reconciled_ordered: DataFrame) -> DataFrame:
    """Log and reply records as ``line_id, sentence, codes, source, order``, later ones having a larger ``order``.

    Log records come first, by ``entry_id``, then replies by time, batch and position.
    Records without a ``line_id`` are left out.
    """
    log = log_records.select("line_id", "sentence", "codes", F.lit("log").alias("source"),
                             F.struct(F.lit(0).alias("src"), F.col("entry_id").alias("e"),
                                      F.lit(None).cast("timestamp").alias("t"),
                                      F.lit(None).cast("string").alias("b"),
                                      F.lit(None).cast("int").alias("p")).alias("order"))
    rep = reconciled_ordered.select(
        "line_id", "sentence", "codes", F.lit("reply").alias("source"),
        F.struct(F.lit(1).alias("src"), F.lit(None).cast("long").alias("e"),
                 F.col("sent_at").alias("t"), F.col("batch_id").alias("b"),
                 F.col("batch_pos").alias("p")).alias("order"))
    return log.unionByName(rep).where(F.col("line_id").isNotNull())


def merge_coding_replies(log_records: DataFrame, reconciled_ordered: DataFrame) -> DataFrame:
    """Latest codes per ``line_id``, in the order of :func:`all_records`."""
    return (all_records(log_records, reconciled_ordered).groupBy("line_id")
            .agg(F.max_by(F.struct("sentence", "codes", "source"), "order").alias("r"))
            .select("line_id", "r.sentence", "r.codes", "r.source"))


def failed_batches(replies: DataFrame) -> DataFrame:
    """Batches with no successful attempt: attempts, the last attempt's error, its line count."""
    p = parsed_attempts(replies)
    last_error = (F.when(F.col("error").isNotNull(), F.col("error"))
                  .when(F.col("reply").isNotNull() & ~F.col("ok"), F.lit(UNPARSEABLE)))
    return (p.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.max(F.col("ok").cast("int")).alias("_any_ok"),
                 F.max_by(F.struct(last_error.alias("last_error"),
                                   F.size("line_ids").cast("long").alias("lines")),
                          "attempt").alias("_last"))
            .where(F.col("_any_ok") == 0)
            .select("batch_id", "attempts", "_last.last_error", "_last.lines"))


def coding_progress(sentences: DataFrame, records: DataFrame, quarantined: DataFrame) -> DataFrame:
    """One row: sentences, logged, pending, unknown ids, re-logged ids, records, quarantined lines."""
    per_id = (records.where(F.col("line_id").isNotNull())
              .groupBy("line_id").agg(F.count(F.lit(1)).alias("n")))
    s = sentences.select("line_id", F.lit(True).alias("_s"))
    j = s.join(per_id, "line_id", "full_outer")
    n_records = records.agg(F.count(F.lit(1))).scalar()
    n_quarantined = quarantined.agg(F.count(F.lit(1))).scalar()
    return j.agg(
        F.count_if(F.col("_s").isNotNull()).cast("long").alias("sentences"),
        F.count_if(F.col("_s").isNotNull() & F.col("n").isNotNull()).cast("long").alias("logged"),
        F.count_if(F.col("_s").isNotNull() & F.col("n").isNull()).cast("long").alias("pending"),
        F.count_if(F.col("_s").isNull() & F.col("n").isNotNull()).cast("long")
        .alias("unknown_ids"),
        F.count_if(F.col("n") >= 2).cast("long").alias("relogged"),
        n_records.cast("long").alias("records"),
        n_quarantined.cast("long").alias("quarantined"))


def repeated_log_lines(records: DataFrame) -> DataFrame:
    """Ids logged more than once: count, first and last entry, and whether the codes disagree."""
    return (records.where(F.col("line_id").isNotNull())
            .groupBy("line_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("entry_id").alias("first_entry"),
                 F.max("entry_id").alias("last_entry"),
                 (F.min("codes") != F.max("codes")).alias("codes_differ"))
            .where(F.col("records") >= 2))


def comparable_text(text: str) -> Column:
    """A sentence's text without extra white space and closing punctuation."""
    c = F.col(text)
    # Most texts have single spaces and no other white space, which is quicker to see than to replace.
    single = ~c.rlike("[^ -~]") & ~c.contains("  ")
    return F.rtrim(strip(F.when(single, c).otherwise(collapse_whitespace(c))), F.lit(" .!?"))


def fitting_records(sentences: DataFrame, records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every sentence with the record that counts for it: ``job_id, line_id, own, record`` and the columns in ``keep``.

    An edit can renumber sentences, so a record (``line_id, sentence, codes, order``)
    fits a sentence of its posting with the same text. Those logged under the sentence's
    own id (``own``) go first, then the one with the largest ``order``. ``record`` holds
    ``order`` and ``codes``, and is null if none fits.
    """
    logged = (records.where("line_id IS NOT NULL AND sentence IS NOT NULL")
              .select(F.regexp_extract("line_id", r"(?s)\A(.*)_[^_]*\z", 1).alias("posting"),
                      comparable_text("sentence").alias("same"), F.col("line_id").alias("logged_id"), "order", "codes")
              .groupBy("posting", "same", "logged_id")
              .agg(F.max_by(F.struct("order", "codes"), "order").alias("record")))
    own = F.coalesce(F.col("logged_id") == F.col("line_id"), F.lit(False))
    return (sentences.select("job_id", "line_id", *keep, F.col("job_id").cast("string").alias("posting"),
                             comparable_text("text").alias("same"))
            .join(logged, ["posting", "same"], "left")
            .groupBy("job_id", "line_id", *keep)
            .agg(F.max_by(F.struct(own.alias("own"), "record"), F.struct(own, "record.order")).alias("best"))
            .select("job_id", "line_id", *keep, "best.own", "best.record"))


def carry_over_codes(sentences: DataFrame, records: DataFrame) -> DataFrame:
    """Codes for the current sentences of edited postings: ``job_id, line_id, entry_id, codes, status``.

    Status is ``kept`` if the record of :func:`fitting_records` was logged under the
    sentence's own id, ``moved`` if under another, and ``new``, with no codes,
    if the sentence must be coded.
    """
    best = fitting_records(sentences, records.withColumn("order", F.col("entry_id")))
    return best.select("job_id", "line_id", F.col("record.order").alias("entry_id"),
                       F.coalesce("record.codes", empty_strings()).alias("codes"),
                       F.when(F.col("record").isNull(), "new").when(F.col("own"), "kept")
                       .otherwise("moved").alias("status"))


def refreshed_codes(sentences: DataFrame, records: DataFrame) -> DataFrame:
    """Every sentence once, with the codes that count for it: ``job_id, line_id, line_no, text, codes, status``.

    Takes the records of :func:`all_records`. Status is ``coded``, ``empty`` if the record
    has no codes, or ``pending`` if none fits.
    """
    codes = F.coalesce("record.codes", empty_strings())
    return fitting_records(sentences, records, ("line_no", "text")).select(
        "job_id", "line_id", "line_no", "text", codes.alias("codes"),
        F.when(F.col("record").isNull(), "pending").when(F.size(codes) == 0, "empty").otherwise("coded").alias("status"))


def inconsistent_codings(records: DataFrame) -> DataFrame:
    """Texts that were coded in different ways: ``text, records, codings, main_codes, main_records``.

    Texts are compared as in :func:`comparable_text`, codings as sets of normalised codes; no
    codes is a coding too. ``main_codes`` is the most frequent coding, at a tie the first
    in order. Records are counted per text and coding before texts meet, so that
    boilerplate does not gather in one task.
    """
    codings = (records.where("sentence IS NOT NULL")
               .groupBy(comparable_text("sentence").alias("text"), code_set("codes").alias("codes"))
               .agg(F.count("*").alias("n")))
    return (codings.groupBy("text")
            .agg(F.sum("n").alias("records"), F.count("*").alias("codings"),
                 F.min_by(F.struct("codes", "n"), F.struct(-F.col("n"), "codes")).alias("main"))
            .where(F.col("codings") > 1)
            .select("text", "records", "codings", F.col("main.codes").alias("main_codes"),
                    F.col("main.n").alias("main_records")))
