"""Properties of the jobs that a single statement cannot state: sampling, batching, round trips,
resumable coding, approximate counts and the report files."""

from __future__ import annotations

import glob
import json
import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from themelens.functions.model import StandInModel
from themelens.operators import coding as cd
from themelens.operators import review as rv
from themelens.operators import taxonomy as tx
from themelens.plans import coding, inputs, reports, review, trace_jobs
from themelens.sources import files
from themelens.sources.tables import MissingColumnsError
from themelens.sources.taxonomy import taxonomy_edges


def test_sample_is_exact_and_ignores_partitioning(spark, medium_dir):
    sentences = inputs.sentences(spark, medium_dir)
    a = {r.job_id for r in rv.sample_jobs(sentences).collect()}
    b = {r.job_id for r in rv.sample_jobs(sentences.repartition(7, "line_id")).collect()}
    c = {r.job_id for r in rv.sample_jobs(sentences, seed=7).collect()}
    assert len(a) == 100 and a == b and a != c
    with pytest.raises(rv.SampleTooSmallError):
        rv.sample_jobs(sentences.where(F.col("job_id") < 0), n=1)


def test_annotation_sheet_covers_the_sample_in_text_order(spark, small_dir):
    sentences = inputs.sentences(spark, small_dir)
    sample = rv.sample_jobs(sentences)
    sheet = rv.annotation_sheet(sentences, sample).orderBy("job_id", "line_id").collect()
    assert {r.job_id for r in sheet} == {r.job_id for r in sample.collect()}
    keys = [(r.job_id, r.line_id) for r in sheet]
    assert keys == sorted(keys)
    assert all(r.code_human == "" and r.notes == "" for r in sheet)


def test_csv_round_trip_keeps_quotes_newlines_and_spaces(spark, scratch):
    # Made-up rows with the characters that break naive CSV writers.
    rows = [(1, 'say "hi", then go', "two\nlines", "  padded  "), (2, "", None, "é ü 中")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string")
    files.write_csv(df, f"{scratch}/out", order_by=["id"], bom=True)
    text = open(glob.glob(f"{scratch}/out/part-*.csv")[0], encoding="utf-8").read()
    assert text.startswith("﻿id,")
    back = files.read_csv(spark, f"{scratch}/out").orderBy("id").collect()
    # Empty and missing values are both written as empty fields, as report readers expect.
    assert [(r.a, r.c) for r in back] == [('say "hi", then go', "  padded  "), (None, "é ü 中")]
    assert back[0].b == "two\nlines"


def test_taxonomy_document_round_trip(spark, odd_dir):
    docs = trace_jobs.taxonomy_document_table(spark, odd_dir)
    back = taxonomy_edges(docs.withColumn("level", F.lit("x")).withColumn("form", F.lit("groups")))
    cols = ["taxonomy_id", "parent", "member", "group_pos", "member_pos"]
    original = trace_jobs.taxonomy_edges(spark, odd_dir).select(*cols)
    assert sorted(back.select(*cols).collect()) == sorted(original.collect())
    assert all(json.loads(r.body)["groups"] for r in docs.collect())


def test_batches_cover_pending_once_and_are_stable(spark, small_dir):
    pending = coding.pending_sentences(spark, small_dir)
    batches = cd.batch_requests(pending, "P", 50)
    rows = batches.collect()
    ids = [i for r in rows for i in r.line_ids]
    assert sorted(ids) == sorted(r.line_id for r in pending.collect())
    assert all(1 <= len(r.line_ids) <= 50 for r in rows)
    assert all(r.request.startswith("P\n\nInput:\n") for r in rows)
    again = {r.batch_id: r.line_ids for r in cd.batch_requests(pending, "P", 50).collect()}
    assert again == {r.batch_id: r.line_ids for r in rows}


class FailingModel:
    """A model whose service is down: every call raises."""

    def __call__(self, request: str) -> str:
        raise ConnectionError("service unavailable")


def failing_factory():
    return FailingModel()


def stand_in():
    return StandInModel()


# Python workers do not import the tests folder; ship this module's models by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_coding_resumes_and_failed_batches_stay_pending(spark, small_dir, scratch):
    sentences = inputs.sentences(spark, small_dir)
    log = inputs.records(spark, small_dir)
    pending = cd.pending_sentences(sentences, log).count()
    failed = coding.code_sentences_job(spark, sentences, log, scratch, failing_factory)
    assert failed.count() == 0
    first = coding.code_sentences_job(spark, sentences, log, scratch, stand_in)
    assert first.count() == pending
    assert first.select("line_id").distinct().count() == pending
    second = coding.code_sentences_job(spark, sentences, log, scratch, stand_in)
    assert second.count() == 0


def test_pair_counts_never_exceed_label_counts(spark, small_dir):
    prevalence = {r.theme: r.postings for r in reports.theme_prevalence(spark, small_dir)
                  .collect()}
    for r in reports.theme_cooccurrence(spark, small_dir).collect():
        assert r.postings <= min(prevalence[r.theme_a], prevalence[r.theme_b])


def test_trace_rows_follow_the_codes(spark, small_dir):
    attached = trace_jobs.attach_codes(spark, small_dir)
    expected = attached.select(F.greatest(F.size("codes"), F.lit(1)).alias("k")) \
        .agg(F.sum("k")).first()[0]
    assert trace_jobs.build_trace_table(spark, small_dir).count() == expected


def test_report_jobs_write_their_csvs(spark, small_dir, scratch):
    trace = inputs.trace(spark, small_dir)
    reports.cooccurrence_report_job(trace, inputs.profile_rules(spark, small_dir),
                                    f"{scratch}/co").collect()
    reports.category_report_job(trace, inputs.category_rules(spark, small_dir),
                                f"{scratch}/cat").collect()
    for name in ["theme_level_cooccurrence", "subtheme_level_cooccurrence",
                 "cross_theme_subtheme_pairs", "candidate_profile_table", "profile_samples"]:
        assert glob.glob(f"{scratch}/co/{name}/part-*.csv")
    for name in ["skills_expectations", "tooling_expectations", "credentials_expectations",
                 "practices_expectations", "example_evidence_trace"]:
        assert glob.glob(f"{scratch}/cat/{name}/part-*.csv")
    header = open(glob.glob(f"{scratch}/co/theme_level_cooccurrence/part-*.csv")[0]).readline()
    assert header.strip() == "Theme Pair,Theme A,Theme B,Number of Job Postings,% Jobs"
    with pytest.raises(MissingColumnsError):
        reports.category_report_job(trace.drop("theme"), inputs.category_rules(spark, small_dir),
                                    f"{scratch}/bad")


def test_missing_posting_columns_fail(spark, small_dir):
    df = inputs.postings(spark, small_dir).drop("description")
    from themelens.operators.postings import postings_checks
    with pytest.raises(MissingColumnsError):
        postings_checks(df)


def test_lookup_rules_differ_on_repeated_members(spark, odd_dir):
    lookup = tx.taxonomy_lookup(trace_jobs.taxonomy_edges(spark, odd_dir))
    repeated = lookup.where(F.col("n_edges") > 1).collect()
    assert repeated and any(r.first_parent != r.last_parent for r in repeated)


def test_review_mapping_writes_json_lines(spark, small_dir, scratch):
    out = review.map_review_records_job(spark, small_dir, scratch)
    lines = [json.loads(line) for p in glob.glob(f"{scratch}/annotated_records/part-*")
             for line in open(p, encoding="utf-8") if line.strip()]
    assert len(lines) == out.count()
    assert os.path.isdir(f"{scratch}/mapping_coverage")


def test_plain_files_read_like_the_tables(spark, small_dir, scratch):
    from themelens.sources.code_log import load_code_log, read_code_log_lines
    from themelens.sources.taxonomy import read_taxonomy_file
    log = inputs.code_log(spark, small_dir).orderBy("entry_id")
    lines = [r.line for r in log.collect()]
    with open(f"{scratch}/log.jsonl", "w", encoding="utf-8") as fh:
        fh.write("\n".join(line.replace("\n", " ") for line in lines) + "\n")
    back = read_code_log_lines(spark, f"{scratch}/log.jsonl", "run-a").orderBy("entry_id")
    assert [r.line for r in back.collect()] == [line.replace("\n", " ") for line in lines]
    assert load_code_log(back).count() == load_code_log(log).count()
    body = inputs.taxonomies(spark, small_dir).where("taxonomy_id = 'review-subthemes'") \
        .first().body
    with open(f"{scratch}/tax.json", "w", encoding="utf-8") as fh:
        fh.write(body)
    doc = read_taxonomy_file(spark, f"{scratch}/tax.json", "review-subthemes", "subtheme", "map")
    cols = ["parent", "member", "group_pos", "member_pos"]
    assert sorted(taxonomy_edges(doc).select(*cols).collect()) == sorted(
        trace_jobs.taxonomy_edges(spark, small_dir)
        .where("taxonomy_id = 'review-subthemes'").select(*cols).collect())
