"""Streaming jobs: the final tables equal the batch jobs, over several micro-batches and a restart.

The feeds are cut into three files in row order and offered one file per
micro-batch; the first run sees two files, the second run resumes from the
checkpoint after the third file lands.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from themelens.functions.model import stand_in_factory
from themelens.plans import coding, inputs, reports, streams, trace_jobs
from themelens.streaming.activity import hourly_activity_job, hourly_counts
from themelens.streaming.code_log import stream_code_log_job
from themelens.streaming.coding import stream_code_sentences_job
from themelens.streaming.postings import stream_current_postings_job


def _rows(df):
    return sorted((tuple(_freeze(v) for v in r) for r in df.collect()), key=repr)


def _freeze(v):
    return tuple(v) if isinstance(v, list) else v


def _land(table_path: str, folder: str, parts: list[int]) -> None:
    """Write the chosen thirds of a table, in row order, as separate files."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_path)
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    for p in parts:
        pq.write_table(table.slice(cuts[p], cuts[p + 1] - cuts[p]),
                       os.path.join(folder, f"part-{p}.parquet"))


@pytest.fixture()
def feeds(odd_dir, scratch):
    def land(parts):
        _land(os.path.join(odd_dir, "postings.parquet"), f"{scratch}/postings", parts)
        _land(os.path.join(odd_dir, "code_log.parquet"), f"{scratch}/code_log", parts)
        return f"{scratch}/postings", f"{scratch}/code_log"
    return land


def test_current_postings_resume(spark, odd_dir, scratch, feeds):
    postings, _ = feeds([0, 1])
    stream_current_postings_job(spark, postings, f"{scratch}/job", files_per_batch=1)
    feeds([2])
    out = stream_current_postings_job(spark, postings, f"{scratch}/job", files_per_batch=1)
    assert _rows(out) == _rows(trace_jobs.current_postings(spark, odd_dir))


def test_code_log_resume(spark, odd_dir, scratch, feeds):
    _, log = feeds([0, 1])
    stream_code_log_job(spark, log, f"{scratch}/job", files_per_batch=1)
    feeds([2])
    out = stream_code_log_job(spark, log, f"{scratch}/job", files_per_batch=1)
    assert _rows(out) == _rows(trace_jobs.load_code_log(spark, odd_dir))


def test_trace_and_pairs_resume(spark, odd_dir, scratch, feeds):
    postings, log = feeds([0, 1])
    taxonomies = inputs.taxonomies(spark, odd_dir)
    streams.trace_stream(spark, postings, log, taxonomies, f"{scratch}/job", 1, True).run()
    feeds([2])
    job = streams.trace_stream(spark, postings, log, taxonomies, f"{scratch}/job", 1, True)
    job.run()
    assert _rows(job.trace_view()) == _rows(trace_jobs.build_trace_table(spark, odd_dir))
    assert _rows(job.theme_cooccurrence()) == _rows(reports.theme_cooccurrence(spark, odd_dir))


def test_code_sentences_resume(spark, odd_dir, scratch, feeds):
    postings, _ = feeds([0, 1])
    log = inputs.records(spark, odd_dir)
    stream_code_sentences_job(spark, postings, log, f"{scratch}/job", stand_in_factory,
                              files_per_batch=1)
    feeds([2])
    out = stream_code_sentences_job(spark, postings, log, f"{scratch}/job", stand_in_factory,
                                    files_per_batch=1)
    expected = coding.code_sentences(spark, odd_dir)
    got = _rows(out)
    assert len({r[0] for r in got}) == len(got)
    assert {r[0] for r in got} == {r[0] for r in _rows(expected)}


def test_trace_small_micro_batch_reads_only_its_buckets(spark, odd_dir, scratch, feeds):
    import datetime as dt

    import pyarrow as pa

    postings, log = feeds([0, 1, 2])
    taxonomies = inputs.taxonomies(spark, odd_dir)
    streams.trace_stream(spark, postings, log, taxonomies, f"{scratch}/job", 1, True).run()
    # A made-up later fetch of one posting with a new description.
    table = pq.read_table(os.path.join(odd_dir, "postings.parquet"))
    first = table.slice(0, 1).to_pylist()[0]
    first["description"] = "Made-up text for a refetch. It has two sentences."
    first["fetched_at"] = first["fetched_at"] + dt.timedelta(days=400)
    refetch = pa.Table.from_pylist([first], schema=table.schema)
    pq.write_table(refetch, os.path.join(postings, "part-3.parquet"))
    job = streams.trace_stream(spark, postings, log, taxonomies, f"{scratch}/job", 1, True)
    job.run()
    tables = f"{scratch}/tables"
    os.makedirs(tables)
    pq.write_table(pa.concat_tables([table, refetch]), f"{tables}/postings.parquet")
    for name in ("code_log", "taxonomies"):
        pq.write_table(pq.read_table(os.path.join(odd_dir, f"{name}.parquet")),
                       f"{tables}/{name}.parquet")
    assert _rows(job.trace_view()) == _rows(trace_jobs.build_trace_table(spark, tables))
    assert _rows(job.theme_cooccurrence()) == _rows(reports.theme_cooccurrence(spark, tables))


def test_last_theme_pair_disappears(spark, odd_dir, scratch, feeds):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.compute as pc

    _, log = feeds([0, 1, 2])
    job_id = trace_jobs.job_label_sets(spark, odd_dir).where("size(themes) > 1").agg({"job_id": "min"}).first()[0]
    table = pq.read_table(os.path.join(odd_dir, "postings.parquet"))
    only = table.filter(pc.equal(table["id"], job_id))
    postings = f"{scratch}/one-posting"
    os.makedirs(postings)
    pq.write_table(only, f"{postings}/part-0.parquet")
    taxonomies = inputs.taxonomies(spark, odd_dir)
    job = streams.trace_stream(spark, postings, log, taxonomies, f"{scratch}/job", with_pairs=True)
    job.run()
    assert job.theme_cooccurrence().count() > 0
    # A made-up later fetch without text leaves the posting without labels.
    newest = max(t for t in only["fetched_at"].to_pylist() if t)
    emptied = only.slice(0, 1).to_pylist()[0] | {"description": "", "fetched_at": newest + dt.timedelta(days=1)}
    pq.write_table(pa.Table.from_pylist([emptied], schema=table.schema), f"{postings}/part-1.parquet")
    job = streams.trace_stream(spark, postings, log, taxonomies, f"{scratch}/job", with_pairs=True)
    job.run()
    assert job.theme_cooccurrence().collect() == []


def test_category_prevalence_resumes(spark, odd_dir, scratch, feeds):
    postings, log = feeds([0, 1])
    rules = inputs.category_rules(spark, odd_dir)
    job = lambda: streams.trace_stream(spark, postings, log, inputs.taxonomies(spark, odd_dir), f"{scratch}/job",
                                       files_per_batch=1, category_rules=rules)
    job().run()
    feeds([2])
    resumed = job()
    resumed.run()
    assert _rows(resumed.category_prevalence()) == _rows(
        reports.category_prevalence(spark, odd_dir).select("section", "category", "jobs", "pct"))


def test_a_category_falls_to_zero_when_its_last_posting_is_edited(spark, small_dir, scratch):
    at = lambda day: datetime(2025, 1, day)
    rule = [("skills", "Git", "git", None, None, 1)]
    rules = spark.createDataFrame(rule, "section string, category string, pattern string, count_text string, rep_pattern string, rule_pos int")
    fetch = "id long, job_title string, description string, fetched_at timestamp"
    spark.createDataFrame([(1, "t", "Uses git.", at(1)), (2, "t", "Other.", at(1))], fetch).coalesce(1).write.parquet(f"{scratch}/postings")
    spark.createDataFrame([(1, "r", at(2), '{"line_id": "1_0", "sentence": "Uses git.", "codes": ["git"]}')],
                          "entry_id long, run_id string, written_at timestamp, line string").write.parquet(f"{scratch}/log")
    def counted():
        job = streams.trace_stream(spark, f"{scratch}/postings", f"{scratch}/log", inputs.taxonomies(spark, small_dir),
                                   f"{scratch}/job", category_rules=rules)
        job.run()
        return [tuple(r) for r in job.category_prevalence().collect()]
    assert counted() == [("skills", "Git", 1, 50.0)]
    spark.createDataFrame([(1, "t", "", at(3))], fetch).write.mode("append").parquet(f"{scratch}/postings")
    assert counted()[0][:3] == ("skills", "Git", 0)


def test_hourly_activity_resumes(spark, odd_dir, scratch, feeds):
    postings, log = feeds([0, 1])
    hourly_activity_job(spark, postings, log, f"{scratch}/job", files_per_batch=1)
    feeds([2])
    found = hourly_activity_job(spark, postings, log, f"{scratch}/job", files_per_batch=1)
    whole = hourly_counts(inputs.postings(spark, odd_dir), inputs.code_log(spark, odd_dir))
    assert _rows(found) == _rows(whole)
    assert found.groupBy().sum("lines").first()[0] == inputs.code_log(spark, odd_dir).count()
    assert found.groupBy().sum("corrupt_lines").first()[0] == inputs.quarantine(spark, odd_dir).count() > 0


def test_hours_late_fetches_and_copies(spark):
    at = datetime(2025, 1, 20, 5)
    fetches = spark.createDataFrame(
        [(1, at, at - timedelta(days=7)), (2, at, at - timedelta(days=7, seconds=1)), (2, at, at - timedelta(days=7, seconds=1)),
         (1, at - timedelta(seconds=1), at - timedelta(days=1))], "id long, fetched_at timestamp, posted_at timestamp")
    lines = spark.createDataFrame([(1, "r", at, ""), (2, "r", at, "{broken"), (3, "r", at, "{}")],  # made-up log lines
                                  "entry_id long, run_id string, written_at timestamp, line string")
    assert _rows(hourly_counts(fetches, lines)) == [(at - timedelta(hours=1), 1, 0, 0, 0), (at, 2, 1, 3, 1)]


def test_coding_stream_reads_the_log_once(spark, scratch, feeds):
    postings, path = feeds([0, 1, 2])[0], f"{scratch}/reads"

    def noted(line_id):
        with open(path, "a") as reads:
            reads.write("read\n")
        return line_id

    log = spark.range(1).select(F.udf(noted, "string")(F.lit("no such sentence")).alias("line_id"))
    stream_code_sentences_job(spark, postings, log, f"{scratch}/job", stand_in_factory, files_per_batch=1)
    assert len(open(path).readlines()) == 1
