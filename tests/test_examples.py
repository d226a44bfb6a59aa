"""Jobs on small made-up rows with written-out results."""

from __future__ import annotations

import glob
import sys
import time

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from themelens.functions.model import StandInModel
from themelens.operators import coding as cd
from themelens.operators import review as rv
from themelens.operators.taxonomy import audit_taxonomy
from themelens.operators.vocabulary import code_saturation
from themelens.plans import coding, inputs, reports, review, trace_jobs
from themelens.sources.code_log import CorruptLogLineError, load_code_log
from themelens.sources.files import write_csv
from themelens.sources.taxonomy import (BrokenTaxonomyError, require_valid, taxonomy_checks, taxonomy_document,
                                        taxonomy_edges)


class CountingModel(StandInModel):
    """Notes every call as a line of a file."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, request: str) -> str:
        with open(self.path, "a") as calls:
            calls.write("call\n")
        return super().__call__(request)


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_stopped_coding_run_repeats_no_call(spark, scratch, monkeypatch):
    sentences = spark.range(130).selectExpr("id AS job_id", "concat(id, '_0') AS line_id", "0 AS line_no",
                                            "'Knows python and kotlin.' AS text")
    none = spark.createDataFrame([], "line_id string")
    path, log_wave = f"{scratch}/calls", coding._log_wave

    def run():
        return coding.code_sentences_job(spark, sentences, none, f"{scratch}/job", lambda: CountingModel(path))

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(coding, "_log_wave", stop)
    with pytest.raises(KeyboardInterrupt):
        run()
    assert len(open(path).readlines()) == 3
    monkeypatch.setattr(coding, "_log_wave", log_wave)
    rows = run().collect()
    assert len(open(path).readlines()) == 3
    assert len({r.line_id for r in rows}) == len(rows) == 130
    assert {(r.sentence, *r.codes) for r in rows} == {("Knows python and kotlin.", "python", "kotlin")}
    assert run().count() == 0


def test_strict_log_names_the_first_corrupt_line(spark):
    # Deliberately corrupted lines.
    log = spark.createDataFrame([(9, "r", None, "{"), (4, "r", None, "{} {}"), (1, "r", None, "{}")],
                                "entry_id long, run_id string, written_at timestamp, line string")
    with pytest.raises(CorruptLogLineError, match="entry_id 4$"):
        load_code_log(log, strict=True)


def test_carried_over_codes(spark):
    sentences = spark.createDataFrame(
        [(1, "1_0", "New intro."), (1, "1_1", "Uses  git!"), (1, "1_2", "Same."), (2, "2_0", "Uses git"), (2, "2_1", None)],
        "job_id long, line_id string, text string")
    records = spark.createDataFrame(
        [(1, "1_0", "Uses git.", ["git"]), (2, "1_2", "Same", ["old"]), (3, "1_2", "Same", ["own"]),
         (4, "1_7", "Same", ["later"]), (5, None, "Uses git", ["x"]), (6, "2_0", None, ["y"]), (7, "12_0", "New intro.", ["z"])],
        "entry_id long, line_id string, sentence string, codes array<string>")
    rows = cd.carry_over_codes(sentences, records).orderBy("line_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "1_0", None, [], "new"), (1, "1_1", 1, ["git"], "moved"), (1, "1_2", 3, ["own"], "kept"),
        (2, "2_0", None, [], "new"), (2, "2_1", None, [], "new")]


def test_code_saturation(spark):
    records = spark.createDataFrame(
        [(["SQL", "git", " "], "2025-03-31 23:59:59"), (["sql ", "Git", "go"], "2025-04-01 00:00:00"),
         ([], "2025-04-02 00:00:00"), (["go"], "2025-06-01 00:00:00")], "codes array<string>, at string")
    rows = code_saturation(records.withColumn("written_at", F.col("at").cast("timestamp"))).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [("2025-03", 1, 2, 2, 2), ("2025-04", 2, 3, 1, 3), ("2025-06", 1, 1, 0, 3)]


def test_agreement_of_reviewers_and_model(spark):
    review_rows = spark.createDataFrame(
        [(1, "a", "Ann", ["SQL"]), (2, "b", "Ann", ["git"]), (3, "c", "Bo", None), (4, "d", "Bo", ["go"])],
        "record_id long, line_id string, coder string, codes array<string>")
    log = spark.createDataFrame([(1, "a", ["git"]), (2, "a", ["sql"]), (3, "b", ["git", "sql"]), (4, "c", ["go"])],
                                "entry_id long, line_id string, codes array<string>")
    agreement = rv.review_code_agreement(review_rows, log)
    row = rv.review_agreement_summary(review_rows, agreement).first()
    assert (row.reviewed, row.compared, row.mean_jaccard, row.exact_share) == (4, 2, 0.75, 0.5)
    assert [tuple(c) for c in row.coders] == [("Ann", 2, 1), ("Bo", 0, 0)]
    nothing = rv.review_agreement_summary(review_rows.limit(0), agreement).first()
    assert tuple(nothing) == (0, 0, None, None, [])

    edges = spark.createDataFrame(
        [("review-subthemes", "Data", "sql", 0, 0), ("review-subthemes", "Tools", "git", 1, 0),
         ("review-themes", "Storage", "Data", 0, 0), ("review-themes", "Craft", "Tools", 1, 0),
         ("review-themes", "Unused", "Other", 2, 0)],
        "taxonomy_id string, parent string, member string, group_pos int, member_pos int")
    rows = rv.theme_agreement(rv.compared_codes(review_rows, log), edges).orderBy("theme").collect()
    assert [tuple(r) for r in rows] == [
        ("Craft", 2, 1, 1, 1, 1.0), ("Storage", 2, 1, 2, 1, 0.0), ("Unused", 2, 0, 0, 0, None)]


def test_taxonomy_checks(spark):
    # Some of these documents are deliberately corrupted.
    bodies = {
        "a": ("groups", '{"groups": [{"name": "x", "members": ["m"]}, {"name": "y"}], "note": 1}', (True, 2, 1)),
        "b": ("map", '{"x": ["m", "n"], "y": []}', (True, 2, 1)),
        "c": ("groups", '{"groups": []}', (False, None, None)),
        "d": ("groups", '{"groups": [{"name": "x", "members": [1]}]}', (False, None, None)),
        "e": ("map", '{"x": ["m"]} x', (False, None, None)),
        "f": ("map", '{"x": "m"}', (False, None, None)),
        "g": ("list", '{"x": ["m"]}', (False, None, None)),
        "h": ("groups", '{"groups": [{"members": ["m"]}]}', (False, None, None)),
        "i": ("map", None, (False, None, None))}
    table = spark.createDataFrame([(k, form, body) for k, (form, body, _) in bodies.items()],
                                  "taxonomy_id string, form string, body string")
    found = {r.taxonomy_id: (r.valid, r.groups, r.empty_groups) for r in taxonomy_checks(table).collect()}
    assert found == {k: expected for k, (_, _, expected) in bodies.items()}
    require_valid(table, "a", "b")
    with pytest.raises(BrokenTaxonomyError, match="c, z$"):
        require_valid(table, "a", "c", "z")


def test_imported_trace_equals_the_trace(spark, odd_dir):
    columns = ["job_id", "line_id", "line_no", "sentence", "code", "subtheme", "theme"]
    read = trace_jobs.import_trace(spark, odd_dir)
    built = trace_jobs.build_trace(spark, odd_dir).select(columns).fillna("")
    assert read.columns == columns and dict(read.dtypes)["job_id"] == "bigint"
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, built.collect()))


@pytest.mark.parametrize("job, names", [
    (reports.profile_summary, ["candidate_profile_table"]),
    (reports.profile_samples, ["profile_samples"]),
    (reports.category_summary, ["skills_expectations", "tooling_expectations", "credentials_expectations",
                                "practices_expectations"]),
    (reports.evidence_trace, ["example_evidence_trace"])])
def test_reports_are_exported(spark, small_dir, scratch, monkeypatch, job, names):
    monkeypatch.setattr(reports, "new_work_dir", lambda spark, purpose: f"{scratch}/{purpose}")
    rows = job(spark, small_dir).count()
    written = [spark.read.csv(glob.glob(f"{scratch}/*/{name}")[0], header=True, multiLine=True, escape='"').count()
               for name in names]
    assert sum(written) == rows > 0


def test_annotation_sheet_query_covers_the_sample(spark, small_dir):
    sentences = inputs.sentences(spark, small_dir)
    expected = rv.annotation_sheet(sentences, rv.sample_jobs(sentences)).collect()
    assert review.annotation_sheet(spark, small_dir).collect() == expected


class DyingModel(CountingModel):
    """Takes its worker down when it meets the word ``fatal``, after the other requests are done."""

    def __call__(self, request: str) -> str:
        if "fatal" in request:
            while len(open(self.path).readlines()) < 3:
                time.sleep(0.1)
            time.sleep(2)
            raise SystemExit("made up for the test")
        return super().__call__(request)


def test_finished_batches_of_a_stopped_wave_are_not_sent_again(spark, scratch):
    sentences = spark.range(200).selectExpr(
        "id AS job_id", "concat(id, '_0') AS line_id", "0 AS line_no", "if(id = 77, 'fatal', 'Knows python.') AS text")
    none, path = spark.createDataFrame([], "line_id string"), f"{scratch}/calls"
    open(path, "w").close()
    with pytest.raises(Exception):
        coding.code_sentences_job(spark, sentences, none, f"{scratch}/job", lambda: DyingModel(path))
    assert len(open(path).readlines()) == 3
    rows = coding.code_sentences_job(spark, sentences, none, f"{scratch}/job", lambda: CountingModel(path)).collect()
    assert len(open(path).readlines()) == 4  # only the batch that was lost
    assert len({r.line_id for r in rows}) == len(rows) == 200


def test_groups_of_one_name_are_sized_together(spark):
    edges = spark.createDataFrame([("t", "A", "x", 0, 0), ("t", "A", "y", 1, 0), ("t", "B", "z", 2, 0)],
                                  "taxonomy_id string, parent string, member string, group_pos int, member_pos int")
    groups = edges.select("taxonomy_id", "group_pos", F.col("parent").alias("name"))
    limits = {"min_groups": 1, "max_groups": 9, "min_size": 2, "max_size": None}
    found = audit_taxonomy(edges, groups, edges.select("member"), "t", limits)
    assert [tuple(r) for r in found.collect()] == [("t", "group_size", "B", 1)]


def test_written_taxonomy_keeps_free_positions(spark):
    edges = spark.createDataFrame([("t", "A", "x", 1, 0), ("t", "A", "y", 1, 1), ("t", "B", "z", 3, 0)],
                                  "taxonomy_id string, parent string, member string, group_pos int, member_pos int")
    document = taxonomy_document(edges).selectExpr("taxonomy_id", "'subtheme' AS level", "'groups' AS form", "body")
    assert sorted(map(tuple, taxonomy_edges(document).select(edges.columns).collect())) == sorted(map(tuple, edges.collect()))


def test_only_matched_codes_label_a_record(spark):
    resolved = spark.createDataFrame([(1, 0, "a", "S", "T", True), (1, 1, "b", "", "U", False)],
                                     "record_id long, code_pos int, code string, subtheme string, theme string, matched boolean")
    row = rv.annotate_records(spark.createDataFrame([(1,)], "record_id long"), resolved).first()
    assert (row.subthemes, row.themes) == (["S"], ["T"])


def test_filled_sheet_comes_back_as_review_records(spark, scratch, small_dir):
    # A made-up sheet with everything that a CSV can break.
    cells = [(7, "7_0", 'say "hi", NA\nnew line', " Git ;; svn, cvs;Git ;", "", "", ""), (7, "7_0", "NA", "", "", "", " n\r\n"),
             (7, "7_0", "NA", "", "", "", " n\r\n"), (8, "8_1", "", " ; ", "x", "y", "ok")]
    sheet = spark.createDataFrame(cells, "job_id long, line_id string, text string, code_human string,"
                                         " subtheme_human string, theme_human string, notes string")
    write_csv(sheet, f"{scratch}/sheet", bom=True)
    found = review.import_annotation_sheet_job(spark, f"{scratch}/sheet", f"{scratch}/tables")
    assert sorted(map(tuple, found.collect())) == [
        (7, "7_0", "NA", [], " n\r\n"), (7, "7_0", "NA", [], " n\r\n"),
        (7, "7_0", 'say "hi", NA\nnew line', ["Git", "svn, cvs", "Git"], ""), (8, "8_1", "", [], "ok")]
    inputs.taxonomies(spark, small_dir).write.parquet(f"{scratch}/tables/taxonomies.parquet")
    assert review.map_review_records(spark, f"{scratch}/tables").count() == 4


def test_fast_model_needs_few_waves_and_tasks(spark, scratch):
    sentences = spark.range(60_000).selectExpr("id AS job_id", "concat(id, '_0') AS line_id", "0 AS line_no",
                                               "'Knows python.' AS text")
    none, path = spark.createDataFrame([], "line_id string"), f"{scratch}/calls"
    rows = coding.code_sentences_job(spark, sentences, none, f"{scratch}/job", lambda: CountingModel(path))
    assert rows.select("line_id").distinct().count() == rows.count() == 60_000
    assert len(open(path).readlines()) == spark.read.parquet(*glob.glob(f"{scratch}/job/batches/*")).count() <= 1_202
    assert len(glob.glob(f"{scratch}/job/replies/*/*")) <= 5
    assert len(glob.glob(f"{scratch}/job/replies/*/*/part-*")) < 600


def test_cost_of_starting_tasks_makes_no_more_waves(spark, scratch):
    sentences = spark.range(60_000).selectExpr("id AS job_id", "concat(id, '_0') AS line_id", "0 AS line_no",
                                               "'Knows python.' AS text")

    def slow_to_start():
        time.sleep(0.2)
        return StandInModel()

    rows = coding.code_sentences_job(spark, sentences, spark.createDataFrame([], "line_id string"), f"{scratch}/job",
                                     slow_to_start)
    assert rows.select("line_id").distinct().count() == rows.count() == 60_000
    assert len(glob.glob(f"{scratch}/job/replies/*/*")) == 2


def test_trace_reads_no_sentences_out_of_the_log(spark, small_dir):
    plan = inputs.trace(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "$.codes" in plan and "$.sentence" not in plan
