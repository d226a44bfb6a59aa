"""Versions of postings, overlapping runs, replaced taxonomies, and themes over time."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from themelens.operators.cooccurrence import theme_cube, theme_trends
from themelens.operators.history import coded_versions, compare_runs
from themelens.plans import history, inputs, reports
from themelens.operators.taxonomy import parent_map
from themelens.operators.trace import attach_codes, build_trace

T = [datetime(2025, 3, 1) + timedelta(hours=k) for k in range(10)]


def test_each_record_sees_the_last_fetch_before_it(spark):
    postings = spark.createDataFrame(
        [(10, T[2], "old"), (10, T[2], "old"), (10, T[5], "new"), (10, T[7], "new"), (20, T[1], None), (20, T[3], ""),
         (30, T[1], None), (30, T[9], None)], "id long, fetched_at timestamp, description string")
    records = spark.createDataFrame(
        [(1, "10_0", T[1]), (2, "10_0", T[2]), (3, "10_1", T[4]), (4, "10_1", T[6]), (5, "10_1", T[8]), (6, "20_0", T[2]),
         (7, "30_0", T[2]), (8, "99_0", T[2]), (9, "10", T[8]), (10, None, T[8]), (11, "10_1_0", T[8]), (12, "010_0", T[8]),
         (13, "_", T[8])], "entry_id long, line_id string, written_at timestamp")
    found = {r.entry_id: tuple(r)[3:] for r in coded_versions(records, postings).collect()}
    nothing = (None, None, None, None)
    assert found == {
        1: (10, None, 3, None), 2: (10, T[2], 2, True), 3: (10, T[2], 2, True), 4: (10, T[5], 1, False), 5: (10, T[7], 0, False),
        6: (20, T[1], 1, True), 7: (30, T[1], 1, False), 8: nothing, 9: nothing, 10: nothing, 11: nothing, 12: nothing, 13: nothing}


def test_run_pairs_equal_a_comparison_of_all(spark):
    random.seed(4)
    log, entry = [], 0
    for run in range(25):
        start = datetime(2025, 1, 1) + timedelta(hours=random.randint(0, 900))
        for _ in range(random.randint(1, 6)):
            entry += 1
            line_id = random.choice([None, "plain", *(f"{k}_0" for k in range(12))])
            codes = random.choice([[], ["Git"], [" git "], ["git", "svn"]])
            log.append((entry, f"run{run}", start + timedelta(hours=random.choice([0, 1, 30, 200])), line_id, codes))
    table = spark.createDataFrame(log, "entry_id long, run_id string, written_at timestamp, line_id string, codes array<string>")
    spans, coded = {}, {}
    for _, run, at, line_id, codes in log:  # in the order of entry_id
        first, last = spans.get(run, (at, at))
        spans[run] = (min(first, at), max(last, at))
        if line_id and "_" in line_id:
            coded.setdefault(run, {})[line_id] = {c.strip().lower() for c in codes}
    expected = set()
    for a in spans:
        for b in spans:
            if (spans[a][0], a) < (spans[b][0], b):
                overlap = spans[b][0] <= spans[a][1]
                both = coded.get(a, {}).keys() & coded.get(b, {}).keys()
                if overlap or both:
                    expected.add((a, b, overlap, len(both), sum(coded[a][k] == coded[b][k] for k in both)))
    found = compare_runs(table, table)
    assert set(map(tuple, found.collect())) == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_taxonomy_change_lists_every_changed_row(spark, odd_dir, scratch):
    moved = history.taxonomy_change_job(spark, odd_dir, scratch).collect()
    edges = inputs.edges(spark, odd_dir)
    attached = attach_codes(inputs.sentences(spark, odd_dir), inputs.records(spark, odd_dir))
    old, new = (build_trace(attached, parent_map(edges, a, "code", "subtheme"), parent_map(edges, b, "subtheme", "theme"))
                for a, b in (history.RUN, history.REVIEW))
    rows = lambda df: Counter(map(tuple, df.collect()))
    before, after = rows(spark.read.parquet(f"{scratch}/rows_before")), rows(spark.read.parquet(f"{scratch}/rows_after"))
    assert before == rows(old.exceptAll(new)) and after == rows(new.exceptAll(old))
    assert sum(r.rows for r in moved) == before.total() > 0
    assert all(1 <= r.postings <= r.rows for r in moved)


def label_sets(spark):
    sets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a"]), (3, []), (4, ["b"]), (5, ["a"])], "job_id long, themes array<string>")
    at = lambda month: datetime(2025, month, 15)
    current = spark.createDataFrame(
        [(1, "X", "e", at(1)), (2, "X", None, at(1)), (3, "Y", "e", at(2)), (4, "Y", "e", at(2)), (5, "X", "e", at(5)), (6, "X", "e", at(9))],
        "id long, board string, employer string, posted_at timestamp")
    return sets, current


def test_cube_counts_postings_of_every_subtotal(spark):
    found = {tuple(r)[:4]: tuple(r)[4:] for r in theme_cube(*label_sets(spark)).collect()}
    assert found[None, None, None, "a"] == (3, 5, 60.0)
    assert found["X", None, None, "a"] == (3, 3, 100.0)
    assert found[None, "", None, "a"] == (1, 1, 100.0)  # a missing employer is no subtotal
    assert found[None, "e", None, "b"] == (2, 4, 50.0)
    assert found["X", "e", "2025-01", "b"] == (1, 1, 100.0)
    assert found[None, None, "2025-02", "b"] == (1, 2, 50.0)
    assert ("Y", None, None, "a") not in found


def test_trends_fill_missing_months(spark):
    found = {(r.month, r.theme): tuple(r)[2:] for r in theme_trends(*label_sets(spark)).collect()}
    assert len(found) == 10
    assert found["2025-01", "a"] == (2, 2, 1.0, None, 1.0)
    assert found["2025-02", "a"] == (0, 2, 0.0, -1.0, 0.5)
    assert found["2025-03", "b"] == (0, 0, None, None, 0.5)
    assert found["2025-04", "b"] == (0, 0, None, None, 0.5)
    assert found["2025-05", "b"] == (0, 1, 0.0, None, 0.0)


def test_subtotals_equal_the_plain_reports(spark, odd_dir):
    cube = reports.theme_cube(spark, odd_dir)
    rows = lambda df, *columns: {tuple(r) for r in df.select(*columns).collect()}
    assert rows(cube.where("board IS NULL AND employer IS NULL AND month IS NULL"), "theme", "postings", "pct") == rows(
        reports.theme_prevalence(spark, odd_dir), "theme", "postings", "pct")
    columns = ["month", "theme", "postings", "group_postings", "pct"]
    assert rows(cube.where("board IS NULL AND employer IS NULL AND month IS NOT NULL"), *columns) == rows(
        reports.monthly_theme_prevalence(spark, odd_dir).withColumnRenamed("month_postings", "group_postings"), *columns)


def test_larger_tables_are_sorted_in_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(history, "SORTED_ROWS", 100)
    rows = spark.read.parquet(f"{small_dir}/code_log.parquet").count() + spark.read.parquet(f"{small_dir}/postings.parquet").count()
    assert history.coded_versions(spark, small_dir).rdd.getNumPartitions() >= rows / 100 > 8
