"""Whole studies, refreshed traces, and comparisons of codes and codings."""

from __future__ import annotations

import random
import sys
from itertools import combinations

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from themelens.operators import coding as cd
from themelens.operators.cooccurrence import subtheme_bundles
from themelens.operators.vocabulary import similar_codes
from themelens.plans import coding, inputs

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Gone:
    """A model that must not be asked."""

    def __call__(self, request: str) -> str:
        raise AssertionError("asked again")


def test_refreshed_codes_take_the_latest_fitting_record(spark):
    sentences = spark.createDataFrame(
        [(1, "1_0", 0, "Knows Go."), (1, "1_1", 1, "Likes  tea!"), (1, "1_2", 2, "New."), (2, "2_0", 0, "Likes tea")],
        "job_id long, line_id string, line_no int, text string")
    log = spark.createDataFrame(
        [(1, "1_0", "Likes tea", ["tea"]), (2, "1_5", "Knows Go", ["go"]), (3, "1_6", "Knows Go", ["golang"]), (4, "2_0", "Likes tea.", []),
         (5, None, "New.", ["x"]), (6, "1_2", None, ["x"])],
        "entry_id long, line_id string, sentence string, codes array<string>")
    replies = spark.createDataFrame([("b", "1_1", "Likes tea", ["hot drinks"], 0)],
                                    "batch_id string, line_id string, sentence string, codes array<string>, batch_pos int")
    records = cd.all_records(log, replies.withColumn("sent_at", F.lit("2024-01-01").cast("timestamp")))
    found = {r.line_id: (r.codes, r.status) for r in cd.refreshed_codes(sentences, records).collect()}
    assert found == {"1_0": (["golang"], "coded"), "1_1": (["hot drinks"], "coded"), "1_2": ([], "pending"), "2_0": ([], "empty")}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_codes_misses_no_pair(spark):
    """Random codes with edits in them, of every length around the one from which codes count as long."""
    rng = random.Random(7)
    codes = {"unit test", "unit testing", "git", "gis", "gits", "", "é€😀x", "é€😀y", "a", "b"}
    for length in [*range(3, 20), 30, 36, 37, 40, 47, 48, 49, 50, 60, 80]:
        for _ in range(4):
            word = [rng.choice("ab c") for _ in range(length)]
            codes.add("".join(word))
            for edits in (length // 5, length // 4, length // 3):
                other = list(word)
                for _ in range(edits):
                    at, kind = rng.randrange(len(other)), rng.randrange(3)
                    other[at:at + (kind > 0)] = [] if kind == 1 and len(other) > 1 else [rng.choice("abcd")]
                codes.add("".join(other))
    counts = {}
    for k, code in enumerate(sorted(codes)):
        key = " ".join(code.split())
        counts[key] = counts.get(key, 0) + k
    freq = spark.createDataFrame([(c, k) for k, c in enumerate(sorted(codes))], "code string, n long")
    expected = {(a, b, distance(a, b), counts[a], counts[b]) for a, b in combinations(sorted(c for c in counts if c), 2)
                if 4 * distance(a, b) <= max(len(a), len(b))}
    found = [tuple(r) for r in similar_codes(freq).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert ("unit test", "unit testing") in {f[:2] for f in found} and len(expected) > 200


def test_bundles_of_every_size(spark):
    rng = random.Random(3)
    sets = [sorted(s for s in "ABCDEFG" if rng.random() < 0.5) for _ in range(70)] + [[]] * 30
    found = subtheme_bundles(spark.createDataFrame([(s,) for s in sets], "subthemes array<string>"), 7.0)
    expected = {}
    for size in range(3, 8):
        for bundle in combinations("ABCDEFG", size):
            n = sum(set(bundle) <= set(s) for s in sets)
            if n >= 7:
                expected[" + ".join(bundle)] = n
    assert {r.bundle: r.postings for r in found.collect()} == expected
    assert {len(b.split(" + ")) for b in expected} >= {3, 4}
    assert subtheme_bundles(spark.createDataFrame([], "subthemes array<string>")).count() == 0


def test_exchanged_codes_are_suspect(spark, medium_dir, scratch):
    """Every fortieth record gets the codes of another, an error made up for the test."""
    log = inputs.records(spark, medium_dir)
    others = log.where("entry_id % 40 = 7").selectExpr("entry_id + 13 AS entry_id", "codes AS other")
    wrong = log.join(others, "entry_id", "left")
    judged = coding.suspect_codings_job(wrong.withColumn("codes", F.coalesce("other", "codes")).drop("other"), scratch)
    changed = wrong.select("entry_id", F.coalesce(F.array_sort("other") != F.array_sort("codes"), F.lit(False)).alias("changed"))
    share = {r.changed: r.share for r in judged.join(changed, "entry_id").groupBy("changed")
             .agg(F.avg(F.col("suspect").cast("int")).alias("share")).collect()}
    assert share[True] >= 0.85 and share[False] <= 0.1
    assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(
        f"{scratch}/review_sheet").count() == judged.where("suspect").count()


def test_small_vocabulary_is_compared_by_many_tasks(spark):
    codes = spark.createDataFrame([("unit test", 1), ("unit testing", 2), ("na\U0001f600ve", 1), ("na\U0001f601ve", 1)], "code string, n long")
    found = similar_codes(codes)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.code_a, r.code_b, r.distance) for r in found.collect()} == {
        ("unit test", "unit testing", 3), ("na\U0001f600ve", "na\U0001f601ve", 1)}
