"""Category matches with a known taxonomy, top codes in one pass, and postings counted without splitting them."""

from __future__ import annotations

from pyspark.sql import functions as F
from themelens.operators.segment import has_sentences, split_sentences
from themelens.plans import inputs, reports

MATCH = "section string, category string, code string, job_id long, direct boolean"


def test_only_coded_sentences_are_joined_for_categories(spark, small_dir):
    plan = reports.category_matches(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan


def test_postings_with_sentences_are_those_of_the_trace(spark, small_dir, odd_dir):
    texts = [None, "", " \n", "Go.", ";" * 300, "; and or" * 60, " , and " * 60 + "x", "and", " " * 300, '"' * 300]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(has_sentences(F.col("text")) == (F.size(split_sentences(F.col("text"))) > 0)).collect()] == [True] * 10
    for folder in (small_dir, odd_dir):
        of_trace = inputs.trace(spark, folder).agg(F.count_distinct("job_id")).first()[0]
        assert spark.range(1).select(inputs.n_postings(spark, folder)).first()[0] == of_trace
