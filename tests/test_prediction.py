"""Predicted subthemes: written-out cues, and the score on sentences that were coded later."""

from __future__ import annotations

from pyspark.sql import functions as F

from themelens.operators import prediction as pn
from themelens.operators.taxonomy import parent_map
from themelens.plans import coding, inputs


def test_cues_and_frequent_texts(spark):
    lines = [*(f"Knows code review and thing {k}" for k in range(4)), *(f"Likes long walks in town {k}" for k in range(4))]
    records = [(k, text, ["review"] if "review" in text else []) for k, text in enumerate(lines)]
    records += [(100 + k, "We care.", ["values"]) for k in range(50)] + [(200, None, ["review"]), (201, "Odd.", ["unknown"])]
    codes = spark.createDataFrame([("review", "Quality"), ("values", "Culture")], "code string, subtheme string")
    texts = pn.labelled_texts(spark.createDataFrame(records, "entry_id long, sentence string, codes array<string>"), codes)
    pending = [("1", "Does CODE REVIEW!"), ("2", "We care."), ("3", "We care a lot."), ("4", ""), ("5", None), ("6", "We care.")]
    found = pn.predict_subthemes(spark.createDataFrame(pending, "line_id string, text string"), texts, pn.learn_cues(texts))
    # One text is no evidence for phrases, however often it was logged.
    assert {r.line_id: r.subthemes for r in found.collect()} == {
        "1": ["Quality"], "2": ["Culture"], "3": [], "4": [], "5": [], "6": ["Culture"]}


def test_predictions_match_later_codes(spark, medium_dir):
    subthemes = parent_map(inputs.edges(spark, medium_dir), inputs.RUN_SUBTHEMES, "code", "subtheme")
    coded = coding.reconcile_replies(spark, medium_dir)
    predicted = coding.predict_subthemes(spark, medium_dir)
    assert predicted.count() == coding.pending_sentences(spark, medium_dir).count()
    pairs = (predicted.join(coded, "line_id", "left_semi").select("line_id", F.explode("subthemes").alias("subtheme")))
    true = (coded.join(predicted, "line_id", "left_semi").select("line_id", F.explode("codes").alias("code"))
            .join(subthemes, "code").select("line_id", "subtheme").distinct())
    right = pairs.join(true, ["line_id", "subtheme"]).count()
    assert 2 * right / (pairs.count() + true.count()) >= 0.8


def test_words_of_a_text_are_found_once():
    assert str(pn.phrases(F.col("text"))).count("regexp_extract_all") == 1
