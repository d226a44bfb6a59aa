"""Pending sentences share a key exactly when their texts are the same."""

from __future__ import annotations

from themelens.operators.coding import distinct_pending_text_ids
from themelens.plans import coding


def test_keys_of_copies_and_variants(spark):
    rows = [("1_2", "We are hiring."), ("1_10", " We are\nhiring. "), ("2_0", "we are hiring."), ("3_0", ""), ("2_9", " ")]
    got = distinct_pending_text_ids(spark.createDataFrame(rows, "line_id string, text string")).collect()
    assert {r.line_id: r.text_key for r in got} == {"1_2": "1_10", "1_10": "1_10", "2_0": "2_0", "3_0": "2_9", "2_9": "2_9"}


def test_as_many_keys_as_distinct_texts(spark, small_dir):
    ids = coding.distinct_pending_text_ids(spark, small_dir)
    texts = coding.distinct_pending_texts(spark, small_dir)
    assert ids.where("line_id = text_key").count() == texts.count()
    assert ids.count() == coding.pending_sentences(spark, small_dir).count()
