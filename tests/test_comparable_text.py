"""Texts are compared without extra white space and closing punctuation."""

from __future__ import annotations

from pyspark.sql import functions as F

from themelens.functions.text import collapse_whitespace, strip
from themelens.operators.coding import comparable_text


def test_single_spaces_are_not_replaced_but_others_are(spark):
    texts = ["Plain text.", " two  spaces !", "tab\there?. ", "no break .", "café a b", ". ! ?", "", "x\n", "a . b\x1f", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    every = F.regexp_replace(strip(collapse_whitespace("t")), r"[ .!?]+\z", "")
    found = rows.select(comparable_text("t").alias("a"), every.alias("b")).collect()
    assert [r.a for r in found] == [r.b for r in found]
    assert [r.a for r in found][:4] == ["Plain text", "two spaces", "tab here", "no break"]
