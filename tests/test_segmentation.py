"""Sentences of made-up descriptions, written out, and stripping of every kind of white space."""

from __future__ import annotations

from pyspark.sql import functions as F

from themelens.functions.text import strip
from themelens.operators.segment import segment_postings

P, Q = "p" * 120, "q" * 120
SENTENCES = [
    (None, [""]),
    ("", []),
    (" \t　 ", []),
    ('a\r\n"b"', ["a  'b'"]),
    ("Use e.g. Git. Ship.Fast", ["Use e.g.", "Git.", "Ship.Fast"]),
    ("“Hi!”  Go? Now. ", ["'Hi!'  Go?", "Now."]),
    (". . .", [".", ".", "."]),
    # Up to 250 characters stay whole, also where a character takes several bytes.
    ("x" * 124 + "," + "y" * 125, ["x" * 124 + "," + "y" * 125]),
    ("x" * 124 + "," + "y" * 126, ["x" * 124, "y" * 126]),
    ("🙂" * 249 + ",", ["🙂" * 249 + ","]),
    (f"{P} and {Q} or ; r,, s", [P, Q, "r", "s"]),
    (f"Short, and whole. {P}; sand {Q} x.", ["Short, and whole.", f"{P}; sand {Q} x."]),
]


def test_sentences(spark):
    df = spark.createDataFrame([(i, "t", text) for i, (text, _) in enumerate(SENTENCES)],
                               "id long, job_title string, description string")
    rows = segment_postings(df).orderBy("job_id", "line_no").collect()
    assert [(r.line_id, r.text) for r in rows] == [
        (f"{i}_{n}", text) for i, (_, texts) in enumerate(SENTENCES) for n, text in enumerate(texts)]


def test_strip_takes_every_white_space(spark):
    spaces = [chr(c) for c in range(0x110000) if chr(c).isspace()]
    df = spark.createDataFrame([(f"{c} a{c}b {c}", f"a{c}b") for c in spaces] + [("​a", "​a")],
                               "given string, expected string")
    assert df.where(strip(F.col("given")) != F.col("expected")).count() == 0
