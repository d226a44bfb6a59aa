"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def allow_repeated_keys(df: DataFrame) -> DataFrame:
    """Let the session of ``df`` parse objects that repeat a key; the last value counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def json_object(text: Column | str) -> Column:
    """The text as a Variant if it is one whole JSON object, else null.

    Spark's parser stops after the first value and ignores the rest. So the text is
    parsed as the first element of an array whose second and last is the text's own
    hash: anything but white space around a single value would break or shift it.
    """
    c = F.col(text) if isinstance(text, str) else text
    seal = F.xxhash64(c)
    pair = F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), seal.cast("string"), F.lit("]")))
    value = F.try_variant_get(pair, "$[0]", "variant")
    whole = (F.try_variant_get(pair, "$[1]", "long") == seal) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    # Of whole values only an object begins with a brace, which is quicker to see than its schema.
    return F.when(F.ltrim(c, F.lit(" \t\r\n")).startswith("{") & whole, value)
