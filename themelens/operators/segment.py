"""Splitting posting descriptions into numbered sentences.

Every step is an array expression evaluated inside one projection and a
``posexplode``: segmentation is row-local and adds no shuffle, and the output
keeps the input's partitioning by posting id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themelens.functions.text import WHITESPACE_CLASS, strip

# CR and LF become spaces; straight and curly double quotes become an apostrophe.
SANITIZE_FROM = "\r\n\"“”"
SANITIZE_TO = "  '''"
# A sentence ends at whitespace that directly follows a full stop, '!' or '?'.
SENTENCE_BREAK = f"(?<=[.!?]){WHITESPACE_CLASS}+"
# Long pieces are cut again at ';', ',' and the words ' and ' and ' or '.
CLAUSE_BREAK = "[;,]| and | or "
MAX_SENTENCE_CHARS = 250



def sanitize_text(col: Column) -> Column:
    return strip(F.translate(col, SANITIZE_FROM, SANITIZE_TO))


def _non_empty_stripped(arr: Column) -> Column:
    return F.filter(F.transform(arr, strip), lambda p: p != F.lit(""))


def split_sentences(col: Column, max_chars: int = MAX_SENTENCE_CHARS) -> Column:
    """Array of sentences of a description; null gives one empty sentence."""
    pieces = _non_empty_stripped(F.split(sanitize_text(col), SENTENCE_BREAK))
    pieces = F.flatten(F.transform(
        pieces,
        lambda p: F.when(F.length(p) > F.lit(max_chars),
                         _non_empty_stripped(F.split(p, CLAUSE_BREAK)))
        .otherwise(F.array(p))))
    return F.when(col.isNull(), F.array(F.lit(""))).otherwise(pieces)


def has_sentences(col: Column) -> Column:
    """Whether :func:`split_sentences` gives any sentence.

    A character that no break can take is enough, so that few texts have to be split.
    """
    kept = f"[^;,andor{WHITESPACE_CLASS[1:-1]}]"
    return col.isNull() | col.rlike(kept) | (F.size(split_sentences(col)) > 0)


def segment_postings(current: DataFrame, max_chars: int = MAX_SENTENCE_CHARS,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per sentence: job_id, line_id = ``{id}_{line_no}``, line_no, text, job_title.

    ``keep`` names further posting columns to carry onto every sentence.
    """
    title = F.col("job_title") if "job_title" in current.columns \
        else F.lit(None).cast("string").alias("job_title")
    return (current
            .select(F.col("id").alias("job_id"), title, *keep,
                    F.posexplode(split_sentences(F.col("description"), max_chars))
                    .alias("line_no", "text"))
            .select("job_id",
                    F.concat(F.col("job_id").cast("string"), F.lit("_"),
                             F.col("line_no").cast("string")).alias("line_id"),
                    F.col("line_no").cast("int"), "text", "job_title", *keep))
