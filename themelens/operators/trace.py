"""The trace: one row per sentence and code with its subtheme and theme.

The trace is the fact table every report reads. Building it takes one
shuffle join of sentences with log records on ``line_id``; the two taxonomy
lookups are small dimension tables, which adaptive execution broadcasts by their
measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themelens.functions.text import blank_to_empty, empty_strings
from themelens.sources.tables import require_columns

TRACE_COLUMNS = ("job_id", "line_id", "line_no", "entry_id", "code_pos",
                 "sentence", "code", "subtheme", "theme")
TEXT_COLUMNS = ("line_id", "sentence", "code", "subtheme", "theme")


def attach_codes(sentences: DataFrame, records: DataFrame) -> DataFrame:
    """Left match of sentences with log records on the exact ``line_id``.

    A line logged twice gives two rows; a sentence without a record gives one
    row with ``entry_id`` null and empty codes.
    """
    recs = (records.where(F.col("line_id").isNotNull())
            .select("line_id", "entry_id", "codes"))
    return (sentences.select("job_id", "line_id", "line_no", "text")
            .join(recs, "line_id", "left")
            .select("job_id", "line_id", "line_no", "text", "entry_id",
                    F.coalesce(F.col("codes"), empty_strings()).alias("codes")))


def build_trace(attached: DataFrame, code_to_subtheme: DataFrame,
                subtheme_to_theme: DataFrame, keep: tuple[str, ...] = ("entry_id",)) -> DataFrame:
    """One row per code (``code_pos`` 0-based, repeats kept); empty codes give one null row.

    ``code_to_subtheme`` has columns ``code, subtheme``; ``subtheme_to_theme``
    has ``subtheme, theme``. Codes match exactly, without trimming or case folding.
    ``keep`` names further columns of ``attached`` to carry onto every row.
    """
    require_columns(attached, ("job_id", "line_id", "line_no", "text", *keep, "codes"),
                    "attached codes")
    rows = attached.select("job_id", "line_id", "line_no", *keep,
                           F.col("text").alias("sentence"),
                           F.posexplode_outer("codes").alias("code_pos", "code"))
    rows = rows.join(code_to_subtheme.select("code", "subtheme"), "code", "left")
    rows = rows.join(subtheme_to_theme.select("subtheme", "theme"), "subtheme", "left")
    return rows.select("job_id", "line_id", "line_no", *keep,
                       F.col("code_pos").cast("int"), "sentence", "code", "subtheme", "theme")


def clean_trace(trace: DataFrame, strip: bool = True) -> DataFrame:
    """Text columns: null becomes ''; with ``strip`` values are also stripped."""
    return trace.select(*[blank_to_empty(c, strip).alias(c) if c in TEXT_COLUMNS else F.col(c)
                          for c in trace.columns])


def corpus_totals(clean: DataFrame) -> DataFrame:
    """One row: distinct postings in the trace, and rows with a non-empty code."""
    return clean.agg(F.count_distinct("job_id").alias("postings"),
                     F.count_if(F.col("code") != F.lit("")).alias("coded_rows"))


def job_label_sets(clean: DataFrame) -> DataFrame:
    """Per posting: sorted distinct themes, and sorted subthemes of rows that also have a theme.

    ``collect_set`` is aggregated partially on the map side, so each task
    ships at most one small set per posting.
    """
    has_theme = F.col("theme") != F.lit("")
    has_both = has_theme & (F.col("subtheme") != F.lit(""))
    return (clean.groupBy("job_id")
            .agg(F.array_sort(F.collect_set(F.when(has_theme, F.col("theme")))).alias("themes"),
                 F.array_sort(F.collect_set(F.when(has_both, F.col("subtheme"))))
                 .alias("subthemes")))
