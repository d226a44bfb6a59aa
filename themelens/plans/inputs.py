"""Standard inputs of the jobs, derived from a tables folder.

Each function returns a lazy DataFrame; nothing is read until an action runs,
and Catalyst prunes every unused column down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.operators.postings import POSTING_COLUMNS, current_postings
from themelens.operators.segment import has_sentences, segment_postings
from themelens.operators.taxonomy import parent_map
from themelens.operators.trace import attach_codes, build_trace, clean_trace
from themelens.sources.code_log import code_log_quarantine, load_code_log
from themelens.sources.tables import (
    CATEGORY_RULES_REQUIRED, CODE_LOG_REQUIRED, POSTINGS_REQUIRED, PROFILE_RULES_REQUIRED,
    REPLIES_REQUIRED, REVIEW_REQUIRED, TAXONOMIES_REQUIRED, read_table)
from themelens.session import new_work_dir
from themelens.sources.taxonomy import require_valid, taxonomy_edges

RUN_SUBTHEMES = "run-subthemes"
RUN_THEMES = "run-themes"
REVIEW_SUBTHEMES = "review-subthemes"
REVIEW_THEMES = "review-themes"


def postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postings", POSTINGS_REQUIRED)


def current(spark: SparkSession, tables_dir: str,
            columns: tuple[str, ...] = POSTING_COLUMNS) -> DataFrame:
    return current_postings(postings(spark, tables_dir), columns)


def sentences(spark: SparkSession, tables_dir: str, with_title: bool = True) -> DataFrame:
    """Sentences of the current postings; without title the scan skips ``job_title``."""
    return sentences_of(postings(spark, tables_dir), with_title)


def sentences_of(postings: DataFrame, with_title: bool = True) -> DataFrame:
    """Sentences of the latest fetches in a postings feed."""
    return segment_postings(current_postings(postings, ("job_title", "description") if with_title else ("description",)))


def n_postings(spark: SparkSession, tables_dir: str) -> Column:
    """The number of postings in the trace: those whose latest fetch has a sentence.

    Only a flag per posting is shuffled, not the descriptions.
    """
    latest = (postings(spark, tables_dir).select("id", "fetched_at", has_sentences(F.col("description")).alias("any"))
              .where("id IS NOT NULL").groupBy("id").agg(F.max_by("any", "fetched_at").alias("any")))
    return latest.agg(F.count_if(F.coalesce("any", F.lit(True)))).scalar()


def code_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "code_log", CODE_LOG_REQUIRED)


def records(spark: SparkSession, tables_dir: str, with_sentence: bool = True) -> DataFrame:
    return load_code_log(code_log(spark, tables_dir), with_sentence=with_sentence)


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_log_quarantine(code_log(spark, tables_dir))


def taxonomies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxonomies", TAXONOMIES_REQUIRED)


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxonomy_edges(taxonomies(spark, tables_dir))


def replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "coding_replies", REPLIES_REQUIRED)


def review_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_records", REVIEW_REQUIRED)


def category_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_rules", CATEGORY_RULES_REQUIRED)


def profile_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_rules", PROFILE_RULES_REQUIRED)


def subthemes_of_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``code, subtheme`` of the run taxonomy, the last listed subtheme of each code."""
    return parent_map(edges(spark, tables_dir), RUN_SUBTHEMES, "code", "subtheme", "last")


def trace(spark: SparkSession, tables_dir: str, coded: bool = False) -> DataFrame:
    """The trace over the whole tables, with the run taxonomies resolved last-listed-wins.

    With ``coded`` only its rows with a code; sentences without one are left out of the join.
    """
    e = edges(spark, tables_dir)
    attached = attach_codes(sentences(spark, tables_dir, with_title=False),
                            records(spark, tables_dir, with_sentence=False))
    return build_trace(
        attached.where(F.size("codes") > 0) if coded else attached,
        subthemes_of_codes(spark, tables_dir),
        parent_map(e, RUN_THEMES, "subtheme", "theme", "last"))


def checked_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`trace`, but fails if a run taxonomy cannot be read, as its labels would be missing."""
    require_valid(taxonomies(spark, tables_dir), RUN_SUBTHEMES, RUN_THEMES)
    return trace(spark, tables_dir)


def clean(spark: SparkSession, tables_dir: str, strip: bool = True) -> DataFrame:
    return clean_trace(trace(spark, tables_dir), strip)


def clean_table(spark: SparkSession, tables_dir: str, strip: bool = True) -> DataFrame:
    """The cleaned trace, written once under the work root and read back.

    For jobs that read the trace several times (profiles, categories,
    subtheme reports): later stages scan the written table instead of
    re-deriving it from the raw tables, and lineage is cut there.
    """
    path = new_work_dir(spark, "clean-trace")
    clean(spark, tables_dir, strip).write.parquet(path)
    return spark.read.parquet(path)


def non_null_codes(df: DataFrame) -> DataFrame:
    return df.where(F.col("codes").isNotNull())
