"""Jobs on what changed over time: edited postings, overlapping runs, replaced taxonomies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from themelens.operators import history as hs
from themelens.operators.taxonomy import parent_map
from themelens.operators.trace import attach_codes
from themelens.plans import inputs as I
from themelens.plans.trace_jobs import materialize
from themelens.session import new_work_dir
from themelens.sources.code_log import load_code_log

RUN = (I.RUN_SUBTHEMES, I.RUN_THEMES)
REVIEW = (I.REVIEW_SUBTHEMES, I.REVIEW_THEMES)
# About so many rows are sorted by one task, so that its memory doesn't grow with the tables.
SORTED_ROWS = 250_000


def coded_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fetch of its posting each logged coding saw, and whether the text has changed since."""
    log, postings = I.code_log(spark, tables_dir), I.postings(spark, tables_dir)
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil((log.count() + postings.count()) / SORTED_ROWS))
    return hs.coded_versions(load_code_log(log, keep=("written_at",)), postings, tasks)


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coding runs that overlap in time or coded common sentences, and how steadily."""
    return hs.compare_runs(I.code_log(spark, tables_dir), I.records(spark, tables_dir))


def taxonomy_change_job(spark: SparkSession, tables_dir: str, out_dir: str, old: tuple[str, str] = RUN,
                        new: tuple[str, str] = REVIEW) -> DataFrame:
    """What changes in the trace when the ``new`` subtheme and theme taxonomies replace the ``old`` ones.

    Writes the changed trace rows as they were to ``out_dir/rows_before`` and as they
    are now to ``out_dir/rows_after``, repeats kept; returns one row per moved code.
    """
    edges = I.edges(spark, tables_dir)
    lookups = [(parent_map(edges, codes, "code", "subtheme", "last"), parent_map(edges, themes, "subtheme", "theme", "last"))
               for codes, themes in (old, new)]
    attached = attach_codes(I.sentences(spark, tables_dir, with_title=False), I.records(spark, tables_dir))
    changed = materialize(hs.changed_rows(attached, hs.moved_codes(*lookups)), f"{out_dir}/changed")
    for side, name in (("old", "before"), ("new", "after")):
        hs.trace_side(changed, side).write.parquet(f"{out_dir}/rows_{name}")
    return hs.taxonomy_change(changed)


def taxonomy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes that move when the review taxonomies replace the run taxonomies."""
    return taxonomy_change_job(spark, tables_dir, new_work_dir(spark, "taxonomy-change"))
