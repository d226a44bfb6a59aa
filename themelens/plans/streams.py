"""Streaming jobs over a tables folder: each reads its feeds as file streams.

Every job keeps its tables and its stream checkpoint in a fresh folder under
the session's work root, consumes everything available now, and returns the
resulting table. Calling the ``*_job`` functions again with the same folder
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from themelens.operators.taxonomy import parent_map
from themelens.plans import inputs as I
from themelens.session import new_work_dir
from themelens.sources.tables import table_path
from themelens.streaming.activity import hourly_activity_job
from themelens.streaming.code_log import stream_code_log_job
from themelens.streaming.postings import stream_current_postings_job
from themelens.streaming.trace import TraceStream


def stream_current_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current postings maintained from the postings table read as a stream."""
    return stream_current_postings_job(spark, table_path(tables_dir, "postings"),
                                       new_work_dir(spark, "stream-current-postings"))


def stream_code_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed log records ingested from the log table read as a stream."""
    return stream_code_log_job(spark, table_path(tables_dir, "code_log"),
                               new_work_dir(spark, "stream-code-log"))


def trace_stream(spark: SparkSession, postings_source: str, log_source: str,
                 taxonomies: DataFrame, out_dir: str, files_per_batch: int | None = None,
                 with_pairs: bool = False, category_rules: DataFrame | None = None) -> TraceStream:
    """A trace-maintenance job using the run taxonomies, last listed parent winning."""
    from themelens.sources.taxonomy import taxonomy_edges
    edges = taxonomy_edges(taxonomies)
    return TraceStream(spark, postings_source, log_source,
                       parent_map(edges, I.RUN_SUBTHEMES, "code", "subtheme", "last"),
                       parent_map(edges, I.RUN_THEMES, "subtheme", "theme", "last"),
                       out_dir, files_per_batch, with_pairs, category_rules)


def stream_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trace kept current while postings and log lines stream in."""
    job = trace_stream(spark, table_path(tables_dir, "postings"),
                       table_path(tables_dir, "code_log"), I.taxonomies(spark, tables_dir),
                       new_work_dir(spark, "stream-trace"))
    job.run()
    return job.trace_view()


def stream_theme_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theme pair counts kept current while postings and log lines stream in."""
    job = trace_stream(spark, table_path(tables_dir, "postings"),
                       table_path(tables_dir, "code_log"), I.taxonomies(spark, tables_dir),
                       new_work_dir(spark, "stream-theme-cooccurrence"), with_pairs=True)
    job.run()
    return job.theme_cooccurrence()


def stream_category_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per category rule, kept current while postings and log lines stream in."""
    job = trace_stream(spark, table_path(tables_dir, "postings"),
                       table_path(tables_dir, "code_log"), I.taxonomies(spark, tables_dir),
                       new_work_dir(spark, "stream-category-prevalence"),
                       category_rules=I.category_rules(spark, tables_dir))
    job.run()
    return job.category_prevalence()


def stream_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches, late fetches and log lines per hour, counted from the streams."""
    return hourly_activity_job(spark, table_path(tables_dir, "postings"), table_path(tables_dir, "code_log"),
                               new_work_dir(spark, "stream-hourly-activity"))


def stream_code_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code the sentences of the postings feed with the deterministic stand-in model."""
    from themelens.functions.model import stand_in_factory
    from themelens.streaming.coding import stream_code_sentences_job
    return stream_code_sentences_job(spark, table_path(tables_dir, "postings"),
                                     I.records(spark, tables_dir),
                                     new_work_dir(spark, "stream-code-sentences"),
                                     stand_in_factory, model_name="stand-in")
