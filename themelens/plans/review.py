"""Review jobs: the sample for human coding and the mapping of human codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.operators import review as rv
from themelens.operators import taxonomy as tx
from themelens.operators.postings import current_postings
from themelens.operators.segment import segment_postings
from themelens.plans import inputs as I
from themelens.plans.trace_jobs import materialize
from themelens.session import new_work_dir
from themelens.sources import files
from themelens.sources.tables import table_path


def resolve_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each human review code mapped to a subtheme and theme, exact first, then normalised."""
    return rv.resolve_codes(I.review_records(spark, tables_dir), I.edges(spark, tables_dir))


def annotate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review records with the distinct subthemes and themes of their codes."""
    records = I.review_records(spark, tables_dir)
    return rv.annotate_records(records, rv.resolve_codes(records, I.edges(spark, tables_dir)))


def mapping_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: records, codes, matched, unmatched and distinct unmatched codes."""
    records = I.review_records(spark, tables_dir)
    return rv.mapping_coverage(rv.resolve_codes(records, I.edges(spark, tables_dir)), records)


def top_unmatched_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent review codes the taxonomy does not map."""
    records = I.review_records(spark, tables_dir)
    return rv.top_unmatched_codes(rv.resolve_codes(records, I.edges(spark, tables_dir)))


def map_review_records_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Annotate review records, write them as JSON lines with coverage, top unmatched codes
    and duplicated review-subtheme members; return the annotated records."""
    records = I.review_records(spark, tables_dir)
    edges = I.edges(spark, tables_dir)
    resolved = rv.resolve_codes(records, edges)
    annotated = rv.annotate_records(records, resolved)
    files.write_jsonl(annotated, f"{out_dir}/annotated_records")
    files.write_parquet(rv.mapping_coverage(resolved, records), f"{out_dir}/mapping_coverage")
    files.write_parquet(rv.top_unmatched_codes(resolved), f"{out_dir}/top_unmatched_codes")
    files.write_parquet(tx.duplicate_members(edges.where(
        edges["taxonomy_id"] == I.REVIEW_SUBTHEMES)), f"{out_dir}/duplicate_members")
    return annotated


def map_review_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review mapping job into a fresh folder; returns the annotated records."""
    return map_review_records_job(spark, tables_dir, new_work_dir(spark, "review-mapping"))


def sample_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible sample of exactly 100 distinct postings for human review."""
    return rv.sample_jobs(I.sentences(spark, tables_dir))


def annotation_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coding sheet for the sampled postings, also written as a CSV with a byte-order mark."""
    out = new_work_dir(spark, "annotation-sheet")
    sample = materialize(sample_jobs(spark, tables_dir), f"{out}/sample")
    fetches = I.postings(spark, tables_dir).join(sample.withColumnRenamed("job_id", "id"), "id", "left_semi")
    sentences = segment_postings(current_postings(fetches, ("description",)))
    sheet = materialize(rv.annotation_sheet(sentences, sample), f"{out}/rows").orderBy("job_id", "line_id")
    files.write_csv(sheet, f"{out}/sheet",
                    order_by=["job_id", "line_id"], bom=True)
    return sheet


def import_annotation_sheet_job(spark: SparkSession, sheet: str, out_dir: str) -> DataFrame:
    """Read a filled coding sheet and write its rows as the table ``review_records`` of the folder ``out_dir``.

    The written rows are numbered in ``record_id``, so the review jobs can map and
    compare them. Returns ``job_id, line_id, text, codes, notes``.
    """
    rows = rv.sheet_records(files.read_csv(spark, sheet, ("job_id", "line_id", "text", "code_human", "notes")))
    records = materialize(rows.withColumn("record_id", F.monotonically_increasing_id()), table_path(out_dir, "review_records"))
    return records.drop("record_id")


def review_code_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human review codes compared with the latest model codes of the same sentences."""
    return rv.review_code_agreement(I.review_records(spark, tables_dir),
                                    I.records(spark, tables_dir))


def review_agreement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: how well human and model codes agree over all reviewed sentences, with each coder's counts."""
    return rv.review_agreement_summary(I.review_records(spark, tables_dir),
                                       review_code_agreement(spark, tables_dir))


def theme_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each theme, how well the model's coding agrees with the reviewers'."""
    compared = materialize(
        rv.compared_codes(I.review_records(spark, tables_dir), I.records(spark, tables_dir)),
        new_work_dir(spark, "compared-codes"))
    return rv.theme_agreement(compared, I.edges(spark, tables_dir))
