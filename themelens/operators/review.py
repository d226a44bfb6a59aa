"""Human review: sampling postings, mapping human codes onto the taxonomy, agreement.

Review codes are resolved exactly first and then by normalised text
(stripped, lower-cased, whitespace collapsed). Code to subtheme uses the
first listed parent and subtheme to theme the last listed one. Lookups are
small taxonomy dimensions, broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themelens.functions.text import normalize_label, strip
from themelens.operators.taxonomy import parent_map

SAMPLE_SIZE = 100
SAMPLE_SEED = 42
TOP_UNMATCHED = 50


class SampleTooSmallError(ValueError):
    """Raised when fewer distinct postings exist than the sample asks for."""


def normalized_parent_map(edges: DataFrame, taxonomy_id: str) -> DataFrame:
    """``_norm -> parent`` of the first edge whose normalised member equals the key."""
    return (edges.where(F.col("taxonomy_id") == taxonomy_id)
            .groupBy(normalize_label("member").alias("_norm"))
            .agg(F.min_by("parent", F.struct("group_pos", "member_pos")).alias("_sub_norm")))


def resolve_codes(records: DataFrame, edges: DataFrame,
                  subthemes_id: str = "review-subthemes",
                  themes_id: str = "review-themes") -> DataFrame:
    """One row per code of each record with its subtheme, theme and ``matched`` flag."""
    exact = parent_map(edges, subthemes_id, "code", "_sub_exact", "first")
    norm = normalized_parent_map(edges, subthemes_id)
    themes = parent_map(edges, themes_id, "subtheme", "theme", "last")
    rows = (records.select("record_id", F.posexplode("codes").alias("code_pos", "code"))
            .withColumn("_norm", normalize_label("code")))
    rows = rows.join(exact, "code", "left")
    rows = rows.join(norm, "_norm", "left")
    rows = rows.withColumn("subtheme", F.coalesce("_sub_exact", "_sub_norm"))
    rows = rows.join(themes, "subtheme", "left")
    return rows.select("record_id", F.col("code_pos").cast("int"), "code", "subtheme", "theme",
                       (F.col("subtheme").isNotNull() & (F.col("subtheme") != ""))
                       .alias("matched"))


def annotate_records(records: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every record with all its columns plus the distinct labels of its matched codes, in code order."""
    def ordered_distinct(col: str):
        return F.array_distinct(F.array_compact(F.transform(
            F.array_sort(F.collect_list(F.struct("code_pos", F.col(col).alias("v")))),
            lambda s: s["v"])))

    labels = (resolved.where("matched").groupBy("record_id")
              .agg(ordered_distinct("subtheme").alias("subthemes"),
                   ordered_distinct("theme").alias("themes")))
    empty = F.array().cast("array<string>")
    return (records.join(labels, "record_id", "left")
            .select(*[F.col(c) for c in records.columns],
                    F.coalesce("subthemes", empty).alias("subthemes"),
                    F.coalesce("themes", empty).alias("themes")))


def mapping_coverage(resolved: DataFrame, records: DataFrame) -> DataFrame:
    """One row: records, code occurrences, matched, unmatched, distinct unmatched codes."""
    n_records = records.agg(F.count(F.lit(1))).scalar()
    return resolved.agg(
        n_records.cast("long").alias("records"),
        F.count(F.lit(1)).cast("long").alias("codes"),
        F.count_if(F.col("matched")).cast("long").alias("matched"),
        F.count_if(~F.col("matched")).cast("long").alias("unmatched"),
        F.count_distinct(F.when(~F.col("matched"), F.col("code"))).cast("long")
        .alias("distinct_unmatched"))


def top_unmatched_codes(resolved: DataFrame, k: int = TOP_UNMATCHED) -> DataFrame:
    """The ``k`` most frequent unmatched raw codes (ties by code), ranked from 1."""
    top = (resolved.where(~F.col("matched"))
           .groupBy("code").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "code").limit(k))
    # The ranking window runs over at most k rows.
    w = Window.orderBy(F.desc("n"), "code")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "code", "n")


def sample_jobs(sentences: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ``n`` distinct posting ids, chosen by a seeded hash order.

    The choice depends only on the seed and the set of ids, not on
    partitioning or row order. Fails when fewer than ``n`` ids exist.
    """
    ids = sentences.select("job_id").where(F.col("job_id").isNotNull()).distinct()
    picked = (ids.orderBy(F.xxhash64(F.lit(seed), F.col("job_id")), "job_id").limit(n))
    got = picked.count()
    if got < n:
        raise SampleTooSmallError(f"asked for {n} postings, only {got} exist")
    return picked


def annotation_sheet(sentences: DataFrame, sample: DataFrame) -> DataFrame:
    """Every sentence of the sampled postings with blank columns for the coders."""
    blank = F.lit("")
    return (sentences.join(sample.select("job_id"), "job_id", "left_semi")
            .select("job_id", "line_id", "text",
                    blank.alias("code_human"), blank.alias("subtheme_human"),
                    blank.alias("theme_human"), blank.alias("notes"))
            .orderBy("job_id", "line_id"))


def sheet_records(sheet: DataFrame) -> DataFrame:
    """A filled coding sheet, as read from its CSV, as ``job_id, line_id, text, codes, notes``.

    ``codes`` are the pieces of ``code_human`` between semicolons, without outer white
    space and blanks; order, repeats and case stay. Empty cells give '' or no codes.
    """
    cell = lambda name: F.coalesce(name, F.lit("")).alias(name)
    codes = F.filter(F.transform(F.split(cell("code_human"), ";"), strip), lambda code: code != "")
    return sheet.select(F.col("job_id").cast("long").alias("job_id"), cell("line_id"), cell("text"), codes.alias("codes"),
                        cell("notes"))


def code_set(col: str):
    return F.array_sort(F.array_distinct(F.filter(
        F.transform(F.col(col), lambda c: normalize_label(c)), lambda c: c != F.lit(""))))


def compared_codes(review: DataFrame, log_records: DataFrame) -> DataFrame:
    """``record_id, line_id, codes, model_codes`` of the reviewed sentences that the model coded too.

    ``model_codes`` are those of the latest log record; both sides are as stored.
    """
    rev = review.where(F.col("codes").isNotNull()).select("record_id", "line_id", "codes")
    wanted = rev.select("line_id").distinct()
    latest = (log_records.where(F.col("line_id").isNotNull())
              .join(wanted, "line_id", "left_semi")
              .groupBy("line_id")
              .agg(F.max_by("codes", "entry_id").alias("model_codes")))
    return rev.join(latest, "line_id").select("record_id", "line_id", "codes", "model_codes")


def review_code_agreement(review: DataFrame, log_records: DataFrame) -> DataFrame:
    """Per reviewed sentence with a log record: human and model code sets, overlap and Jaccard."""
    j = (compared_codes(review, log_records)
         .withColumn("human", code_set("codes"))
         .withColumn("model", code_set("model_codes")))
    both = F.size(F.array_intersect("human", "model")).cast("long")
    union = F.size(F.array_union("human", "model"))
    return j.select("record_id", "line_id", "human", "model", both.alias("both"),
                    F.when(union == 0, F.lit(1.0)).otherwise(both / union).alias("jaccard"),
                    (F.col("human") == F.col("model")).alias("exact"))


def review_agreement_summary(review: DataFrame, agreement: DataFrame) -> DataFrame:
    """One row over all of :func:`review_code_agreement`: means, and counts for each coder.

    The means are null when nothing could be compared. A coder appears also
    without a compared record; records without a coder count in the totals only.
    """
    per_coder = (review.select("record_id", "coder")
                 .join(agreement.select("record_id", "jaccard", "exact"), "record_id", "left")
                 .groupBy("coder")
                 .agg(F.count("*").alias("reviewed"), F.count("jaccard").alias("compared"),
                      F.count_if("exact").alias("exact"), F.sum("jaccard").alias("jaccard")))
    compared = F.sum("compared")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return per_coder.agg(
        total("reviewed").alias("reviewed"), total("compared").alias("compared"),
        F.when(compared > 0, F.sum("jaccard") / compared).alias("mean_jaccard"),
        F.when(compared > 0, F.sum("exact") / compared).alias("exact_share"),
        F.array_sort(F.collect_list(F.when(F.col("coder").isNotNull(), F.struct("coder", "compared", "exact"))))
        .alias("coders"))


def theme_agreement(compared: DataFrame, edges: DataFrame, themes_id: str = "review-themes") -> DataFrame:
    """How often human and model codes of :func:`compared_codes` carry each theme, and Cohen's kappa.

    Every theme of the taxonomy has a row. Kappa is null where chance alone
    gives full agreement: both sides carry the theme nowhere or everywhere.
    """
    def carried(codes: str, human: bool) -> DataFrame:
        found = resolve_codes(compared.select("record_id", F.col(codes).alias("codes")), edges)
        return found.where("theme IS NOT NULL").select(
            "record_id", "theme", F.lit(human).alias("human"), F.lit(not human).alias("model"))

    counts = (carried("codes", True).unionByName(carried("model_codes", False))
              .groupBy("record_id", "theme").agg(F.max("human").alias("human"), F.max("model").alias("model"))
              .groupBy("theme").agg(F.count_if("human").alias("human"), F.count_if("model").alias("model"),
                                    F.count_if(F.expr("human AND model")).alias("both")))
    themes = edges.where(F.col("taxonomy_id") == themes_id).select(F.col("parent").alias("theme")).distinct()
    n, h, m = F.col("sentences").cast("double"), F.col("human"), F.col("model")
    chance = h * m + (n - h) * (n - m)
    agreed = n - h - m + 2 * F.col("both")
    return (themes.join(counts, "theme", "left").fillna(0, ["human", "model", "both"])
            .withColumn("sentences", compared.agg(F.count("*")).scalar())
            .select("theme", "sentences", "human", "model", "both",
                    F.when(n * n != chance, (n * agreed - chance) / (n * n - chance)).alias("kappa")))
