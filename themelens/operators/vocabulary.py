"""The code vocabulary of the coding log.

Two counting conventions exist. The frequency threshold that decides which
codes enter the taxonomy counts raw, case-sensitive strings, repeats within a
record included. The vocabulary checks strip codes and drop blanks first. All
counts are combinable aggregations, so a code that holds a large share of all
occurrences is pre-counted in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themelens.functions.text import normalize_label, strip

MIN_COUNT = 10


def code_occurrences(records: DataFrame) -> DataFrame:
    """One row per code occurrence: entry_id, line_id, code_pos, code (raw)."""
    return records.select("entry_id", "line_id",
                          F.posexplode("codes").alias("code_pos", "code"))


def code_frequencies(records: DataFrame) -> DataFrame:
    """Occurrences per raw code string (case and spaces significant, '' included)."""
    return (records.select(F.explode("codes").alias("code"))
            .groupBy("code").agg(F.count(F.lit(1)).alias("n")))


def frequent_codes(freq: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    return freq.where(F.col("n") >= min_count).orderBy("code")


def stripped_codes(records: DataFrame) -> DataFrame:
    """Code occurrences stripped of whitespace, blanks dropped, case kept."""
    return (records.select(F.explode("codes").alias("code"))
            .select(strip("code").alias("code"))
            .where(F.col("code") != ""))


def distinct_codes(records: DataFrame) -> DataFrame:
    """Distinct stripped non-blank codes, sorted by code point."""
    return stripped_codes(records).distinct().orderBy("code")


def vocabulary_summary(records: DataFrame, group_counts: DataFrame,
                       min_count: int = MIN_COUNT, subthemes_id: str = "run-subthemes",
                       themes_id: str = "run-themes") -> DataFrame:
    """Totals of stripped codes, what the threshold keeps and removes, and taxonomy group counts.

    ``group_counts`` has ``taxonomy_id, groups``.
    """
    per_code = stripped_codes(records).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    kept = F.col("n") >= min_count

    def groups_of(tid: str):
        return (group_counts.where(F.col("taxonomy_id") == tid)
                .agg(F.coalesce(F.sum("groups"), F.lit(0)).cast("long")).scalar())

    return per_code.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("occurrences"),
        F.count(F.lit(1)).cast("long").alias("distinct"),
        F.count_if(kept).cast("long").alias("kept_codes"),
        F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).cast("long")
        .alias("kept_occurrences"),
        F.count_if(~kept).cast("long").alias("removed_codes"),
        F.coalesce(F.sum(F.when(~kept, F.col("n"))), F.lit(0)).cast("long")
        .alias("removed_occurrences"),
    ).select("*", groups_of(subthemes_id).alias("subthemes"),
             groups_of(themes_id).alias("themes"))


def code_variant_groups(freq: DataFrame) -> DataFrame:
    """Spellings that normalise to the same key (strip, lower, collapse spaces), two or more."""
    return (freq.withColumn("key", normalize_label("code"))
            .where(F.col("key") != "")
            .groupBy("key")
            .agg(F.array_sort(F.collect_list("code")).alias("variants"),
                 F.sum("n").cast("long").alias("n"))
            .where(F.size("variants") >= 2)
            .orderBy("key"))


# Apache DataSketches HLL sketch sizes (log2 of the register count): about 0.4%
# relative standard error for the corpus-wide distinct count and 0.8% per
# code. Small cardinalities are held as exact coupon lists inside the sketch,
# so a code used by a handful of postings is counted exactly; large ones stay
# within a few errors of the target. Sketches are merged per partition
# before any shuffle and do not depend on partitioning or row order.
DISTINCT_CODES_LG_K = 16
CODE_POSTINGS_LG_K = 14


def approx_distinct_codes(records: DataFrame, lg_k: int = DISTINCT_CODES_LG_K) -> DataFrame:
    """HLL sketch estimate of the number of distinct stripped codes."""
    return (stripped_codes(records)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("code", lg_k)).cast("double")
                 .alias("estimate")))


def approx_code_postings(clean: DataFrame, frequent: DataFrame,
                         lg_k: int = CODE_POSTINGS_LG_K) -> DataFrame:
    """Per frequent code present in the trace, an HLL sketch estimate of its distinct postings."""
    codes = frequent.select("code").distinct()
    return (clean.select("code", "job_id").join(codes, "code", "left_semi")
            .groupBy("code")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("job_id", lg_k)).cast("double")
                 .alias("estimate")))


def code_saturation(records: DataFrame) -> DataFrame:
    """Per month of coding: records, distinct codes, codes never used before, and all codes so far.

    Takes ``codes, written_at``. Codes are compared without case and extra
    white space. Few new codes in recent months mean a saturated vocabulary.
    """
    month = F.date_format(F.to_utc_timestamp("written_at", F.current_timezone()), "yyyy-MM")
    # A record counts with its first code, or with the row that an empty list leaves.
    used = (records.select(month.alias("month"), F.posexplode_outer("codes").alias("pos", "code"))
            .groupBy("month", normalize_label("code").alias("code"))
            .agg(F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("records")))
    is_code = F.coalesce(F.col("code") != "", F.lit(False))
    first = F.min("month").over(Window.partitionBy("code"))
    months = (used.withColumn("is_new", is_code & (F.col("month") == first))
              .groupBy("month").agg(F.sum("records").alias("records"), F.count_if(is_code).alias("codes"),
                                    F.count_if("is_new").alias("new_codes")))
    # One row a month reaches this window.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("total_codes", F.sum("new_codes").over(so_far))


# Codes above this length are rare; they meet by any piece of three characters.
LONG_CODE = 48


def _pieces(codes: DataFrame) -> DataFrame:
    """Each code cut into one piece more than the edits it allows, so that one piece stays whole in any similar code."""
    cut = (codes.where("length >= 4").withColumnsRenamed({"code": "longer", "n": "n_longer", "letters": "longer_letters"})
           .select("longer", "n_longer", "longer_letters", F.expr("length AS of_length"), F.expr("int(length div 4) AS edits"))
           .select("*", F.expr("explode(sequence(0, edits)) AS k")))
    usual = cut.where(F.col("of_length") <= LONG_CODE).select(
        "*", F.expr("k * of_length div (edits + 1) AS start"), F.expr("(k + 1) * of_length div (edits + 1) AS stop"))
    long = cut.where(F.col("of_length") > LONG_CODE).select("*", F.expr("3 * k AS start"), F.expr("3 * k + 3 AS stop"))
    key = F.struct(F.when(F.col("of_length") <= LONG_CODE, F.col("of_length")).otherwise(0).alias("of"),
                   F.when(F.col("of_length") <= LONG_CODE, F.col("k")).otherwise(0).alias("k"),
                   F.expr("substring(longer, int(start + 1), int(stop - start))").alias("piece"))
    return usual.unionByName(long).select("longer", "n_longer", "longer_letters", "of_length", "edits", key.alias("key"))


def _probes(codes: DataFrame) -> DataFrame:
    """Where a code may hold a piece of a code that is as long or longer.

    If piece ``k`` is the first that stays whole with as many edits before it as pieces,
    it moves by at most ``k`` places from the start and by at most ``edits - k`` from the end.
    """
    codes = codes.withColumnsRenamed({"code": "shorter", "n": "n_shorter"})
    usual = (codes.where(F.col("length") <= LONG_CODE)
             .select("*", F.expr(f"explode(sequence(length, int(least(length + length div 3, {LONG_CODE})))) AS of"))
             .where("of >= 4").select("*", F.expr("int(of div 4) AS edits"))
             .select("*", F.expr("explode(sequence(0, edits)) AS k"))
             .select("*", F.expr("k * of div (edits + 1) AS start"), F.expr("(k + 1) * of div (edits + 1) AS stop"))
             .select("*", F.expr("greatest(0, start - k, start + length - of - edits + k) AS low"),
                     F.expr("least(length - stop + start, start + k, start + length - of + edits - k) AS high"))
             .where("low <= high").select("*", F.expr("explode(sequence(low, high)) AS at"))
             .select("shorter", "n_shorter", "letters", "length", F.struct(
                 "of", "k",
                 F.expr("substring(shorter, int(at + 1), int(stop - start))").alias("piece")).alias("key")))
    long = (codes.where(F.expr(f"length + length div 3 > {LONG_CODE}"))
            .select("*", F.expr("explode(sequence(1, length - 2)) AS at"))
            .select("shorter", "n_shorter", "letters", "length", F.struct(
                F.lit(0).alias("of"), F.lit(0).alias("k"), F.expr("substring(shorter, at, 3)").alias("piece")).alias("key")))
    return usual.unionByName(long)


def similar_codes(freq: DataFrame) -> DataFrame:
    """Pairs of codes that differ by at most a quarter of the longer one's characters.

    Takes ``code, n``; codes are normalised first. ``distance`` counts characters to
    insert, delete or replace. Codes are compared only where a piece of one occurs at
    about the same place in the other, which every such pair has in common, so none is
    missed and the vocabulary is never paired with itself. Of those that meet, most have too many
    different characters to be similar: an edit takes at most one character out and brings one in.
    """
    # The characters that occur in a code, as bits of a number.
    letters = F.expr("aggregate(split(code, ''), 0L, (found, c) -> found | shiftleft(1L, ascii(c) % 64))")
    codes = (freq.groupBy(normalize_label("code").alias("code")).agg(F.sum("n").alias("n"))
             .where("code != ''").withColumn("length", F.length("code")).withColumn("letters", letters)
             # A vocabulary is small, but meets in very many places: without this one task would do it all.
             .repartition(4 * freq.sparkSession.sparkContext.defaultParallelism, "code"))
    first = F.col("longer") < F.col("shorter")
    pairs = (_pieces(codes).join(_probes(codes), "key")
             .where(F.expr("length < of_length AND of_length - length <= edits OR length = of_length AND longer < shorter"))
             .where("bit_count(longer_letters ^ letters) <= 2 * edits")
             .select("longer", "shorter", "n_longer", "n_shorter", F.expr("levenshtein(longer, shorter, edits)").alias("distance"))
             .where("distance >= 0").distinct())
    return pairs.select(F.least("longer", "shorter").alias("code_a"), F.greatest("longer", "shorter").alias("code_b"), "distance",
                        F.when(first, F.col("n_longer")).otherwise(F.col("n_shorter")).alias("n_a"),
                        F.when(first, F.col("n_shorter")).otherwise(F.col("n_longer")).alias("n_b"))
