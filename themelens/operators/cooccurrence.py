"""Which themes and subthemes appear together, and how widespread each is.

Counting unit is the distinct posting. The plan keeps work proportional to
distinct label sets rather than to postings: postings are first grouped by
their identical (sorted) label set with a count, pairs are generated once per
distinct set, and pair counts are the weighted sums. Pairs per set are bounded
by the taxonomy size, never by the data.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themelens.functions.numbers import pct_half_even
from themelens.functions.text import normalize_label


def n_postings(totals: DataFrame) -> Column:
    """The corpus posting count as a scalar subquery (computed once, no join)."""
    return totals.select("postings").scalar()


def n_postings_of_sets(label_sets: DataFrame) -> Column:
    """The corpus posting count from the label sets (one row per trace posting)."""
    return label_sets.agg(F.count(F.lit(1)).alias("postings")).select("postings").scalar()


def label_pairs(arr: Column) -> Column:
    """All pairs ``(a, b)`` of a sorted distinct array with ``a`` before ``b``."""
    return F.flatten(F.transform(
        arr,
        lambda x, i: F.transform(F.slice(arr, i + 2, F.size(arr)),
                                 lambda y: F.struct(x.alias("a"), y.alias("b")))))


def pair_counts(label_sets: DataFrame, labels_col: str) -> DataFrame:
    """``a, b, postings`` for every pair of labels held together by at least one posting."""
    weighted = (label_sets.where(F.size(labels_col) >= 2)
                .groupBy(labels_col).agg(F.count(F.lit(1)).alias("w")))
    return (weighted.select("w", F.explode(label_pairs(F.col(labels_col))).alias("p"))
            .groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b"))
            .agg(F.sum("w").cast("long").alias("postings")))


def theme_cooccurrence(label_sets: DataFrame, totals: DataFrame) -> DataFrame:
    """Postings and share of all postings per unordered theme pair, in report order."""
    n = n_postings(totals)
    return (pair_counts(label_sets, "themes")
            .select(F.concat_ws(" + ", "a", "b").alias("theme_pair"),
                    F.col("a").alias("theme_a"), F.col("b").alias("theme_b"),
                    "postings", pct_half_even("postings", n).alias("pct"))
            .orderBy(F.desc("postings"), "theme_pair"))


def theme_pair_share(label_sets: DataFrame) -> DataFrame:
    """Theme pair counts over only the postings that carry a theme, to two decimals."""
    m = label_sets.where(F.size("themes") > 0).agg(F.count(F.lit(1))).scalar()
    return (pair_counts(label_sets, "themes")
            .select(F.concat_ws(" + ", "a", "b").alias("theme_pair"),
                    F.col("a").alias("theme_a"), F.col("b").alias("theme_b"),
                    "postings", pct_half_even("postings", m, 2).alias("pct"))
            .orderBy(F.desc("postings"), "theme_pair"))


def dominant_parent(clean: DataFrame) -> DataFrame:
    """Per subtheme, the theme it appears under in the most postings (ties: smallest theme)."""
    both = clean.where((F.col("subtheme") != "") & (F.col("theme") != ""))
    per_pair = (both.select("subtheme", "theme", "job_id").distinct()
                .groupBy("subtheme", "theme").agg(F.count(F.lit(1)).alias("postings")))
    return (per_pair.groupBy("subtheme")
            .agg(F.min_by(F.struct("theme", "postings"),
                          F.struct((-F.col("postings")).alias("k"), F.col("theme"))).alias("best"))
            .select("subtheme", F.col("best.theme").alias("theme"),
                    F.col("best.postings").alias("postings")))


def subtheme_cooccurrence(label_sets: DataFrame, dominant: DataFrame,
                          totals: DataFrame) -> DataFrame:
    """Subtheme pairs with each subtheme's dominant theme, in report order."""
    n = n_postings(totals)
    parents = dominant.select("subtheme", "theme")
    pa = parents.select(F.col("subtheme").alias("a"), F.col("theme").alias("parent_a"))
    pb = parents.select(F.col("subtheme").alias("b"), F.col("theme").alias("parent_b"))
    return (pair_counts(label_sets, "subthemes")
            .join(pa, "a", "left").join(pb, "b", "left")
            .select(F.concat_ws(" + ", "a", "b").alias("subtheme_pair"),
                    F.concat_ws(" + ", "parent_a", "parent_b").alias("parent_themes"),
                    F.col("a").alias("subtheme_a"), F.col("b").alias("subtheme_b"),
                    "parent_a", "parent_b", "postings",
                    pct_half_even("postings", n).alias("pct"))
            .orderBy(F.desc("postings"), "subtheme_pair"))


def cross_theme_pairs(pairs: DataFrame) -> DataFrame:
    """Subtheme pairs whose dominant themes differ, order unchanged."""
    return (pairs.where(~F.col("parent_a").eqNullSafe(F.col("parent_b")))
            .orderBy(F.desc("postings"), "subtheme_pair"))


def theme_prevalence(label_sets: DataFrame, totals: DataFrame) -> DataFrame:
    n = n_postings(totals)
    return (label_sets.select(F.explode("themes").alias("theme"))
            .groupBy("theme").agg(F.count(F.lit(1)).alias("postings"))
            .select("theme", "postings", pct_half_even("postings", n).alias("pct"))
            .orderBy(F.desc("postings"), "theme"))


def subtheme_prevalence(label_sets: DataFrame, dominant: DataFrame,
                        totals: DataFrame) -> DataFrame:
    n = n_postings(totals)
    counts = (label_sets.select(F.explode("subthemes").alias("subtheme"))
              .groupBy("subtheme").agg(F.count(F.lit(1)).alias("postings")))
    parents = dominant.select("subtheme", "theme")
    return (counts.join(parents, "subtheme", "left")
            .select("subtheme", "theme", "postings",
                    pct_half_even("postings", n).alias("pct"))
            .orderBy(F.desc("postings"), "subtheme"))


def theme_evidence(clean: DataFrame, k: int = 5, min_chars: int = 31) -> DataFrame:
    """Per theme: its ``k`` most widespread codes and the shortest sentence of at least ``min_chars``.

    Both parts are partial aggregations (a per-theme ``min_by`` and a
    per-theme top-k that Spark limits before the shuffle), so a theme that
    holds most rows does not land whole in one task.
    """
    rows = clean.where((F.col("theme") != "") & (F.col("code") != ""))
    per_code = (rows.select("theme", "code", "job_id").distinct()
                .groupBy("theme", "code").agg(F.count(F.lit(1)).alias("postings")))
    w = Window.partitionBy("theme").orderBy(F.desc("postings"), "code")
    top = (per_code.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
           .groupBy("theme")
           .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "code"))),
                                         lambda s: s["code"]), ", ")
                .alias("representative_codes")))
    evidence = (rows.where(F.length("sentence") >= min_chars)
                .groupBy("theme")
                .agg(F.min_by("sentence", F.struct(F.length("sentence"), "job_id", "line_no",
                                                   "code_pos")).alias("evidence")))
    return top.join(evidence, "theme", "left").orderBy("theme")


def _title(col: Column) -> Column:
    return normalize_label(F.coalesce(col, F.lit("")))


def theme_share_by_title(label_sets: DataFrame, current: DataFrame) -> DataFrame:
    """Per normalised job title and theme: postings with the theme over the title's postings."""
    titled = label_sets.join(
        current.select(F.col("id").alias("job_id"), _title(F.col("job_title")).alias("title")),
        "job_id")
    per_title = titled.groupBy("title").agg(F.count(F.lit(1)).alias("title_postings"))
    per_theme = (titled.select("title", F.explode("themes").alias("theme"))
                 .groupBy("title", "theme").agg(F.count(F.lit(1)).alias("postings")))
    return (per_theme.join(per_title, "title")
            .select("title", "theme", "postings", "title_postings",
                    pct_half_even("postings", "title_postings").alias("pct"))
            .orderBy("title", F.desc("postings"), "theme"))


def utc_month(ts: Column) -> Column:
    """``YYYY-MM`` of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM")


def monthly_theme_prevalence(label_sets: DataFrame, current: DataFrame) -> DataFrame:
    """Per publication month and theme: postings with the theme over the month's postings."""
    dated = label_sets.join(
        current.select(F.col("id").alias("job_id"), utc_month(F.col("posted_at")).alias("month")),
        "job_id")
    per_month = dated.groupBy("month").agg(F.count(F.lit(1)).alias("month_postings"))
    per_theme = (dated.select("month", F.explode("themes").alias("theme"))
                 .groupBy("month", "theme").agg(F.count(F.lit(1)).alias("postings")))
    return (per_theme.join(per_month, "month")
            .select("month", "theme", "postings", "month_postings",
                    pct_half_even("postings", "month_postings").alias("pct"))
            .orderBy("month", "theme"))


def theme_cube(label_sets: DataFrame, current: DataFrame) -> DataFrame:
    """Theme shares by board, employer and month of publication, with every subtotal.

    A null stands for a column that a subtotal leaves out; missing boards and
    employers are ''. A posting lies in one cell of all three, so the subtotals add up
    cells instead of counting postings again.
    """
    keys = ["board", "employer", "month"]
    places = current.select(F.col("id").alias("job_id"), *(F.coalesce(k, F.lit("")).alias(k) for k in keys[:2]),
                            F.coalesce(utc_month(F.col("posted_at")), F.lit("")).alias("month"))
    # The null theme counts the postings themselves.
    cells = (label_sets.join(places, "job_id")
             .select(*keys, F.explode(F.array_append("themes", F.lit(None).cast("string"))).alias("theme"))
             .groupBy(*keys, "theme").agg(F.count("*").alias("n")))
    subtotals = [[*kept, "theme"] for n in range(4) for kept in combinations(keys, n)]
    totals = (cells.groupingSets([[F.col(c) for c in kept] for kept in subtotals], *keys, "theme")
              .agg(F.sum("n").alias("postings")))
    found = F.collect_list(F.when(F.col("theme").isNotNull(), F.struct("theme", "postings")))
    return (totals.groupBy(*keys)
            .agg(F.max(F.when(F.col("theme").isNull(), F.col("postings"))).alias("group_postings"), found.alias("found"))
            .select(*keys, "group_postings", F.inline("found"))
            .select(*keys, "theme", "postings", "group_postings", pct_half_even("postings", "group_postings").alias("pct")))


def theme_trends(label_sets: DataFrame, current: DataFrame) -> DataFrame:
    """Each theme's share of every month's postings, its change, and the mean of three months.

    The calendar has every month from the first to the last with a posting and every
    theme, so a theme that is absent for a month has the share 0, and a month without
    postings null shares, which means leave out.
    """
    month = F.trunc(F.to_date(utc_month(F.col("posted_at")), "yyyy-MM"), "month")
    dated = label_sets.join(current.select(F.col("id").alias("job_id"), month.alias("month")), "job_id")
    counted = (dated.select("month", F.explode(F.array_append("themes", F.lit(None).cast("string"))).alias("theme"))
               .groupBy("month", "theme").agg(F.count("*").alias("n")))
    months = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    calendar = (counted.agg(months.alias("months"), F.collect_set("theme").alias("themes"))
                .select(F.explode("months").alias("month"), "themes").select("month", F.explode("themes").alias("theme")))
    of_month = counted.where("theme IS NULL").select("month", F.col("n").alias("month_postings"))
    by_month = Window.partitionBy("theme").orderBy("month")
    share = F.try_divide(F.col("postings").cast("double"), F.col("month_postings").cast("double"))
    return (calendar.join(of_month, "month", "left").join(counted, ["month", "theme"], "left")
            .select("month", "theme", F.coalesce("n", F.lit(0)).alias("postings"),
                    F.coalesce("month_postings", F.lit(0)).alias("month_postings"))
            .withColumn("share", share)
            .select(F.date_format("month", "yyyy-MM").alias("month"), "theme", "postings", "month_postings", "share",
                    (F.col("share") - F.lag("share").over(by_month)).alias("change"),
                    F.avg("share").over(by_month.rowsBetween(-2, 0)).alias("mean_3")))


def subtheme_bundles(label_sets: DataFrame, least_percent: float = 1.0, smallest: int = 3) -> DataFrame:
    """Sets of at least ``smallest`` subthemes that ``least_percent`` of all postings carry together.

    ``label_sets`` has one row per posting. Frequent-pattern growth finds the sets of every
    size without listing candidates. ``lift`` compares the set's share with the product
    of its subthemes' own shares.
    """
    n = label_sets.count()
    least = max(1, math.ceil(least_percent * n / 100))
    # Half a posting less keeps rounding from asking for one too many.
    found = FPGrowth(itemsCol="subthemes", minSupport=(least - 0.5) / max(n, 1)).fit(label_sets.select("subthemes")).freqItemsets
    sets = found.select(F.array_sort("items").alias("subthemes"), F.col("freq").alias("postings"))
    alone = sets.where(F.size("subthemes") == 1).select(F.col("subthemes")[0].alias("subtheme"), F.col("postings").alias("own"))
    # A set has as many rows here as subthemes.
    expected = (sets.where(F.size("subthemes") >= smallest).select("*", F.explode("subthemes").alias("subtheme"))
                .join(alone, "subtheme").groupBy("subthemes", "postings")
                .agg(F.array_sort(F.collect_list("own")).alias("own")))
    product = F.aggregate("own", F.lit(1.0), lambda share, own: share * own / n)
    return expected.select(F.array_join("subthemes", " + ").alias("bundle"), "subthemes", "postings",
                           (F.col("postings") / n / product).alias("lift"))
