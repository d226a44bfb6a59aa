"""What changed over time: edited postings, overlapping runs, replaced taxonomies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themelens.operators.review import code_set
from themelens.operators.trace import TRACE_COLUMNS

# Runs are compared day by day; a longer run takes part in each of its days.
DAY = 86_400


def coded_versions(records: DataFrame, postings: DataFrame, tasks: int | None = None) -> DataFrame:
    """For each log record the fetch of its posting that was current when it was written.

    An as-of join: fetches and records of a posting are sorted by time together, and
    each record takes over the last fetch before it; at equal times the fetch comes
    first. ``later_fetches`` counts those after it, and ``changed`` tells whether the
    newest fetch has another description; null and empty differ.

    A record belongs to the posting named before the last underscore of its
    ``line_id``. All three are null without such a posting; without an earlier fetch
    ``fetched_at`` and ``changed`` are. Repeated fetches of one time count once.

    So many ``tasks`` sort the postings' rows, by default as many as a shuffle of the session has.
    """
    posting = F.when(F.col("line_id").contains("_"), F.regexp_extract("line_id", r"(?s)^(.*)_[^_]*$", 1))
    fetches = (postings.select(F.col("id").cast("string").alias("posting"), "id", F.col("fetched_at").alias("at"),
                               F.sha2("description", 256).alias("description"))
               .dropDuplicates(["posting", "at"]).withColumn("fetch", F.struct("at", "description")))
    # A record without a posting stands alone, so that no task gets all of them.
    lines = records.select(F.coalesce(posting, F.concat(F.lit("_"), "entry_id")).alias("posting"),
                           F.col("written_at").alias("at"), "entry_id", "line_id")
    whole = Window.partitionBy("posting")
    so_far = whole.orderBy("at", F.col("entry_id").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = fetches.drop("description").unionByName(lines, allowMissingColumns=True)
    dated = ((rows.repartition(tasks, "posting") if tasks else rows)
             .select("entry_id", "line_id", F.col("at").alias("written_at"), F.max("id").over(whole).alias("job_id"),
                     F.last("fetch", ignorenulls=True).over(so_far).alias("current"), F.max("fetch").over(whole).alias("newest"),
                     (F.count("fetch").over(whole) - F.count("fetch").over(so_far)).alias("later"))
             .where("entry_id IS NOT NULL"))
    changed = ~F.col("current.description").eqNullSafe(F.col("newest.description"))
    return dated.select("entry_id", "line_id", "written_at", "job_id", F.col("current.at").alias("fetched_at"),
                        F.when(F.col("job_id").isNotNull(), F.col("later")).alias("later_fetches"),
                        F.when(F.col("current").isNotNull(), changed).alias("changed"))


def _overlapping(runs: DataFrame) -> DataFrame:
    """``x, y``: pairs of runs of which neither ends before the other begins, ``x`` being the smaller id.

    An interval join: runs meet in the days that they touch, and a pair counts on
    the first day they have in common.
    """
    day = lambda at: F.floor(F.unix_seconds(at) / DAY)
    days = runs.select("run_id", "began", "ended", day(F.col("began")).alias("first_day"),
                       F.explode(F.sequence(day(F.col("began")), day(F.col("ended")))).alias("day"))
    return (days.alias("a").join(days.alias("b"), "day")
            .where("a.run_id < b.run_id AND a.began <= b.ended AND b.began <= a.ended"
                   " AND day = greatest(a.first_day, b.first_day)")
            .select(F.col("a.run_id").alias("x"), F.col("b.run_id").alias("y"), F.lit(True).alias("overlap")))


def _coded_by_both(records: DataFrame) -> DataFrame:
    """``x, y, sentences, same`` for each two runs with a common sentence."""
    last = (records.where(F.col("line_id").contains("_")).groupBy("line_id", "run_id")
            .agg(F.max_by(code_set("codes"), "entry_id").alias("codes")))
    shared = (last.groupBy("line_id").agg(F.array_sort(F.collect_list(F.struct("run_id", "codes"))).alias("runs"))
              .where(F.size("runs") > 1))
    return (shared.select("runs", F.posexplode("runs").alias("k", "a"))
            .select("a", F.explode(F.slice("runs", F.col("k") + 2, F.size("runs"))).alias("b"))
            .groupBy(F.col("a.run_id").alias("x"), F.col("b.run_id").alias("y"))
            .agg(F.count("*").alias("sentences"), F.count_if(F.col("a.codes") == F.col("b.codes")).alias("same")))


def compare_runs(log: DataFrame, records: DataFrame) -> DataFrame:
    """One row per two runs that overlap in time or coded a common sentence.

    ``run_a`` began first, or has the smaller id. A run lasts from the first to the last
    of all its ``log`` lines. ``sentences`` counts what both coded, ``same`` those
    with equal sets of codes; of a run's repeated records the last counts.
    """
    runs = log.groupBy("run_id").agg(F.min("written_at").alias("began"), F.max("written_at").alias("ended"))
    pairs = _overlapping(runs).join(_coded_by_both(records), ["x", "y"], "full")
    began = lambda side: runs.select(F.col("run_id").alias(side), F.struct("began", "run_id").alias(f"{side}_began"))
    first = F.col("x_began") <= F.col("y_began")
    return (pairs.join(began("x"), "x").join(began("y"), "y")
            .select(F.when(first, F.col("x")).otherwise(F.col("y")).alias("run_a"),
                    F.when(first, F.col("y")).otherwise(F.col("x")).alias("run_b"),
                    F.coalesce("overlap", F.lit(False)).alias("overlap"),
                    F.coalesce("sentences", F.lit(0)).alias("sentences"), F.coalesce("same", F.lit(0)).alias("same")))


def moved_codes(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Codes with their labels under two pairs of lookups, where any of these differ.

    A pair is ``code, subtheme`` and ``subtheme, theme``. Labels are a function of the
    code, so comparing the vocabulary finds every trace row that changes.
    """
    def labels(lookups: tuple[DataFrame, DataFrame], side: str) -> DataFrame:
        codes, themes = lookups
        return codes.join(themes, "subtheme", "left").select("code", F.col("subtheme").alias(f"{side}_subtheme"),
                                                             F.col("theme").alias(f"{side}_theme"))

    same = F.col("old_subtheme").eqNullSafe(F.col("new_subtheme")) & F.col("old_theme").eqNullSafe(F.col("new_theme"))
    return labels(old, "old").join(labels(new, "new"), "code", "full").where(~same)


def changed_rows(attached: DataFrame, moved: DataFrame) -> DataFrame:
    """The trace rows of moved codes, repeats kept, with their labels before and after."""
    rows = attached.select("job_id", "line_id", "line_no", "entry_id", F.col("text").alias("sentence"),
                           F.posexplode("codes").alias("code_pos", "code"))
    return rows.join(moved, "code")


def trace_side(changed: DataFrame, side: str) -> DataFrame:
    """Changed rows as trace rows with their ``old`` or ``new`` labels."""
    return changed.withColumnsRenamed({f"{side}_subtheme": "subtheme", f"{side}_theme": "theme"}).select(*TRACE_COLUMNS)


def taxonomy_change(changed: DataFrame) -> DataFrame:
    """Per moved code its labels before and after, and how many rows and postings it touches."""
    labels = ["old_subtheme", "old_theme", "new_subtheme", "new_theme"]
    return (changed.groupBy("code", *labels, "job_id").agg(F.count("*").alias("rows"))
            .groupBy("code", *labels).agg(F.sum("rows").alias("rows"), F.count("*").alias("postings")))
