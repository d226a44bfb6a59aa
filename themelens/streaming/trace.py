"""The trace, and theme pair counts, kept current while postings and log lines stream in.

Both feeds are read as file streams and unioned into one query, so one
``foreachBatch`` sees each micro-batch of fetches and log lines together. A
micro-batch

1. appends its fetches and its parsed log records to the job's tables;
2. finds the postings it touches: ids of new fetches, and the posting id
   prefix of new records' ``line_id`` (a record can only match a sentence
   ``<id>_<n>`` of posting ``id``);
3. rebuilds the trace rows of just those postings from their current fetch
   and all their records so far, and appends them as the postings' new
   version, with one marker row per posting so that a posting whose new
   version has no rows replaces its old rows too;
4. optionally moves those postings' theme pair counts from their old label
   sets to their new ones and writes the new counts table;
5. optionally does the same with the counts of category rules, from the stored
   categories of each posting, so a count falls when a posting loses its match.

Every write goes to the micro-batch's own folder (see
:mod:`themelens.streaming.store`), so a replayed micro-batch overwrites its
own output and restarts neither lose nor double anything. Work per
micro-batch is proportional to the postings it touches, joined to the stored
tables by a broadcast of those ids when they are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from themelens.functions.numbers import pct_exact, pct_half_even
from themelens.operators import cooccurrence as co
from themelens.operators.categories import category_matches
from themelens.operators.postings import current_postings
from themelens.operators.segment import segment_postings
from themelens.operators.trace import (TRACE_COLUMNS, attach_codes, build_trace, clean_trace,
                                       job_label_sets)
from themelens.sources.code_log import load_code_log
from themelens.streaming.code_log import log_stream
from themelens.streaming.postings import fetch_stream
from themelens.streaming.store import (BATCH, BUCKET, BUCKETS, before, bucket_of,
                                       latest_version, path_exists, read_store, run_available,
                                       write_batch)

MARKER = "is_marker"
CATEGORIES = "array<struct<section: string, category: string>>"


def _posting_id_of_line(line_id: F.Column) -> F.Column:
    """The posting id in a ``<id>_<n>`` sentence id, else null."""
    return F.regexp_extract(line_id, r"^(-?[0-9]+)_[0-9]+$", 1).try_cast("long")


class TraceStream:
    """Folders and schemas of one trace-maintenance job under ``out_dir``."""

    def __init__(self, spark: SparkSession, postings_source: str, log_source: str,
                 code_to_subtheme: DataFrame, subtheme_to_theme: DataFrame, out_dir: str,
                 files_per_batch: int | None = None, with_pairs: bool = False,
                 category_rules: DataFrame | None = None):
        self.spark = spark
        self.rules = category_rules
        self.out = out_dir
        self.with_pairs = with_pairs
        self.fetches = fetch_stream(spark, postings_source, files_per_batch)
        self.lines = log_stream(spark, log_source, files_per_batch)
        self.sub_map = code_to_subtheme
        self.theme_map = subtheme_to_theme
        self.fetch_schema = self.fetches.schema
        self.record_schema = load_code_log(self.lines).schema
        trace_schema = build_trace(
            attach_codes(segment_postings(spark.createDataFrame([], self.fetch_schema)),
                         spark.createDataFrame([], self.record_schema)),
            code_to_subtheme, subtheme_to_theme).schema
        self.trace_schema = StructType(list(trace_schema.fields)
                                       + [StructField(MARKER, BooleanType())])

    # ------------------------------------------------------------------ tables

    def stored_fetches(self, buckets: list[int] | None = None) -> DataFrame:
        return self._pruned(read_store(self.spark, f"{self.out}/fetches", self.fetch_schema,
                                       bucketed=True), buckets)

    def stored_records(self, buckets: list[int] | None = None) -> DataFrame:
        return self._pruned(read_store(self.spark, f"{self.out}/records", self.record_schema,
                                       bucketed=True), buckets)

    def stored_trace(self, buckets: list[int] | None = None) -> DataFrame:
        return self._pruned(read_store(self.spark, f"{self.out}/trace", self.trace_schema,
                                       bucketed=True), buckets)

    @staticmethod
    def _pruned(df: DataFrame, buckets: list[int] | None) -> DataFrame:
        """Only the given hash buckets (folder pruning); all of them when ``None``."""
        out = df if buckets is None else df.where(F.col(BUCKET).isin(buckets))
        return out.drop(BUCKET)

    def trace_view(self, upto: int | None = None, buckets: list[int] | None = None
                   ) -> DataFrame:
        """The current trace: each posting's latest version, markers removed."""
        versions = self.stored_trace(buckets)
        if upto is not None:
            versions = before(versions, upto)
        return (latest_version(versions, "job_id")
                .where(~F.col(MARKER)).select(*TRACE_COLUMNS))

    @staticmethod
    def _buckets(touched: DataFrame) -> list[int] | None:
        """The buckets of the touched postings (at most ``BUCKETS`` small integers)."""
        found = sorted(r[0] for r in touched.select(bucket_of(F.col("job_id")))
                       .distinct().collect())
        return None if len(found) >= BUCKETS else found

    # ------------------------------------------------------------ micro-batch

    def _rebuild(self, touched: DataFrame, buckets: list[int] | None) -> DataFrame:
        ids = touched
        fetches = self.stored_fetches(buckets).drop(BATCH).join(
            ids.withColumnRenamed("job_id", "id"), "id", "left_semi")
        records = (self.stored_records(buckets).drop(BATCH)
                   .withColumn("job_id", _posting_id_of_line(F.col("line_id")))
                   .join(ids, "job_id", "left_semi").drop("job_id"))
        trace = build_trace(attach_codes(segment_postings(current_postings(fetches)), records),
                            self.sub_map, self.theme_map)
        markers = touched.select(
            "job_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                        for f in self.trace_schema.fields if f.name not in ("job_id", MARKER)])
        return (trace.withColumn(MARKER, F.lit(False))
                .unionByName(markers.withColumn(MARKER, F.lit(True))))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        fetches = batch.where(F.col("_feed") == "postings").select(*self.fetch_schema.names)
        lines = batch.where(F.col("_feed") == "log").select("entry_id", "run_id",
                                                             "written_at", "line")
        new_records = load_code_log(lines)
        write_batch(fetches, f"{self.out}/fetches", batch_id, key="id")
        write_batch(new_records, f"{self.out}/records", batch_id,
                    key=_posting_id_of_line(F.col("line_id")))
        touched_path = f"{self.out}/touched/{BATCH}={batch_id}"
        (fetches.select(F.col("id").alias("job_id"))
         .unionByName(new_records.select(_posting_id_of_line(F.col("line_id")).alias("job_id")))
         .where(F.col("job_id").isNotNull()).distinct()
         .write.mode("overwrite").parquet(touched_path))
        touched = self.spark.read.parquet(touched_path)
        buckets = self._buckets(touched)
        write_batch(self._rebuild(touched, buckets), f"{self.out}/trace", batch_id, key="job_id")
        if self.with_pairs:
            self._update_pairs(touched, batch_id, buckets)
        if self.rules is not None:
            self._update_categories(touched, batch_id, buckets)
        batch.unpersist()

    # --------------------------------------------------------- category counts

    def _update_categories(self, touched: DataFrame, batch_id: int, buckets: list[int] | None) -> None:
        """Store the touched postings' categories and move the counts by what they gained and lost.

        A posting's state is the list of its categories, null once it has no trace rows.
        """
        rows = self.stored_trace(buckets).where((F.col(BATCH) == batch_id) & ~F.col(MARKER)).select(*TRACE_COLUMNS)
        matches = category_matches(clean_trace(rows, strip=False), self.rules, self.sub_map)
        found = matches.groupBy("job_id").agg(F.collect_set(F.struct("section", "category")).alias("found"))
        none = F.array().cast(CATEGORIES)
        new = (rows.select("job_id").distinct().join(found, "job_id", "left")
               .select("job_id", F.coalesce("found", none).alias("categories")))
        write_batch(touched.join(new, "job_id", "left"), f"{self.out}/posting_categories", batch_id, key="job_id")

        stored = self._pruned(self._posting_categories(), buckets)
        old = latest_version(before(stored, batch_id).join(touched, "job_id", "left_semi"), "job_id")
        moves = (stored.where(F.col(BATCH) == batch_id).withColumn("jobs", F.lit(1))
                 .unionByName(old.withColumn("jobs", F.lit(-1))).where("categories IS NOT NULL"))
        # The null category counts the postings themselves.
        itself = F.lit(None).cast("struct<section: string, category: string>")
        moved = moves.select(F.explode(F.array_append("categories", itself)).alias("c"), "jobs")
        counts = (self._latest_categories(batch_id).select("section", "category", "jobs")
                  .unionByName(moved.select("c.section", "c.category", F.col("jobs").cast("long").alias("jobs")))
                  .groupBy("section", "category").agg(F.sum("jobs").alias("jobs")))
        write_batch(counts, f"{self.out}/category_counts", batch_id)

    def _posting_categories(self) -> DataFrame:
        schema = StructType.fromDDL(f"job_id long, categories {CATEGORIES}")
        return read_store(self.spark, f"{self.out}/posting_categories", schema, bucketed=True)

    def _latest_categories(self, batch_id: int) -> DataFrame:
        schema = StructType.fromDDL("section string, category string, jobs long")
        stored = before(read_store(self.spark, f"{self.out}/category_counts", schema), batch_id)
        return stored.where(F.col(BATCH) == stored.agg(F.max(BATCH)).scalar())

    def category_prevalence(self) -> DataFrame:
        """Every rule with its maintained count of postings and their share of all postings."""
        counts = self._latest_categories(1 << 30)
        n = F.coalesce(counts.where("category IS NULL").select("jobs").scalar(), F.lit(0))
        jobs = F.coalesce("jobs", F.lit(0))
        return (self.rules.select("section", "category")
                .join(counts.select("section", "category", "jobs"), ["section", "category"], "left")
                .select("section", "category", jobs.alias("jobs"), pct_exact(jobs, n).alias("pct")))

    # ------------------------------------------------------------- pair counts

    def _pairs_of(self, trace: DataFrame) -> tuple[DataFrame, DataFrame]:
        sets = job_label_sets(clean_trace(trace))
        return co.pair_counts(sets, "themes"), sets.select("job_id")

    def _update_pairs(self, touched: DataFrame, batch_id: int,
                      buckets: list[int] | None) -> None:
        ids = touched
        old_trace = self.trace_view(upto=batch_id, buckets=buckets).join(ids, "job_id",
                                                                          "left_semi")
        new_trace = (self.stored_trace(buckets).where(F.col(BATCH) == batch_id)
                     .where(~F.col(MARKER)).select(*TRACE_COLUMNS))
        old_pairs, old_jobs = self._pairs_of(old_trace)
        new_pairs, new_jobs = self._pairs_of(new_trace)
        previous = self._latest_counts(batch_id)
        counts = (previous.select("a", "b", "postings")
                  .unionByName(new_pairs)
                  .unionByName(old_pairs.withColumn("postings", -F.col("postings")))
                  .groupBy("a", "b").agg(F.sum("postings").cast("long").alias("postings"))
                  .where(F.col("postings") > 0))
        prev_total = self._latest_total(batch_id)
        total = (prev_total.select("postings")
                 .unionByName(new_jobs.agg(F.count(F.lit(1)).alias("postings")))
                 .unionByName(old_jobs.agg((-F.count(F.lit(1))).alias("postings")))
                 .agg(F.sum("postings").cast("long").alias("postings")))
        write_batch(counts, f"{self.out}/pair_counts", batch_id)
        write_batch(total, f"{self.out}/postings_total", batch_id)

    def _latest_counts(self, batch_id: int) -> DataFrame:
        schema = StructType([StructField("a", StringType()), StructField("b", StringType()),
                             StructField("postings", LongType())])
        stored = before(read_store(self.spark, f"{self.out}/pair_counts", schema), batch_id)
        # The total has a row for every batch, also for one that leaves no pair.
        last = self._latest_total(batch_id).agg(F.max(BATCH)).scalar()
        return stored.where(F.col(BATCH) == last)

    def _latest_total(self, batch_id: int) -> DataFrame:
        schema = StructType([StructField("postings", LongType())])
        stored = before(read_store(self.spark, f"{self.out}/postings_total", schema), batch_id)
        last = stored.agg(F.max(BATCH)).scalar()
        return stored.where(F.col(BATCH) == last)

    def theme_cooccurrence(self) -> DataFrame:
        """The maintained theme pairs with their share of the maintained posting total."""
        if not path_exists(self.spark, f"{self.out}/pair_counts"):
            return co.theme_cooccurrence(
                self.spark.createDataFrame([], "job_id long, themes array<string>"),
                self.spark.createDataFrame([], "postings long"))
        counts = self._latest_counts(1 << 30)
        n = self._latest_total(1 << 30).select("postings").scalar()
        return (counts.select(F.concat_ws(" + ", "a", "b").alias("theme_pair"),
                              F.col("a").alias("theme_a"), F.col("b").alias("theme_b"),
                              "postings", pct_half_even("postings", n).alias("pct"))
                .orderBy(F.desc("postings"), "theme_pair"))

    # --------------------------------------------------------------------- run

    def run(self) -> None:
        feeds = (self.fetches.withColumn("_feed", F.lit("postings"))
                 .unionByName(self.lines.withColumn("_feed", F.lit("log")),
                              allowMissingColumns=True))
        run_available(feeds.writeStream.foreachBatch(self.process), f"{self.out}/_checkpoint")

