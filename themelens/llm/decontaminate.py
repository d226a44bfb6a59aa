"""Find benchmark passages inside documents.

An item's *windows* are its runs of ``width`` consecutive words; a shorter item
is one window. A window can only occur in a document that holds the window's
rarest word, so that word alone (its prefix under the rarity order) is joined
with the documents. Positions then say where the window would have to start,
and the words there are compared one by one.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from themelens.llm.common import broadcast_if_small, read, saved

WINDOW_WORDS = 10

# ASCII characters that separate words: all but digits and letters.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of ASCII digits, ASCII letters and non-ASCII characters."""
    plain = F.btrim(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase + SEPARATORS,
                                ascii_lowercase + " " * len(SEPARATORS)))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " +"))


def _word_counts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How often each word of the items occurs in all documents; absent words have no row."""
    wanted = saved(items.select(F.explode("words").alias("word")).distinct(), "benchmark-words")
    # explode_outer: explode would make Spark split every text twice, once to filter empty lists.
    found = docs.select(F.explode_outer(words_of(F.col("text"))).alias("word"))
    return found.join(broadcast_if_small(wanted), "word").groupBy("word").agg(F.count("*").alias("n"))


def _anchors(items: DataFrame, counts: DataFrame, width: int) -> DataFrame:
    """One row per item and rarest word: the word, and the words of the windows that it stands for.

    Windows sharing their rarest word at one place are neighbours, so they are
    kept as one ``context`` with the word at ``place`` in it. Windows with a
    word that no document holds are left out: they occur nowhere.
    """
    ranked = (items.select("item", "item_id", F.posexplode("words").alias("pos", "word"))
              .join(counts, "word", "left")
              .groupBy("item", "item_id")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "word", "n"))).alias("words"))
              .withColumn("width", F.least(F.size("words"), F.lit(width))))
    rarest = F.expr("""array_min(transform(slice(words, start + 1, width),
                       w -> struct(coalesce(w.n, 0L) AS n, w.word AS word, w.pos AS pos)))""")
    return (ranked
            .withColumn("start", F.explode(F.expr("sequence(0, size(words) - width)")))
            .withColumn("rarest", rarest)
            .where("rarest.n > 0")
            .groupBy("item", "item_id", "width", "words", "rarest")
            .agg(F.min("start").alias("first"), F.max("start").alias("last"))
            .select("item_id", "width", F.col("rarest.word").alias("word"),
                    (F.col("rarest.pos") - F.col("first")).alias("place"),
                    F.expr("transform(slice(words, first + 1, last - first + width), w -> w.word)")
                    .alias("context")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Spans of documents that repeat benchmark windows.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Returns ``doc_id, text_hash, item_id, start, end`` (word positions, end
    exclusive); spans of one document may overlap. Null and empty texts have no
    words and so no spans. Rows with a null ``doc_id`` are searched too.
    """
    items = saved(benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id",
                                   words_of(F.col("text")).alias("words")), "benchmark-items")
    anchors = saved(_anchors(items, _word_counts(docs, items), width), "benchmark-anchors")
    # Each word carries only the words that one window around it can reach.
    tokens = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                          words_of(F.col("text")).alias("words"))
              .select("doc_id", "text_hash", "words", F.posexplode_outer("words").alias("pos", "word"))
              .select("doc_id", "text_hash", "word", "pos", F.least("pos", F.lit(width - 1)).alias("at"),
                      F.expr(f"slice(words, greatest(pos - {width - 1}, 0) + 1, {2 * width - 1})").alias("around")))
    starts = F.expr("""filter(sequence(0, size(context) - width), s -> at - place + s >= 0
        AND slice(around, greatest(at - place + s, 0) + 1, width) = slice(context, s + 1, width))""")
    # As a generator, the comparison stays behind the join instead of becoming its condition.
    return (tokens.join(broadcast_if_small(anchors), "word")
            .withColumn("starts", F.explode_outer(F.array(starts)))
            .where(F.size("starts") > 0)
            .select("doc_id", "text_hash", "item_id",
                    F.expr("pos - place + array_min(starts)").alias("start"),
                    F.expr("pos - place + array_max(starts) + width").alias("end")))


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its words, how many lie in benchmark windows, and the items.

    Returns ``doc_id, n_words, n_hit, item_ids, contaminated``. A word under
    several windows counts once. Items without an id mark words but are not
    listed. Repeated document rows each get their own, equal, result.
    """
    hits = benchmark_hits(docs, benchmark, width)
    before = (Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
              .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.col("end") - F.greatest("start", F.least("end", F.coalesce("reached", "start")))
    spans = (hits.withColumn("reached", F.max("end").over(before))
             .groupBy("doc_id", "text_hash")
             .agg(F.sum(covered).alias("n_hit"),
                  F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    d = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                    F.size(words_of(F.col("text"))).cast("long").alias("n_words")).alias("d")
    same = F.expr("d.doc_id <=> s.doc_id AND d.text_hash = s.text_hash")
    return (d.join(spans.alias("s"), same, "left")
            .select("d.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document by the ``benchmark`` table, with a digest of the item ids."""
    found = contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
