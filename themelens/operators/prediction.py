"""Predict the subthemes of sentences from those that were coded before.

A sentence mostly carries a subtheme because of a few words in it, such as "code
review". The model is therefore a table of *cues*: phrases of one to three words with
the share of their sentences that carry a subtheme. Learning counts phrases over
distinct texts, so a boilerplate line that is logged a million times weighs as much
as any other and never gathers in one task. A text that was coded often enough needs
no cues: it gets what most of its own records carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themelens.functions.text import empty_strings
from themelens.operators.review import code_set

WORD = r"[\p{L}\p{N}][\p{L}\p{N}+#'/.&-]*(?<![.'/&-])"
PHRASE_WORDS = 3
# A phrase is a cue if so many texts have it, and this share of them carries the subtheme.
MIN_TEXTS = 3
MIN_SHARE = 0.75
# From so many records on, a text speaks for itself.
MIN_RECORDS = 3
# A coding fits its text if it shares this much with what the text lets expect.
MIN_AGREEMENT = 0.5


def phrases(text: Column, longest: int = PHRASE_WORDS) -> Column:
    """The distinct phrases of up to ``longest`` words in a text, in lower case."""
    found = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))

    def joined(words: Column) -> Column:
        of = lambda n: F.transform(words, lambda _, k: F.concat_ws(" ", F.slice(words, k + 1, F.lit(n))))
        return F.array_distinct(F.concat(*(of(n) for n in range(1, longest + 1))))

    # As the element of an array the words are found once per text, not again for every phrase.
    return F.transform(F.array(found), joined)[0]


def labelled_texts(records: DataFrame, code_to_subtheme: DataFrame) -> DataFrame:
    """``text, records, labels``: each distinct text with the share of its records that carry each subtheme.

    Takes log records (``entry_id, sentence, codes``) and ``code, subtheme``. Records
    without codes count too, as they show what carries nothing; those without a
    sentence teach nothing.
    """
    return label_shares(records.where("sentence IS NOT NULL")
                        .select("entry_id", F.col("sentence").alias("text"), F.explode_outer(F.array_distinct("codes")).alias("code"))
                        .join(code_to_subtheme, "code", "left")
                        .groupBy("entry_id", "text").agg(F.collect_set("subtheme").alias("labels")))


def label_shares(records: DataFrame) -> DataFrame:
    """``text, records, labels`` from records of ``text`` and a set of ``labels`` each."""
    # A null stands for the record itself, so that one count gives both numbers.
    counted = (records.select("text", F.explode(F.array_append("labels", F.lit(None).cast("string"))).alias("label"))
               .groupBy("text", "label").agg(F.count("*").alias("n")))
    records_of = F.max(F.when(F.col("label").isNull(), F.col("n")))
    return (counted.groupBy("text")
            .agg(records_of.alias("n"), F.collect_list(F.when(F.col("label").isNotNull(), F.struct("label", "n"))).alias("found"))
            .select("text", F.col("n").alias("records"), F.transform("found", lambda f: F.struct(
                f["label"].alias("label"), (f["n"] / F.col("n")).alias("share"))).alias("labels")))


def learn_cues(texts: DataFrame, min_texts: int = MIN_TEXTS, min_share: float = MIN_SHARE) -> DataFrame:
    """``phrase, cues`` from ``text, labels``: the labels that a phrase points to, with their shares."""
    itself = F.struct(F.lit(None).cast("string").alias("label"), F.lit(1.0).alias("share"))
    counted = (texts.select(F.explode(phrases(F.col("text"))).alias("phrase"), "labels")
               .select("phrase", F.inline(F.array_append("labels", itself)))
               .groupBy("phrase", "label").agg(F.sum("share").alias("texts")))
    total = F.max(F.when(F.col("label").isNull(), F.col("texts")))
    found = F.collect_list(F.when(F.col("label").isNotNull(), F.struct("label", "texts")))
    shares = F.transform("found", lambda f: F.struct(f["label"].alias("label"), (f["texts"] / F.col("total")).alias("share")))
    return (counted.groupBy("phrase").agg(total.alias("total"), found.alias("found")).where(F.col("total") >= min_texts)
            .select("phrase", F.filter(shares, lambda s: s["share"] >= min_share).alias("cues")).where(F.size("cues") > 0))


def predict_labels(asked: DataFrame, texts: DataFrame, cues: DataFrame) -> DataFrame:
    """``text, expected``: the labels that each distinct ``text`` probably carries, sorted.

    A text for which nothing speaks may be missing.
    """
    own = (texts.where(F.col("records") >= MIN_RECORDS)
           .select("text", F.filter("labels", lambda label: label["share"] > 0.5)["label"].alias("own")))
    asked = asked.select("text").distinct().join(own, "text", "left")
    return (asked.where("own IS NULL").select("text", F.explode(phrases(F.col("text"))).alias("phrase"))
            .join(cues, "phrase").select("text", F.explode("cues.label").alias("label"))
            .groupBy("text").agg(F.collect_set("label").alias("own"))
            .unionByName(asked.where("own IS NOT NULL"))
            .select("text", F.array_sort("own").alias("expected")))


def predict_subthemes(sentences: DataFrame, texts: DataFrame, cues: DataFrame) -> DataFrame:
    """``line_id, subthemes`` for every row of ``line_id, text``.

    ``texts`` are those of :func:`labelled_texts`, ``cues`` what was learned from them.
    Each distinct text is looked at once, so equal texts get equal predictions. One
    without a cue gets an empty array.
    """
    return (sentences.select("line_id", "text").join(predict_labels(sentences, texts, cues), "text", "left")
            .select("line_id", F.coalesce("expected", empty_strings()).alias("subthemes")))


def coded_texts(records: DataFrame) -> DataFrame:
    """``entry_id, line_id, text, labels``: log records with their normalised codes; a missing sentence is empty."""
    return records.select("entry_id", "line_id", F.coalesce("sentence", F.lit("")).alias("text"),
                          code_set("codes").alias("labels"))


def suspect_codings(coded: DataFrame, texts: DataFrame, cues: DataFrame, least_agreement: float = MIN_AGREEMENT) -> DataFrame:
    """The rows of :func:`coded_texts` with the ``expected`` codes and whether the coding is ``suspect``.

    It is if its codes and the expected ones have less than ``least_agreement`` of their
    union in common, so missing codes count like wrong ones. ``texts`` and ``cues`` are
    learned from the same log: a few errors among many records of a text or phrase don't
    change what most of them say.
    """
    both = coded.join(predict_labels(coded, texts, cues), "text", "left").withColumn(
        "expected", F.coalesce("expected", empty_strings()))
    common, union = F.size(F.array_intersect("labels", "expected")), F.size(F.array_union("labels", "expected"))
    return both.withColumn("suspect", common < least_agreement * union)
